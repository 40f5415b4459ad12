"""Exact duplicates by polynomial fingerprints that combine chunk by chunk.

A text is hashed in chunks, each on its own.  Two neighbouring pieces combine
as ``h(ab) = h(a) + base**len(a) * h(b)``, so a huge document needs no pass in
one go, and pieces hashed apart (by other tasks, or at another time) still give
the fingerprint of the whole.  Equal fingerprints only propose a group.  The
texts are then compared chunk by chunk, byte for byte, so a collision never
drops a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.llm import sieve
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

MODULI = (2_147_483_647, 2_147_483_629)  # the two largest primes below 2**31
BASE = 1_000_003
HASH_CHUNK = 65_536  # bytes; products of a chunk still add up within 63 bits
COMPARE_CHUNK = 262_144


class Fingerprint(NamedTuple):
    """Length in bytes and one polynomial value for each modulus."""

    length: int
    values: tuple[int, ...]


@cache
def _powers(modulus: int) -> np.ndarray:
    out = np.empty(HASH_CHUNK, dtype=np.int64)
    power = 1
    for i in range(HASH_CHUNK):
        out[i] = power
        power = power * BASE % modulus
    return out


def chunk_fingerprint(data: np.ndarray, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of at most ``HASH_CHUNK`` bytes."""
    wide = data.astype(np.int64)
    return Fingerprint(len(data), tuple(int(np.dot(wide, _powers(m)[: len(data)])) % m for m in moduli))


def combine(left: Fingerprint, right: Fingerprint, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of two pieces of text in a row."""
    values = (
        (a + pow(BASE, left.length, m) * b) % m for a, b, m in zip(left.values, right.values, moduli, strict=True)
    )
    return Fingerprint(left.length + right.length, tuple(values))


def fingerprint(data: np.ndarray, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of bytes of any length."""
    out = chunk_fingerprint(data[:HASH_CHUNK], moduli)
    for start in range(HASH_CHUNK, len(data), HASH_CHUNK):
        out = combine(out, chunk_fingerprint(data[start : start + HASH_CHUNK], moduli), moduli)
    return out


def _fingerprint_rows(documents: DataFrame, moduli: tuple[int, ...], with_text: bool) -> DataFrame:
    """(doc_id, print, n_bytes) and either the text's SHA-256 or, for the comparison, its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths, last = [], [], []
            for text in batch.column(1):
                data = text.as_buffer()
                found = fingerprint(np.frombuffer(data, dtype=np.uint8), moduli)
                values.append(found.values[0] << 32 | found.values[1])
                lengths.append(found.length)
                if not with_text:
                    last.append(hashlib.sha256(data).hexdigest())
            rest = batch.column(1) if with_text else pa.array(last, pa.string())
            columns = [batch.column(0), pa.array(values, pa.int64()), pa.array(lengths, pa.int64()), rest]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "n_bytes", "content"])

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(
        run, f"doc_id {kind}, print bigint, n_bytes bigint, content {'binary' if with_text else 'string'}"
    )


def _chunk_classes(candidates: DataFrame) -> DataFrame:
    """For each chunk number of a proposed group, the different contents and a document that has each.

    The chunk itself is the grouping key, so Spark compares bytes.  Copies melt
    together in the task that reads them, before anything is shuffled.
    """
    n_chunks = F.greatest(F.ceil(F.col("n_bytes") / COMPARE_CHUNK), F.lit(1)).cast("int")
    chunks = candidates.select("doc_id", "print", "n_bytes", "content", F.sha2("content", 256).alias("text_sha256"), F.explode(F.sequence(F.lit(1), n_chunks)).alias("chunk_no"))
    start = (F.col("chunk_no") - 1) * COMPARE_CHUNK + 1
    return chunks.select(
        "doc_id", "print", "n_bytes", "text_sha256", "chunk_no", F.substring("content", start, F.lit(COMPARE_CHUNK)).alias("chunk")
    )


def exact_groups(documents: DataFrame, moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """Groups of documents with identical texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    of the group, which stays), ``group_size``, ``kept`` and ``text_sha256``.

    A NULL text counts as empty, and empty texts form a group.  Rows that
    repeat a doc_id are counted one by one and share its verdict; a NULL doc_id
    never displaces another row.  Columns beside doc_id and text are not read.
    An empty table gives an empty result.
    """
    prints = materialize(_fingerprint_rows(documents, moduli, with_text=False), "text-fingerprints")
    key = ["print", "n_bytes"]
    mixed = F.xxhash64(*key)
    repeated = prints.groupBy(*key).count().filter("count > 1")
    bits = sieve.bit_table(repeated, mixed)
    candidates = sieve.keep_possible(_fingerprint_rows(documents, moduli, with_text=True), mixed, bits)
    chunks = _chunk_classes(candidates)
    classes = chunks.groupBy(*key, "chunk_no", "chunk").agg(F.min("doc_id").alias("example"))
    collisions = materialize(
        classes.groupBy(*key, "chunk_no").count().filter("count > 1").select(*key).distinct(), "colliding-fingerprints"
    )
    if collisions.isEmpty():
        members = prints.withColumn("variant", F.lit(""))
    else:
        # The texts behind one fingerprint differ: tell them apart by which content each chunk has.
        apart = chunks.join(collisions, key, "left_semi")
        seen = apart.join(
            apart.groupBy(*key, "chunk_no", "chunk").agg(F.min("text_sha256").alias("example")), [*key, "chunk_no", "chunk"]
        )
        order = F.array_sort(F.collect_set(F.struct("chunk_no", "example")))
        # Rows may share a doc_id or have none, so a row finds its text's chunks by the text's SHA-256.
        variants = seen.groupBy(F.col("text_sha256").alias("content"), *key).agg(F.to_json(order).alias("found"))
        members = prints.join(variants, ["content", *key], "left").select(
            *prints.columns, F.coalesce("found", F.lit("")).alias("variant")
        )
    key = [*key, "variant"]
    groups = members.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Only groups of two or more meet their members again; the rest keep themselves.
    joined = members.join(groups.filter("group_size > 1"), key, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("content").alias("text_sha256"),
    )


def exact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical texts of the whole ``documents`` table, with the row of each group that stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
