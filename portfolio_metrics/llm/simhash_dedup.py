"""Near duplicates: SimHash fingerprints linked through covering bit masks.

Each fingerprint goes into several tables, under the bits that the table's mask
leaves.  The masks come from a small linear code: bit i gets a vector m(i), and
table v keeps the bits with an odd overlap of v and m(i).  For any ``radius``
positions some v overlaps evenly with all of their vectors, so whatever these
bits are, that table ignores them.  Two fingerprints within the radius
therefore always meet in some table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portfolio_metrics.llm.components import connected_components
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

SEED = 42
BITS = 64
BUCKET_LIMIT = 4_096  # fingerprints compared at once; larger buckets are dealt out again under more bits
BLOCK = 65_536  # shingles hashed at once


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles (each counted as often as it occurs); 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    total = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, BLOCK):
        stop = min(start + BLOCK, total)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def simhash_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, print) with the fingerprint as a signed long; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (simhash(text.as_buffer().to_pybytes(), shingle_words) for text in batch.column(1))
            values = np.fromiter(prints, dtype=np.uint64, count=len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "print"])

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return rows.mapInArrow(run, f"doc_id {kind}, print bigint")


def covering_masks(radius: int, kept: int = 0) -> list[int]:
    """Masks such that any ``radius`` bits outside ``kept`` are all ignored by one of them.

    Every mask also keeps the bits of ``kept``.
    """
    free = [bit for bit in range(BITS) if not kept >> bit & 1]
    vectors = 2 ** (radius + 1) - 1
    return [
        kept | sum(1 << bit for i, bit in enumerate(free) if (table & (i % vectors + 1)).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def near_links(prints: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join what lies within ``radius`` bits of each other, one link for each fingerprint at most."""
    left, a, b = prints, [], []
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
            if near.any():
                found, left = left[near], left[~near]
                a.append(found)
                b.append(np.full(len(found), root))
                reached.extend(found)
    return a, b


def _bucket_links(buckets: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links inside each (mask, key) bucket, and the rows of buckets above ``limit`` (then ``b`` is NULL)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(group: list[np.ndarray]) -> None:
            prints = np.concatenate(group)
            if len(prints) > 1:
                a, b = near_links(prints, radius)
                out_a.extend(a)
                out_b.extend(b)

        held: list[np.ndarray] = []  # the bucket that goes on in the next batch
        size, at = 0, None
        for batch in batches:
            mask, key, prints = (batch.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            ends = np.r_[starts[1:], len(mask)]
            out_a, out_b, over_mask, over = [], [], [], []
            worth = (ends - starts > 1) | (starts == 0) | (ends == len(mask))
            for start, end in zip(starts[worth], ends[worth]):
                if (mask[start], key[start]) != at:
                    if held:
                        linked(held)
                    held, size, at = [], 0, (mask[start], key[start])
                held.append(prints[start:end])
                size += end - start
                if limit and size > limit:  # pass the bucket on, so that a task never holds more than the limit
                    over.extend(held)
                    over_mask.append(np.full(sum(map(len, held)), mask[start]))
                    held = []
            if out_a or over:
                a, b = np.concatenate([*out_a, *over]), np.concatenate([*out_b, *over])
                n_links = sum(map(len, out_a))
                masks = np.concatenate([np.zeros(n_links, dtype=np.int64), *over_mask])
                later = np.arange(len(a)) >= n_links
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=later), pa.array(masks)], ["a", "b", "mask"])
        out_a, out_b = [], []
        if held:
            linked(held)
        if out_a:
            a, b = np.concatenate(out_a), np.concatenate(out_b)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], ["a", "b", "mask"])

    dealt = buckets.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return dealt.select("mask", "key", "print").mapInArrow(run, "a bigint, b bigint, mask bigint")


def fingerprint_links(prints: DataFrame, radius: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``radius`` bits of each other.

    A bucket above ``limit`` is dealt out again under masks that also cover the
    bits it ignored.  That leaves so few bits that no bucket can be large, and
    every pair of the bucket still meets.
    """

    def dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
        tables = F.array(*[F.lit(_signed(m)).cast("long") for m in masks])
        out = rows.select("print", F.explode(tables).alias("mask"))
        return out.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))

    masks = covering_masks(radius)
    first = materialize(_bucket_links(dealt(prints, masks), radius, limit), "fingerprint-links")
    links = first.filter("b IS NOT NULL").select("a", "b")
    large = first.filter("b IS NULL").select(F.col("a").alias("print"), "mask")
    for mask in [row["mask"] for row in large.select("mask").distinct().collect()]:  # of 2**(radius + 1) - 1 at most
        again = dealt(large.filter(F.col("mask") == mask).drop("mask"), covering_masks(radius, mask % 2**BITS))
        links = links.unionByName(_bucket_links(again, radius, None).select("a", "b"))
    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Components of documents whose SimHash fingerprints are linked by ``radius`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id that links lead to.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle.  Texts without words, NULL
    included, have fingerprint zero and are linked like any other.  Rows that
    repeat a doc_id are fingerprinted one by one.  Columns beside doc_id and
    text are not read.  An empty table gives an empty result.
    """
    prints = materialize(simhash_fingerprints(documents, shingle_words), "simhash")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("print"), radius))
    placed = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = materialize(placed.join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table: 3-word shingles, up to 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
