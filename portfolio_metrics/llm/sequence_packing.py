"""Packing of whole documents into fixed-length token sequences, best fit first.

Documents longer than a sequence are cut; nothing is lost.  What remains of
each is placed, longest first, into the open sequence with the least room that
still suffices.  A segment tree over the possible amounts of room finds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.llm.words import word_tokenizer
from portfolio_metrics.sources.tables import read_table

LENGTH = 2_048
END_OF_TEXT = 49_407
BLOCK_TOKENS = 4_000_000  # what a task holds while it packs


def number_type(largest: int) -> str:
    """Little-endian unsigned integers of 16 bits, or of 32 where ``largest`` needs them."""
    return "<u2" if largest < 2**16 else "<u4"


class OpenSequences:
    """Sequences by the room they have left; a segment tree tells where there are any."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The (sequence, room) with the least room of at least ``needed``, no longer open; None if there is none."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences as lists of positions in ``sizes``, each of at most ``length`` in total."""
    sequences: list[list[int]] = []
    rooms = OpenSequences(length)
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = rooms.take(sizes[k])
        if found is None:
            sequences.append([])
            found = len(sequences) - 1, length
        sequences[found[0]].append(k)
        if found[1] > sizes[k]:
            rooms.put(found[0], found[1] - sizes[k])
    return sequences


def packed_sequences(documents: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_OF_TEXT) -> DataFrame:
    """Packs the tokens of all documents, each followed by ``end_id``, into sequences of ``length``.

    Returns one row per sequence: ``sequence_id``, ``n_tokens`` (the rest of the
    row is padded with 0), ``input_ids`` (a row of the id matrix), ``cu_seqlens``
    (where segments begin, and the end of the last), ``position_ids`` (from 0
    again in each segment), and the segments' ``doc_ids`` and ``doc_starts``, by which
    cut documents can be put together again.

    Ids and positions are little-endian unsigned integers of 16 bits; of 32 for
    a vocabulary or a length beyond 65,536.

    Each task packs the documents it reads, some millions of tokens at a time.
    Nothing is shuffled and a hot source does not matter.  A NULL text is
    empty and consists of the end mark.  Rows that repeat a doc_id are packed
    one by one.  Columns beside doc_id and text are not read.  An empty table
    gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        id_type = number_type(max(tokenizer.tokenizer.get_vocab_size() - 1, end_id))
        first = TaskContext.get().partitionId() << 33

        def packed(segments: list[tuple], first: int) -> pa.RecordBatch:
            rows = best_fit([len(ids) for _, _, ids in segments], length)
            columns: list[list] = [[] for _ in range(7)]
            for k, members in enumerate(rows):
                own = [segments[m] for m in members]
                ends = np.cumsum([0, *(len(ids) for _, _, ids in own)])
                matrix_row = np.zeros(length, dtype=id_type)
                matrix_row[: ends[-1]] = np.concatenate([ids for _, _, ids in own])
                positions = np.zeros(length, dtype=number_type(length - 1))
                positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
                values = (first + k, int(ends[-1]), matrix_row.tobytes(), ends, positions.tobytes(), [d for d, _, _ in own], [s for _, s, _ in own])
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

        segments, held = [], 0
        schema = None
        for batch in batches:
            schema = schema or pa.schema({
                "sequence_id": pa.int64(), "n_tokens": pa.int32(), "input_ids": pa.binary(), "cu_seqlens": pa.list_(pa.int32()),
                "position_ids": pa.binary(), "doc_ids": pa.list_(batch.column(0).type), "doc_starts": pa.list_(pa.int64()),
            })
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_buffer().to_pybytes()), np.uint32(end_id))
                segments.extend((doc_id, start, ids[start : start + length]) for start in range(0, len(ids), length))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    out = packed(segments, first)
                    first += len(out)
                    segments, held = [], 0
                    yield from (out.slice(k, 1_000) for k in range(0, len(out), 1_000))
        if segments:
            yield packed(segments, first)

    kind = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return rows.mapInArrow(
        run,
        f"sequence_id bigint, n_tokens int, input_ids binary, cu_seqlens array<int>, position_ids binary, "
        f"doc_ids array<{kind}>, doc_starts array<bigint>",
    )


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table as token sequences of 2,048, ready for training."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(read_table(spark, data_dir, "documents"), path)
