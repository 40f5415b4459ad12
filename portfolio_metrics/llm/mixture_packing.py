"""Packing into training windows with a fixed mixture of sources.

Every source is a queue of tokens.  Deficit round-robin gives each queue its
share of every window, carries the fraction of a token that it could not serve
to the next window, and lets the others take over when a queue runs dry.  What
a queue has served after any number of windows follows from its totals alone,
so the schedule is a short table.  Each task cuts the documents it holds by
that table.  No tokens move between tasks, and deficits carry over from one
task's documents to the next by construction.

Sources too small for a part of every window share one queue.  In it, whole
documents take turns such that each source is used up at the same pace.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics.llm.words import word_tokenizer
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

WINDOW = 2_048
END_OF_TEXT = 1
LEAST_TOKENS = 8  # of a window; sources whose share of the tokens gives them fewer queue together
TURN_TOKENS = 1_000_000  # of that queue, about, are put in order at once
ROWS = 500  # documents whose tokens a task holds at once


class Phase(NamedTuple):
    """Windows in a row that share one size and one set of quotas."""

    first: int  # number of the first window
    windows: int
    size: int  # tokens in each window
    served: tuple[int, ...]  # tokens that each queue has given before
    quotas: tuple[float, ...]  # tokens of each queue in a window, added up from the first queue on

    def served_after(self, queue: int, windows: np.ndarray) -> np.ndarray:
        """Tokens that the queue has given once so many windows of this phase are full."""
        below = self.quotas[queue - 1] if queue else 0.0
        return self.served[queue] + (np.floor(self.quotas[queue] * windows) - np.floor(below * windows)).astype(np.int64)

    def place_before(self, queue: int, window: np.ndarray) -> np.ndarray:
        """Where the queue's tokens begin inside a window of this phase."""
        if not queue:
            return np.zeros(len(window), dtype=np.int64)
        below = self.quotas[queue - 1]
        return (np.floor(below * (window + 1)) - np.floor(below * window)).astype(np.int64)


def schedule(totals: list[int], weights: list[float], window: int = WINDOW) -> list[Phase]:
    """Deficit round-robin over queues of ``totals`` tokens, as phases of constant quotas.

    Each window takes tokens in proportion to the weights of the queues that
    still have some.  What is left at the end fills windows whose sizes are
    powers of two, so nothing is padded.  There are at most a few phases for
    each queue, however many windows there are.
    """
    if window < 4 * len(totals):
        raise ValueError(f"a window of {window} tokens is too short to mix {len(totals)} queues")
    phases, served, first = [], [0] * len(totals), 0
    while (left := [t - s for t, s in zip(totals, served, strict=True)]) and (remaining := sum(left)):
        size = window if remaining >= window else 1 << (remaining.bit_length() - 1)
        active = [w if rest else 0.0 for w, rest in zip(weights, left, strict=True)]
        if not any(active):
            active = [float(rest) for rest in left]
        quotas = _quotas(active, window)
        windows = min(int((rest - 2) // q) for rest, q in zip(left, quotas, strict=True) if q) if size == window else 0
        if windows < 1:
            windows, quotas = 1, _whole_quotas([size * w / sum(active) for w in active], left, size)
        ends = np.cumsum(quotas)
        ends[np.flatnonzero(np.array(quotas))[-1] :] = size
        phase = Phase(first, windows, size, tuple(served), tuple(float(x) for x in ends))
        phases.append(phase)
        served = [int(phase.served_after(k, np.array([windows]))[0]) for k in range(len(totals))]
        first += windows
    return phases


def _quotas(weights: list[float], size: int) -> list[float]:
    """Tokens of each queue in a window, in proportion to the weights but at least one.

    From one token on, rounding never takes back what a queue has served.
    """
    total = sum(weights)
    small = [0 < size * w < 1.1 * total for w in weights]
    rest = sum(w for w, s in zip(weights, small, strict=True) if not s)
    return [1.0 if s else (size - sum(small)) * w / rest if w else 0.0 for w, s in zip(weights, small, strict=True)]


def _whole_quotas(quotas: list[float], left: list[int], size: int) -> list[int]:
    """Whole quotas for a single window, which empties the queues that run dry; the fullest queue makes up for it."""
    out = [rest if rest <= q + 2 else int(q) for q, rest in zip(quotas, left, strict=True)]
    missing = size - sum(out)
    for k in sorted(range(len(out)), key=lambda k: out[k] - left[k]):
        more = max(min(missing, left[k] - out[k]), -out[k])
        out[k] += more
        missing -= more
    return out


def queue_ends(phases: list[Phase], queue: int) -> list[int]:
    """Tokens that the queue has served by the end of each phase."""
    return [int(p.served_after(queue, np.array([p.windows]))[0]) for p in phases]


def pieces(phases: list[Phase], ends: list[int], queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, window number, offset there) for ``length`` tokens of a queue from ``start`` on."""
    at, stop = start, start + length
    while at < stop:
        number = bisect_right(ends, at)
        phase, until = phases[number], min(stop, ends[number])
        quota = phase.quotas[queue] - (phase.quotas[queue - 1] if queue else 0.0)
        low = max(int((at - phase.served[queue]) / quota) - 2, 0)
        high = min(int((until - phase.served[queue]) / quota) + 3, phase.windows)
        windows = np.arange(low, high)
        begins = phase.served_after(queue, windows)
        cut_from = np.maximum(begins, at)
        cut_to = np.minimum(phase.served_after(queue, windows + 1), until)
        offsets = phase.place_before(queue, windows) + cut_from - begins
        for k in np.flatnonzero(cut_to > cut_from):
            yield int(cut_from[k]) - start, int(cut_to[k] - cut_from[k]), phase.first + int(windows[k]), int(offsets[k])
        at = until


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that long documents do not fill a task's memory."""
    for batch in batches:
        yield from (batch.slice(k, ROWS) for k in range(0, len(batch), ROWS))


def _tokenized(documents: DataFrame, tokenizer_path: str, source: str) -> DataFrame:
    """Token ids of every document, with the tokens of its source that the same task has met before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        met: dict[str, int] = {}
        for batch in _slices(batches):
            ids, sizes, before = [], [], []
            for name, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                found = np.append(tokenizer.encode(text.as_buffer().to_pybytes()), np.uint32(END_OF_TEXT))
                ids.append(found.astype("<u4").tobytes())
                sizes.append(len(found))
                before.append(met.get(name, 0))
                met[name] = before[-1] + len(found)
            columns = [batch.column(0), batch.column(1), batch.column(3)]
            more = [pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns + more, ["doc_id", "source", "part", "before", "tokens", "ids"])

    rows = documents.select(
        "doc_id",
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        F.spark_partition_id().alias("part"),
    )
    kind = dict(documents.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, source string, part int, before bigint, tokens bigint, ids binary")


def _take_turns(rows: DataFrame, total: int) -> DataFrame:
    """Puts documents of many sources in one queue of ``total`` tokens, so that all sources last until its end.

    A document's turn is how far its source has got by then, from 0 to 1.
    Where in the document that is taken differs by source, so that sources of
    a single document spread over the whole queue.
    """
    inside = F.pmod(F.xxhash64("source"), F.lit(2**20)) / 2.0**20
    turn = (F.col("earlier") + F.col("before") + inside * F.col("tokens")) / F.col("source_tokens")
    rows = rows.withColumn("turn", turn).withColumn("span", F.floor(F.col("turn") * (total // TURN_TOKENS + 1)))
    spans = rows.groupBy("span").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = materialize(spans.select("span", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("span_start")), "queue-spans")
    order = Window.partitionBy("span").orderBy("turn", "source", "part", "before").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("in_span", F.coalesce(F.sum("tokens").over(order), F.lit(0))).join(spans, "span")
    return placed.withColumn("at", F.col("span_start") + F.col("in_span"))


def mixture_windows(
    documents: DataFrame, tokenizer_path: str, source: str = "source", weights: Mapping[str, float] | None = None, window: int = WINDOW
) -> DataFrame:
    """Packs all documents into windows that each hold the sources in fixed proportions of tokens.

    ``weights`` gives the proportions by source; left out, they are the
    sources' shares of all tokens, which lasts until the final window.  Sources
    without a weight queue together under the sum of their shares; without any
    weights, those do that would get under ``LEAST_TOKENS`` of a window.  In
    that queue whole documents take turns by the sources' shares.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its
    document's tokens, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit
    ids), ``doc_tokens``, ``sequence_id``, ``offset`` there, and ``source``.
    All windows are full: the rest of the corpus makes windows of 1,024, 512
    and so on.

    A NULL text is empty and consists of the end mark alone; a NULL source is
    the source ''.  Rows that repeat a doc_id are packed one by one.  Other
    columns are not read.  An empty table gives an empty result.
    """
    stored = materialize(_tokenized(documents, tokenizer_path, source), "token-ids")
    parts = materialize(stored.groupBy("source", "part").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    by_source = materialize(parts.groupBy("source").agg(F.sum("tokens").alias("source_tokens")), "source-totals")
    # The sources with a weight come to the driver, or window / LEAST_TOKENS at most.
    own = F.col("source").isin(list(weights)) if weights is not None else F.col("source_tokens") * window >= total * LEAST_TOKENS
    large = {r["source"]: r["source_tokens"] for r in by_source.filter(own).collect()}
    names = sorted(large)
    totals = [*(large[name] for name in names), total - sum(large.values())]
    shares = [weights[name] if weights is not None else large[name] / total for name in names]
    phases = schedule(totals, [*shares, totals[-1] / total if total else 0.0], window)

    numbers = F.create_map(*[F.lit(x) for k, name in enumerate(names) for x in (name, k)]) if names else None
    queue = F.coalesce(numbers[F.col("source")], F.lit(len(names))) if names else F.lit(0)
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        parts.join(by_source, "source").select(
            "source", "part", "source_tokens", queue.alias("queue"), F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("earlier")
        ),
        "queue-offsets",
    )

    ends = [queue_ends(phases, k) for k in range(len(totals))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, cut = [], []
            doc_ids, start, queues, ids = (batch.column(k) for k in range(4))
            for k, (begin, number, data) in enumerate(zip(start.to_pylist(), queues.to_pylist(), ids)):
                view = memoryview(data.as_buffer())
                for piece in pieces(phases, ends[number], number, begin, len(view) // 4):
                    content = view[4 * piece[0] : 4 * (piece[0] + piece[1])]
                    rows.append((k, *piece, zlib.crc32(content), len(view) // 4))
                    cut.append(content.tobytes())
            table = np.array(rows, dtype=np.int64).reshape(-1, 7)
            take = pa.array(table[:, 0])
            columns = [pa.array(table[:, c]) for c in (1, 2, 5, 6, 3, 4)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(take), *columns, pa.array(cut, pa.binary()), batch.column(4).take(take)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "source"],
            )

    rows, columns = stored.join(offsets, ["source", "part"]), ["doc_id", "at", "queue", "ids", "source"]
    placed = rows.filter(F.col("queue") < len(names)).withColumn("at", F.col("earlier") + F.col("before")).select(columns)
    if totals[-1]:
        placed = placed.union(_take_turns(rows.filter(F.col("queue") == len(names)), totals[-1]).select(columns))
    kind = dict(documents.dtypes)["doc_id"]
    return placed.mapInArrow(
        run,
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, ids binary, source string",
    )


def mixture_windows_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each token of the ``documents`` table lies in windows of 2,048 that all mix the sources alike."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return mixture_windows(read_table(spark, data_dir, "documents"), path).drop("ids")
