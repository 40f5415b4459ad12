"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a learned codebook.

Components become integers, so all sums and distances are exact and the same on
any cluster.  A task sorts the different parts among its vectors and walks them
depth first as a trie of components: parts that begin alike share the distances
to all codebook entries that these components add up to.  Equal parts are measured once and
weigh as often as they occur.  No vector is shuffled; tasks send only sums for
each codebook entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portfolio_metrics.operators.joins import join_per_key, materialize
from portfolio_metrics.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256  # whole numbers between two components that differ by 1
LARGEST = 1 << 27  # beyond it, squared distances would not fit 64 bits
BLOCK_ROWS = 65_536  # vectors whose parts share one trie
SMALL_SUBTREE = 1_024  # leaves that are measured in one step


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For different parts in lexicographic order: the nearest entry of each (the lower one of two) and its squared distance.

    The parts are the leaves of a trie of components.  It is walked depth first
    with one vector of distances to all entries for the prefix so far, from
    which every part that continues the prefix starts.
    """
    entry, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)

    def visit(start: int, end: int, place: int, so_far: np.ndarray) -> None:
        if end - start <= SMALL_SUBTREE or place == parts.shape[1]:
            found = _leaf_distances(parts[start:end, place:], codebook[:, place:], so_far)
            entry[start:end] = nearest = found.argmin(axis=1)
            distance[start:end] = found[np.arange(end - start), nearest]
            return
        column = parts[start:end, place]
        turns = [start, *(np.flatnonzero(column[1:] != column[:-1]) + start + 1).tolist(), end]
        for first, last in zip(turns, turns[1:]):
            visit(first, last, place + 1, so_far + np.square(parts[first, place] - codebook[:, place]))

    visit(0, len(parts), 0, np.zeros(len(codebook), dtype=np.int64))
    return entry, distance


def _leaf_distances(parts: np.ndarray, codebook: np.ndarray, so_far: np.ndarray) -> np.ndarray:
    """Distances of a small subtree's leaves to all entries; each prefix inside it is measured once, too."""
    new = np.zeros(len(parts), dtype=bool)
    new[0] = True
    distances, first = so_far[None, :], np.zeros(1, dtype=np.int64)  # of each prefix, and the part it begins at
    for place in range(parts.shape[1]):
        new[1:] |= parts[1:, place] != parts[:-1, place]
        longer = np.flatnonzero(new)
        shorter = np.searchsorted(first, longer, side="right") - 1
        distances, first = distances[shorter] + np.square(parts[longer, place][:, None] - codebook[:, place]), longer
    return distances


def different_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    which = np.empty(len(parts), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return ranked[starts], which, np.diff(np.append(starts, len(parts)))


def whole_components(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be coded, and their components as whole numbers, always rounded down.

    NULL vectors, other lengths than ``width`` and vectors with a NULL or non-finite component cannot.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors.filter(pa.array(fits))).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    fits[fits] = finite
    numbers = np.floor(values[finite] * STEPS)
    if numbers.size and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // STEPS} in size have distances that do not fit 64 bits")
    return fits, numbers.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that can be coded, in blocks of a bounded size, with their components; ``vector`` is the last column."""
    held, numbers, rows = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            piece = batch.slice(start, BLOCK_ROWS)
            fits, found = whole_components(piece.column(piece.num_columns - 1), width)
            held.append(piece.filter(pa.array(fits)))
            numbers.append(found)
            rows += len(found)
            if rows >= BLOCK_ROWS:
                yield pa.Table.from_batches(held), np.concatenate(numbers)
                held, numbers, rows = [], [], 0
    if rows:
        yield pa.Table.from_batches(held), np.concatenate(numbers)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The parts of the vectors with the smallest ids (a NULL id comes last), as parts x entries x places.

    Equal ids go by their vectors.  The first such vector sets the length that
    all others need; None if no vector can be coded.
    """
    size = F.size("vector")
    usable = (size > 0) & (size % parts == 0) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    in_order = vectors.filter(usable).orderBy(F.col("id").asc_nulls_last(), "vector").select("vector")
    rows = in_order.limit(entries).collect()
    if rows and any(len(r[0]) != len(rows[0][0]) for r in rows):
        rows = in_order.filter(size == len(rows[0][0])).limit(entries).collect()
    if not rows:
        return None
    numbers = np.floor(np.array([r[0] for r in rows], dtype=np.float64) * STEPS).astype(np.int64)
    return numbers.reshape(len(rows), parts, -1).transpose(1, 0, 2).copy()


def moved_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without parts stay."""
    parts, entries, places = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for _, numbers in _blocks(batches, parts * places):
            for part in range(parts):
                values, _, times = different_parts(numbers[:, part * places : (part + 1) * places])
                entry, _ = nearest_entries(values, codebooks[part])
                np.add.at(counts[part], entry, times)
                np.add.at(totals[part], entry, values * times[:, None])
        part, entry = np.nonzero(counts)
        for place in range(places) if len(part) else ():
            columns = [part, entry, np.full(len(part), place), counts[part, entry], totals[part, entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

    sums = vectors.select("vector").mapInArrow(summed, "part bigint, entry bigint, place bigint, n bigint, total bigint")
    moved = codebooks.copy()
    for part, entry, place, n, total in sums.groupBy("part", "entry", "place").agg(F.sum("n"), F.sum("total")).collect():
        moved[part, entry, place] = total // n
    return moved


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all vectors, given as ``id``, ``label`` and ``vector``, and the codebooks they refer to.

    Returns ``id``, ``label``, ``code`` (two hex digits for each part) and
    ``error``, the squared distance to what the code stands for.  Only the
    codebooks, whose size is fixed, pass through the driver.  The vectors are read once a
    round.  Repeated rows are coded each; vectors that cannot be coded are left out.
    """
    vectors = vectors.select("id", "label", "vector")
    codebooks = first_codebooks(vectors, parts, entries)
    schema = T.StructType([*vectors.schema.fields[:2], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    for _ in range(rounds):
        codebooks = moved_codebooks(vectors, codebooks)
    places, digits = codebooks.shape[2], np.array([f"{i:02x}" for i in range(entries)])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers in _blocks(batches, parts * places):
            code, error = np.empty((len(numbers), parts), dtype="<U2"), np.zeros(len(numbers), dtype=np.int64)
            for part in range(parts):
                values, which, _ = different_parts(numbers[:, part * places : (part + 1) * places])
                entry, distance = nearest_entries(values, codebooks[part])
                code[:, part] = digits[entry][which]
                error += distance[which]
            texts = pa.array(code.view(f"<U{2 * parts}")[:, 0].tolist(), pa.string())
            out = rows.select(["id", "label"]).append_column("code", texts).append_column("error", pa.array(error))
            yield from out.combine_chunks().to_batches()

    return vectors.mapInArrow(coded, schema), codebooks


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error summed over each label and a digest of the codebooks."""
    embeddings = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    coded, codebooks = vector_codes(embeddings)
    coded = materialize(coded, "vector_codes")
    digest = hashlib.sha256(b"" if codebooks is None else ",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_per_key(coded, of_label, ["label"], "label_errors").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
