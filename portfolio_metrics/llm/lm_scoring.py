"""Cross-entropy difference: how much more a text resembles a target corpus than the whole.

Two bigram models, one of the target texts and one of all texts, share one
smoothing, with the background's counts scaled to the target's size.  A text's
score is the mean difference of its losses under them.  The models know every
word and bigram of the corpus, so they are never in one place: texts are dealt
out in shards, and each shard meets the counts of its own words and bigrams.
A text is left out of the counts it is scored by, or rare bigrams would only
tell which texts are targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portfolio_metrics.sources.tables import read_table

SMOOTHING = 20.0  # tokens of word-frequency evidence mixed into every context
SHARD_BYTES = 12_000_000  # of text, about
RANGE_BYTES = 8_000_000  # of text for each range of keys that is added up at once
MOST_TASKS = 20_000  # that add up ranges; beyond as many ranges, a task takes several, one after another
SUMS = {"shard": "bigint", "range": "bigint", "shared": "binary", "n_target": "binary", "n_all": "binary",
        "words": "bigint", "target_words": "bigint", "all_words": "bigint"}
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit number for each lower-cased word of a text."""
    words = text.lower().split()
    return np.fromiter(map(xxh64_intdigest, words, repeat(0)), dtype=np.uint64, count=len(words))


def count_keys(text: bytes) -> np.ndarray:
    """What a text adds to the counts: its n words, then n - 1 bigrams.  The last bit of a key tells them apart."""
    words = word_hashes(text)
    pairs = (words[:-1] * FACTOR ^ words[:-1] >> np.uint64(32)) + words[1:]
    pairs = (pairs ^ pairs >> np.uint64(29)) * FACTOR
    return np.concatenate([words & ~np.uint64(1), pairs | np.uint64(1)])


def _sums(keys: list[np.ndarray], targets: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of some texts in order, and how often each occurs in target texts and in all."""
    found, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    of_target = np.repeat(np.array(targets, dtype=bool), list(map(len, keys)))
    return found, np.stack([np.bincount(place[of_target], minlength=len(found)), np.bincount(place, minlength=len(found))])


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of so many equal ranges of all keys begins among sorted keys, and where the last one ends."""
    starts = [(r << 64) // ranges for r in range(ranges)]
    return np.append(np.searchsorted(keys, np.array(starts, dtype=np.uint64)), len(keys))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with all their first bytes together, then all second ones: high bytes, mostly 0, then take no room in a shuffle."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def _unpacked(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)[:, 0] if len(data) else np.zeros(0, kind)


def _shard_keys(shard: pa.Table, targets: pa.ChunkedArray) -> tuple[list[np.ndarray], list[bool]]:
    """The keys of each text of a shard, and which texts are targets."""
    keys = [count_keys(text.as_buffer().to_pybytes()) for text in shard["text"]]
    return keys, pc.fill_null(pc.is_in(shard["doc_id"], value_set=pc.drop_null(targets)), False).to_pylist()


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a range's keys over all shards, returned to each shard for those of its keys that others have, too.

    A shard knows its keys, so marks in their order are enough.  Every shard
    also gets the range's number of words, different and in all.
    """
    def finished(shards: list[int], blocks: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, place = np.unique(np.concatenate(blocks), return_inverse=True)
        total = np.stack([np.bincount(place, row, len(found)) for row in np.concatenate(counts, axis=1)]).astype(np.uint64)
        words = found % np.uint64(2) == 0
        facts = [int(words.sum()), *map(int, total[:, words].sum(axis=1))]
        ends = np.cumsum(list(map(len, blocks)))
        for shard, own, where in zip(shards, counts, np.split(place, ends[:-1])):
            shared = total[1, where] > own[1]
            sums = [_packed(np.ascontiguousarray(row)) for row in total[:, where[shared]]]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (shard, at, np.packbits(shared).tobytes(), *sums, *facts)], list(SUMS))

    at, shards, blocks, counts = None, [], [], []
    for batch in batches:
        for shard, block_range, steps, *own in zip(*batch.columns):
            if block_range.as_py() != at and shards:
                yield from finished(shards, blocks, counts)
                shards, blocks, counts = [], [], []
            at = block_range.as_py()
            shards.append(shard.as_py())
            blocks.append(np.cumsum(_unpacked(steps.as_buffer(), np.uint64), dtype=np.uint64))
            counts.append(np.stack([_unpacked(n.as_buffer(), np.uint32) for n in own]))
    if shards:
        yield from finished(shards, blocks, counts)


def text_losses(counts: np.ndarray, n_words: int, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """Mean loss per word under the target and the background model.

    ``counts`` has a row for each model with the counts of the text's keys, in
    the order of ``count_keys``; ``totals`` has the models' words.  The end of
    a text follows its last word, so each word is a context as often as it occurs.
    """
    totals = np.maximum(totals, 1.0)[:, None]
    scale = totals[0] / totals  # the background as if it were as large as the target
    words, pairs = np.split(counts * scale, [n_words], axis=1)
    share = (words + 1) / (totals * scale + vocabulary)
    followed = (pairs + SMOOTHING * share[:, 1:]) / (words[:, :-1] + SMOOTHING)
    return -(np.log(share[:, 0]) + np.log(followed).sum(axis=1)) / n_words


def cross_entropy_difference(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Scores every text by its loss under a model of the target texts minus that under a model of all texts.

    ``target_ids`` names the target documents (column doc_id).  Returns one row
    per input row: ``doc_id``, ``n_words``, ``target_loss``,
    ``background_loss`` (nats per word) and ``score``, their difference: the
    lower, the more a text is like the target.

    Texts without words, NULL included, score 0.  Repeated ids in
    ``target_ids`` count once; rows that repeat a doc_id are scored one by one.
    Without any target text the target model is uniform.  Other columns are not
    read.  An empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards, ranges = n_bytes // SHARD_BYTES + 1, n_bytes // RANGE_BYTES + 1
    # Texts without an id are no targets and can go anywhere.
    anywhere = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = texts.withColumn("shard", F.pmod(anywhere, F.lit(shards)))
    listed = target_ids.select("doc_id").distinct().withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))

    def count(key: tuple, shard: pa.Table, targets: pa.Table) -> pa.Table:
        found, counts = _sums(*_shard_keys(shard, targets["doc_id"]))
        places, rows = _ranges(found, ranges), []
        for r, (start, end) in enumerate(zip(places, places[1:]) if len(shard) else ()):
            steps = np.diff(found[start:end], prepend=np.uint64(0))
            rows.append((key[0].as_py(), r, _packed(steps), *(_packed(row[start:end].astype(np.uint32)) for row in counts)))
        names = ["shard", "range", "steps", "n_target", "n_all"]
        return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(list(zip(names, (pa.int64(), pa.int64(), *[pa.binary()] * 3)))))

    blocks = dealt.groupBy("shard").cogroup(listed.groupBy("shard")).applyInArrow(
        count, "shard bigint, range bigint, steps binary, n_target binary, n_all binary")
    sums = blocks.repartition(min(ranges, MOST_TASKS), "range").sortWithinPartitions("range").mapInArrow(_added_up, ", ".join(f"{k} {v}" for k, v in SUMS.items()))

    def score(shard: pa.Table, known: pa.Table) -> pa.Table:
        keys, targets = _shard_keys(shard, known["doc_id"])
        found, counts = _sums(keys, targets)
        places, totals = _ranges(found, ranges), np.zeros(3)
        for row in known.filter(pc.is_valid(known["range"])).drop_columns(["doc_id"]).to_pylist():
            start, end = places[row["range"]], places[row["range"] + 1]
            shared = start + np.flatnonzero(np.unpackbits(np.frombuffer(row["shared"], np.uint8), count=end - start))
            counts[:, shared] = [_unpacked(row[name], np.uint64) for name in ("n_target", "n_all")]
            totals += [row["words"], row["target_words"], row["all_words"]]
        sizes, losses = [], np.zeros((len(keys), 2))
        for k, (own, target) in enumerate(zip(keys, targets)):
            sizes.append((len(own) + 1) // 2)
            if len(own):
                different, place, times = np.unique(own, return_inverse=True, return_counts=True)
                without = np.array([[int(target)], [1]])  # the text itself is left out
                others = counts[:, np.searchsorted(found, different)] - without * times
                losses[k] = text_losses(others[:, place], sizes[-1], totals[1:] - without[:, 0] * sizes[-1], totals[0])
        columns = [shard["doc_id"], pa.array(sizes, pa.int64()), pa.array(losses[:, 0]), pa.array(losses[:, 1])]
        return pa.table(columns, names=["doc_id", "n_words", "target_loss", "background_loss"])

    # The texts are dealt out alike for counting and for scoring, so Spark shuffles them once for both.
    kind = dict(documents.dtypes)["doc_id"]
    told = sums.unionByName(listed, allowMissingColumns=True)
    scored = dealt.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(
        score, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def cross_entropy_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to those labelled good and not toxic, against the corpus as a whole."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good)
