"""Removal of passages that occur more than once, by automata of repeated phrases.

A passage is a window of ``passage`` words in a row.  Three passes over the texts:

1. Find candidates.  Every window has one anchor, the smallest hash among its
   short phrases, and equal windows have equal anchors.  Few anchors cover all
   windows, so counting anchors tells cheaply where repeats can be.
2. Confirm passages.  Windows with a repeated anchor are counted themselves.
3. Locate.  Documents are dealt out in shards.  Each shard compiles its own
   confirmed passages into an Aho-Corasick automaton and streams its documents
   through it.  A shard's automaton is as large as the repeats in its own
   documents, whatever the corpus.

The automaton reads a phrase of ``passage / 5`` words as one symbol, written in
three letters, so a passage is five symbols and a document is read once for each
way to start counting phrases.  A symbol is a 21-bit hash; a passage is told
apart by 105 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portfolio_metrics.llm import sieve
from portfolio_metrics.sources.tables import read_table

PASSAGE = 35
SYMBOLS = 5  # of a passage
LETTERS = 3  # of a symbol, 7 bits each
ANCHOR_WORDS = 8
SHARD_BYTES = 4_000_000  # of text, about
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words, repeat(0)), dtype=np.uint64, count=len(words))


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    n = len(words) - length + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * FACTOR + words[k : k + n]
    out ^= out >> np.uint64(32)
    out *= FACTOR
    return out ^ (out >> np.uint64(29))


def window_anchors(words: np.ndarray, passage: int) -> np.ndarray:
    """The smallest phrase hash inside every window of ``passage`` words."""
    phrases = phrase_hashes(words, ANCHOR_WORDS)
    span, width = passage - ANCHOR_WORDS + 1, 1
    while 2 * width <= span:  # minima of 2, 4, 8 ... phrases in a row
        phrases, width = np.minimum(phrases[:-width], phrases[width:]), 2 * width
    return np.minimum(phrases[: len(phrases) - (span - width)], phrases[span - width :])


def window_keys(words: np.ndarray, passage: int) -> np.ndarray:
    """Every window's symbols, as a table of (window, symbol)."""
    step = passage // SYMBOLS
    symbols = phrase_hashes(words, step) >> np.uint64(64 - 7 * LETTERS)
    n = len(words) - passage + 1
    return np.stack([symbols[k * step : k * step + n] for k in range(SYMBOLS)], axis=1)


def packed_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Five symbols of 21 bits as two longs, the form in which they travel."""
    a, b, c, d, e = symbols.astype(np.int64).T
    return a << 42 | b << 21 | c, d << 21 | e


def unpacked_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    low = 2**21 - 1
    return np.stack([first >> 42, first >> 21 & low, first & low, second >> 21, second & low], axis=1).astype(np.uint64)


def letters(symbols: np.ndarray) -> str:
    """Symbols as text: the k-th letter of a symbol comes from the k-th group of 128 characters."""
    codes = np.stack([(symbols >> np.uint64(7 * k)).astype(np.uint32) % 128 + 128 * (k + 1) for k in range(LETTERS)], axis=-1)
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def covered_words(n_words: int, starts: np.ndarray, passage: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + passage, minlength=n_words + 1)
    return np.cumsum(change)[:n_words] > 0


class PassageAutomaton:
    """Finds all confirmed passages of a shard in a text."""

    def __init__(self, symbols: np.ndarray, passage: int):
        self.passage, self.automaton = passage, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        text, size = letters(symbols), SYMBOLS * LETTERS
        for k in range(0, len(text), size):
            self.automaton.add_word(text[k : k + size])
        if len(symbols):
            self.automaton.make_automaton()

    def starts(self, words: np.ndarray) -> np.ndarray:
        """First words of all passages that occur in the text."""
        if not len(self.automaton) or len(words) < self.passage:
            return np.zeros(0, np.int64)
        step = self.passage // SYMBOLS
        symbols = phrase_hashes(words, step) >> np.uint64(64 - 7 * LETTERS)
        found = []
        for first in range(min(step, len(symbols))):
            ends = [end for end, _ in self.automaton.iter(letters(symbols[first::step]))]
            found.append((np.array(ends, dtype=np.int64) // LETTERS - SYMBOLS + 1) * step + first)
        return np.concatenate(found)


def _repeated_anchors(texts: DataFrame, passage: int) -> DataFrame:
    """Hashes of the anchors that occur at two places or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column(0):
                words = word_hashes(text.as_buffer().to_pybytes().split())
                if len(words) >= passage:
                    phrases, anchors = phrase_hashes(words, ANCHOR_WORDS), np.unique(window_anchors(words, passage))
                    # All places of the phrase count, also those where it is no window's anchor.
                    place = np.minimum(np.searchsorted(anchors, phrases), len(anchors) - 1)
                    found.append(phrases[anchors[place] == phrases])
            anchors, counts = np.unique(np.concatenate(found), return_counts=True)
            columns = [pa.array(anchors.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int8))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "n"])

    anchors = texts.select("text").mapInArrow(run, "anchor bigint, n tinyint")
    return anchors.groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select("anchor")


def _candidate_windows(texts: DataFrame, passage: int, bits) -> DataFrame:
    """Windows whose anchor may be repeated: (a, b) with the shard and how often they occur in the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, keys = [np.zeros(0, np.int32)], [np.zeros((0, SYMBOLS), np.uint64)]
            for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_buffer().to_pybytes().split())
                if len(words) >= passage:
                    maybe = sieve.may_contain(bits.value, window_anchors(words, passage).view(np.int64))
                    keys.append(window_keys(words, passage)[maybe])
                    shards.append(np.full(len(keys[-1]), shard, np.int32))
            table = pd.DataFrame(dict(zip("ab", packed_keys(np.concatenate(keys)))) | {"shard": np.concatenate(shards)})
            counts = table.groupby(["shard", "a", "b"], sort=False).size().clip(upper=2).astype("int8").reset_index(name="n")
            yield pa.RecordBatch.from_pandas(counts[["a", "b", "shard", "n"]], preserve_index=False)

    return texts.select("shard", "text").mapInArrow(run, "a bigint, b bigint, shard int, n tinyint")


def remove_repeated_phrases(documents: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Removes every word that lies in a passage found at another place too, in the same document or elsewhere.

    Words are runs without ASCII white space, compared as they are.  Passages
    are judged on the input, so all copies go.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left,
    joined by single spaces.

    ``passage`` must be a multiple of five and at least ten.  A NULL text has no
    words; a text shorter than a passage stays as it is.  Rows that repeat a
    doc_id are documents of their own, and so remove each other.  Columns
    beside doc_id and text are not read.  An empty table gives an empty result.
    """
    if passage % SYMBOLS or passage < 2 * SYMBOLS:
        raise ValueError("passage must be a multiple of 5 and at least 10")
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SHARD_BYTES + 1)).cast("int"))

    bits = sieve.bit_array(sieve.bit_table(_repeated_anchors(texts, passage), F.col("anchor")))
    bits = documents.sparkSession.sparkContext.broadcast(bits)
    windows = _candidate_windows(texts, passage, bits)
    places = F.sum("n").over(Window.partitionBy("a", "b"))
    confirmed = windows.withColumn("places", places).filter("places > 1").select("shard", "a", "b")

    def locate(passages: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = PassageAutomaton(unpacked_keys(passages["a"].to_numpy(), passages["b"].to_numpy()), passage)
        n_words, n_removed, kept = [], [], []
        for text in shard["text"]:
            words = text.as_buffer().to_pybytes().split()
            gone = covered_words(len(words), automaton.starts(word_hashes(words)), passage)
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
        columns = [shard["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = dict(documents.dtypes)["doc_id"]
    return confirmed.groupBy("shard").cogroup(texts.groupBy("shard")).applyInArrow(
        locate, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string"
    )


def remove_repeated_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of the ``documents`` table without passages of 35 words that occur again."""
    found = remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

