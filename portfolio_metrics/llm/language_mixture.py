"""Languages of a text and their shares, from runs of letters.

Labelled texts give each language its frequencies of four-byte runs.  A text is
cut into short stretches, and each language says how likely it makes each of
them.  Expectation-maximisation finds the shares of the languages that explain
all stretches best.  Every language more explains them a little better, so a set
of languages pays a price for its size, and the set with the best balance wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.sources.tables import read_table

SLOTS = 1 << 16  # of run frequencies; runs share one if their hashes do
BLOCKS = 16  # pieces of a language's frequencies that are summed up apart
STRETCH = 32  # runs that are judged together
UNSEEN = 0.5  # count that every slot has from the start
STEPS = 12  # of expectation-maximisation
PRICE = 4.0  # of one language more, in units of half the logarithm of the number of stretches
PIECE = 1 << 20  # bytes of a long text that are read at a time
NO_LANGUAGE = "und"

#: Everything in ASCII that is not a letter counts as a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def run_slots(text: bytes) -> Iterator[np.ndarray]:
    """Slots of all four-byte runs of a text in small letters, in pieces of whole stretches."""
    letters = np.frombuffer(b"  " + text.translate(LETTERS) + b"  ", dtype=np.uint8)
    for start in range(0, len(letters) - 3, PIECE):
        b = letters[start : start + PIECE + 3].astype(np.uint32)
        runs = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
        yield (runs * np.uint32(2_654_435_761)) >> np.uint32(16)


def small_letters(texts: pa.Array) -> Iterator[bytes]:
    for text in pc.utf8_lower(pc.fill_null(texts, "")):
        yield text.as_buffer().to_pybytes()


def run_frequencies(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``text`` and ``lang``, and the logarithm of each slot's share in each of them.

    All texts count.  What reaches the driver is one table of fixed size for each language.
    """
    size = SLOTS // BLOCKS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(1).to_pylist(), small_letters(batch.column(0))):
                own = counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
                for slots in run_slots(text):
                    if len(slots) < SLOTS // 8:
                        np.add.at(own, slots, 1)
                    else:
                        own += np.bincount(slots, minlength=SLOTS)
        for lang, own in counts.items():
            blocks = [part.astype("<i8").tobytes() for part in own.reshape(BLOCKS, size)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BLOCKS), pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())],
                                             ["lang", "block", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, block, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                counts = np.frombuffer(counts, "<i8")
                sums[lang, block] = sums[lang, block] + counts if (lang, block) in sums else counts
        if sums:
            langs, blocks = zip(*sums)
            yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(blocks, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                             ["lang", "block", "counts"])

    schema = "lang string, block int, counts binary"
    parts = labelled.select("text", "lang").mapInArrow(counted, schema).repartition("lang", "block").mapInArrow(summed, schema).collect()
    languages = sorted({row["lang"] for row in parts})
    counts = np.full((SLOTS, len(languages)), UNSEEN)
    for row in parts:
        counts[row["block"] * size : (row["block"] + 1) * size, languages.index(row["lang"])] += np.frombuffer(row["counts"], "<i8")
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def stretch_likelihoods(text: bytes, frequencies: np.ndarray) -> np.ndarray:
    """Logarithm of each stretch's likelihood in each language."""
    return np.concatenate([np.add.reduceat(frequencies[slots], np.arange(0, len(slots), STRETCH)) for slots in run_slots(text)])


def language_shares(stretches: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the logarithm of the text's likelihood with them.

    ``stretches`` are those of all texts in a row; each text begins at its entry
    of ``starts`` and ``allowed`` says which languages it may hold.
    """
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(stretches))))
    best = np.where(allowed[text], stretches, -np.inf).max(axis=1, keepdims=True)
    likelihoods = np.where(allowed[text], np.exp(stretches - best), 0)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    lengths = np.bincount(text)[:, None]
    for _ in range(STEPS):
        owned = shares[text] * likelihoods
        owned /= owned.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(owned, starts) / lengths
    total = np.log((shares[text] * likelihoods).sum(axis=1)) + best[:, 0]
    return shares, np.add.reduceat(total, starts)


def chosen_shares(stretches: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text's best set.

    Sets grow by the languages' shares when all are allowed.  One language more
    has to make the text likelier by more than its price; growing ends when no
    text gains.
    """
    languages = stretches.shape[1]
    wide, _ = language_shares(stretches, starts, np.ones((len(starts), languages), dtype=bool))
    rank = np.argsort(np.argsort(-wide, axis=1, kind="stable"), axis=1)
    price = PRICE * np.log(np.diff(np.append(starts, len(stretches))) + 1) / 2
    chosen, reached = language_shares(stretches, starts, rank < 1)
    for size in range(2, languages + 1):
        shares, likelihood = language_shares(stretches, starts, rank < size)
        better = likelihood - price * (size - 1) > reached
        if not better.any():
            break
        chosen[better], reached[better] = shares[better], (likelihood - price * (size - 1))[better]
    return chosen


def language_mixtures(documents: DataFrame, languages: list[str], frequencies: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, the main language of ``text``, its share as ``score``, and all languages found with their shares.

    Texts that are NULL or have no letter are ``und`` with a score of 0, and so
    are all texts if no language was learned.  Of equal shares the first
    language in the alphabet leads.  Repeated rows are judged each.
    """
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double, mixture map<string,double>"
    kinds = pa.map_(pa.string(), pa.float64())

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letters = pc.fill_null(pc.match_substring_regex(batch.column(2), r"\p{L}"), False).to_pylist()
            found = [stretch_likelihoods(t, frequencies) if ok and languages else None for t, ok in zip(small_letters(batch.column(2)), has_letters)]
            told = [i for i, f in enumerate(found) if f is not None]
            predicted, score, mixtures = [NO_LANGUAGE] * len(found), [0.0] * len(found), [[] for _ in found]
            if told:
                sizes = [len(found[i]) for i in told]
                shares = chosen_shares(np.concatenate([found[i] for i in told]).astype(np.float64), np.cumsum([0, *sizes[:-1]]))
                for i, own in zip(told, shares):
                    lead = int(own.argmax())
                    predicted[i], score[i] = languages[lead], min(1.0, float(own[lead]))
                    mixtures[i] = [(languages[k], float(own[k])) for k in np.flatnonzero(own > 0)]
            columns = [batch.column(0), batch.column(1), pa.array(predicted), pa.array(score), pa.array(mixtures, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score", "mixture"])

    return documents.select("doc_id", "held_out", "text").mapInArrow(judged, schema)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; a fifth of them, picked by ``doc_id``, teaches nothing and is marked ``held_out``."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    lessons = documents.filter(~F.col("held_out") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    return language_mixtures(documents, *run_frequencies(lessons))
