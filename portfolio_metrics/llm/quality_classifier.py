"""Quality scores from word vectors by random indexing and a small neural network.

Every word has a fixed sparse random vector.  Its meaning vector is the sum of
the random vectors of the words around it, over all texts of the corpus.  A
document is the mean of its words' vectors.  A network with one hidden layer
learns quality from labelled documents.  A temperature, fitted on labelled
documents that the network has not seen, turns its output into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.sources.tables import read_table

TOKENS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
SLOTS = 16_384  # word vectors; words share one if their hashes do
SIZE = 64
ENTRIES = 4  # of a random vector that are not 0
REACH = 2  # words to either side that count as context
BLOCKS = 256  # pieces of the vector table that are summed up apart
BATCH_TOKENS = 500_000
TRAINING_ROWS = 20_000  # labelled documents used at most
HIDDEN = 32


def token_slots(text: bytes) -> np.ndarray:
    """The vector number of each token: runs of letters, of digits, and of anything else but white space."""
    tokens = TOKENS.findall(text)
    return np.fromiter(map(zlib.crc32, tokens), dtype=np.int64, count=len(tokens)) % SLOTS


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of each slot's random vector."""
    dice = np.random.default_rng(7)
    return dice.integers(0, SIZE, (SLOTS, ENTRIES)), dice.choice([-1.0, 1.0], (SLOTS, ENTRIES))


def context_sums(texts: list[np.ndarray], places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sum of the random vectors of each slot's own and neighbouring words, within each text."""
    words = np.concatenate(texts)
    text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    out = np.zeros(SLOTS * SIZE)
    for shift in range(REACH + 1):
        same = text[shift:] == text[: len(text) - shift]
        left, right = words[: len(words) - shift][same], words[shift:][same]
        for word, near in ((left, right), (right, left))[: 1 + bool(shift)]:
            out += np.bincount((word[:, None] * SIZE + places[near]).ravel(), signs[near].ravel(), SLOTS * SIZE)
    return out


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Meaning vectors of all slots from the whole corpus: SLOTS x SIZE numbers, whatever its size."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        total, held, size = np.zeros(SLOTS * SIZE), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(token_slots(text.as_buffer().to_pybytes()))
                size += len(held[-1])
                if size >= BATCH_TOKENS:
                    total += context_sums(held, places, signs)
                    held, size = [], 0
        if size:
            total += context_sums(held, places, signs)
        if total.any():
            blocks = [part.astype("<i8").tobytes() for part in np.split(total, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "sums"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_buffer(), "<i8")
                sums[block] = sums[block] + part if block in sums else part
        if sums:
            columns = [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "sums"])

    schema = "block int, sums binary"
    parts = texts.select("text").mapInArrow(gathered, schema).repartition("block").mapInArrow(summed, schema).collect()
    out = np.zeros((BLOCKS, SLOTS * SIZE // BLOCKS))
    for row in parts:
        out[row["block"]] = np.frombuffer(row["sums"], "<i8")
    vectors = out.reshape(SLOTS, SIZE)
    # Common neighbours are in every vector; what is left after the mean tells words apart.
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors / np.maximum(lengths, 1)
    used = lengths[:, 0] > 0
    return np.where(used[:, None], vectors - vectors[used].mean(axis=0), 0) if used.any() else vectors


def pooled(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's mean and spread over its words' vectors; zeros without words."""
    if not len(slots):
        return np.zeros(2 * SIZE)
    used, counts = np.unique(slots, return_counts=True)
    weights, found = counts / len(slots), vectors[used]
    mean = weights @ found
    return np.concatenate([mean, np.sqrt(np.maximum(weights @ found**2 - mean**2, 0))])


class Network(NamedTuple):
    """Standardised input, one hidden layer of rectifiers, one output and its temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def output(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.centre) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, rounds: int = 60, batch: int = 128, rate: float = 2e-3, decay: float = 1e-3) -> Network:
    """Adam on the log loss; a fifth of the rows is left for the temperature.

    With fewer than ten rows, or a single class, every document gets the smoothed share of good rows.
    """
    dice = np.random.default_rng(11)
    if len(y) < 10 or len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = np.zeros(2 * SIZE)
        return Network(flat, flat + 1, np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))), 1.0)
    order = dice.permutation(len(y))
    rest, own = order[: len(y) // 5], order[len(y) // 5 :]
    centre, scale = x[own].mean(axis=0), x[own].std(axis=0) + 1e-6
    weights = [dice.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), dice.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    z = (x - centre) / scale
    for _ in range(rounds):
        for rows in np.array_split(dice.permutation(own), max(len(own) // batch, 1)):
            hidden = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (hidden > 0)
            slopes = [z[rows].T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2], error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, *weights[:3], float(weights[3][0]), 1.0)
    signs = np.where(y[rest] > 0, 1, -1) * network.output(x[rest])
    losses = {t: np.logaddexp(0, -signs / t).mean() for t in np.geomspace(0.25, 20, 60)}
    return network._replace(temperature=float(min(losses, key=losses.get)))


def quality_scores(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that each document is of good quality.

    ``labels`` has doc_id and quality (1 good, 0 not).  The network learns from
    at most ``training_rows`` of them, chosen by a hash of doc_id; the word
    vectors come from all documents.  Returns one row per input row: ``doc_id``
    and ``score``, from 0 to 1.

    A NULL text is empty and gets the score of an empty text.  Labels that are
    NULL or name no document are left out.  Rows that repeat a doc_id are
    scored one by one.  Columns beside doc_id and text are not read.  An empty
    table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    context = documents.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(texts))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(token_slots(text.as_buffer().to_pybytes()), vectors.value) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(0)], ["features", "quality"])

    chosen = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("long"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = labelled.mapInArrow(pool, "features array<double>, quality bigint").toPandas()
    features = np.array(rows["features"].tolist()).reshape(-1, 2 * SIZE)
    network = context.broadcast(train(features, rows["quality"].to_numpy(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(token_slots(text.as_buffer().to_pybytes()), vectors.value) for text in batch.column(1)]
            scores = network.value.probability(np.array(found).reshape(-1, 2 * SIZE))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return texts.mapInArrow(score, f"doc_id {dict(documents.dtypes)['doc_id']}, score double")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
