"""Mixing documents so that domains reach target shares of the tokens.

No document belongs to one domain alone.  A classifier learned from a labelled
table gives each document a probability for every domain.  Projected-gradient
least squares then fits one rate per document, never below zero, such that the
expected tokens of each domain meet their targets.  A rate of 0.3 keeps a
document in three of ten draws; 1.4 keeps it once, and twice in four of ten.
Everything is DataFrame operations.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: Words in small letters are told apart from the marks around them, which help to tell toxic texts.
TOKENS = r"[\x20\x09-\x0D]+|(?<=\pL)(?=[^\pL\x20\x09-\x0D])|(?<=[^\pL\x20\x09-\x0D])(?=\pL)"
VOCABULARY = 1_000  # words that tell domains apart best, unless the caller asks for more
TRAINING_ROWS = 20_000  # labelled documents used at most
MIN_GAIN = 12.0  # log-likelihood ratio from which a word's link to a domain is no chance
STEPS = 40
TOLERANCE = 0.01  # largest miss of a domain, as a share of its target

#: Shares of the tokens that training data should have.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def total(values: list[Column]) -> Column:
    return sum(values[1:], values[0])


def read_words(text: Column) -> Column:
    """How many words a text has (tokens), and each word and mark once (words), in small letters; '' is always among these.

    A text repeats most of its words, so only one copy of each is searched for
    marks.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE)

    def summary(parts: Column) -> Column:
        words = F.split(F.array_join(F.array_distinct(parts), " "), TOKENS)
        return F.struct(
            F.size(F.array_remove(parts, "")).cast("long").alias("tokens"), F.array_distinct(F.array_append(words, F.lit(""))).alias("words")
        )

    return F.transform(F.array(parts), summary)[0]  # the text is split once for both


def domain_model(labelled: DataFrame, domains: list[str], vocabulary: int = VOCABULARY) -> tuple[DataFrame, list[float]]:
    """Words with their log-odds for each domain (odds_0, odds_1, ...), and the domains' shares, from (domain, text).

    The model is naive Bayes on which words occur.  It keeps words whose link
    to a domain is beyond chance, ``vocabulary`` at most.  An extra row ''
    without odds stands for any text.
    """
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    sizes = [sizes.get(d, 0) for d in domains]
    words = labelled.select("domain", F.explode(read_words(F.col("text"))["words"]).alias("word")).filter("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *[F.count_if(F.col("domain") == d).alias(f"n_{k}") for k, d in enumerate(domains)])
    mean = (F.col("n") + 0.5) / (sum(sizes) + 1)
    rates = [(F.col(f"n_{k}") + 0.5) / (size + 1) for k, size in enumerate(sizes)]
    gain = total([F.log(r / mean) * F.col(f"n_{k}") for k, r in enumerate(rates)])
    best = counts.filter(gain > MIN_GAIN).orderBy(gain.desc(), "word").limit(vocabulary)
    model = best.select("word", *[F.log(r / mean).alias(f"odds_{k}") for k, r in enumerate(rates)])
    nothing = labelled.sparkSession.range(1).select(F.lit("").alias("word"), *[F.lit(0.0).alias(f"odds_{k}") for k in range(len(domains))])
    return materialize(model.union(nothing), "domain-words"), [(size + 1) / (sum(sizes) + len(domains)) for size in sizes]


def text_key(text: Column) -> Column:
    """A number that stands for a text.  A rate depends on the text alone, so two texts that share one by chance share a rate."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def domain_posteriors(documents: DataFrame, model: DataFrame, shares: list[float]) -> DataFrame:
    """(doc_id, text_key, tokens, p_0, p_1, ...): each row's words and its probability for every domain."""
    read = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), read_words(F.col("text")).alias("read"))
    # All words of a row come from one task, so its number holds them together even if the task is repeated.
    read = read.withColumn("row", F.monotonically_increasing_id())
    found = read.select("row", "doc_id", "text_key", "read.tokens", F.explode("read.words").alias("word")).join(F.broadcast(model), "word")
    sums = found.groupBy("row", "doc_id", "text_key", "tokens").agg(*[F.sum(f"odds_{k}").alias(f"odds_{k}") for k in range(len(shares))])
    scores = [F.col(f"odds_{k}") + F.log(F.lit(share)) for k, share in enumerate(shares)]
    parts = [F.exp(s - F.greatest(*scores)) for s in scores]
    return sums.select("doc_id", "text_key", "tokens", *[(p / total(parts)).alias(f"p_{k}") for k, p in enumerate(parts)])


def fitted_rates(posteriors: DataFrame, targets: Mapping[str, float]) -> Column:
    """Rates that solve the least-squares problem, as a column of ``posteriors``.

    Each step moves all rates against the gradient and projects them back to
    zero or more.  How far it goes in each domain follows from how much the
    domains overlap in the documents still taken, so a few steps reach even
    small targets.  A step that would miss the targets by more is taken back,
    so targets out of reach do not drive rates up.  A step aggregates the table
    to a few numbers per pair of domains.  The first domain keeps the tokens it
    has; the others are fitted to its size.  A target out of reach is named in
    a warning.
    """
    columns = [F.col(f"p_{k}") for k in range(len(targets))]
    shares = np.array(list(targets.values()))
    steps: list[Column] = []

    def rate() -> Column:
        if not steps:
            return F.lit(1.0)
        step = lambda r, move: F.greatest(r - total([p * move[k] for k, p in enumerate(columns)]), F.lit(0.0))
        return F.aggregate(F.array(*steps), F.lit(1.0), step)

    def measured() -> tuple[np.ndarray, np.ndarray]:
        """Each domain's tokens at the present rates, and each two domains' overlap."""
        rated = posteriors.withColumn("rate", rate())
        tokens = [F.sum(F.col("tokens") * p * F.col("rate")) for p in columns]
        overlaps = [F.sum(F.when(F.col("rate") > 0, F.col("tokens") * p * q)) for p in columns for q in columns]
        found = np.array([x or 0.0 for x in rated.agg(*tokens, *overlaps).first()])
        return found[: len(columns)], found[len(columns) :].reshape(len(columns), -1)

    have, overlap = measured()
    wanted = shares * have[0] / shares[0]
    miss = lambda tokens: np.linalg.norm((tokens - wanted) / np.maximum(wanted, 1.0))
    for _ in range(STEPS):
        if (np.abs(have - wanted) <= TOLERANCE * wanted).all():
            break
        move = np.linalg.lstsq(overlap, have - wanted, rcond=None)[0]
        steps.append(F.array(*[F.lit(float(x)) for x in move]))
        then, overlap_then = measured()
        if miss(then) < miss(have):
            have, overlap = then, overlap_then
        else:  # documents at rate zero came back; counting them too makes the next try shorter
            steps.pop()
            overlap = overlap + overlap_then
    for domain, got, want in zip(targets, have, wanted, strict=True):
        if abs(got - want) > TOLERANCE * want:
            logging.getLogger(__name__).warning("%s gets %.5f of the tokens, its target is %.5f", domain, got / have.sum(), want / wanted.sum())
    return rate()


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float], vocabulary: int = VOCABULARY) -> DataFrame:
    """How often each document should be taken so that the domains reach their target shares.

    ``labels`` has doc_id and domain, ``targets`` the domains' shares; labels of
    other domains are left out.  The classifier learns from at most
    ``TRAINING_ROWS`` labelled documents, chosen by a hash of doc_id, and keeps
    at most ``vocabulary`` words.  Returns one row per input row: ``doc_id``,
    ``text_key`` (see there), ``tokens`` (words), ``domains`` (each domain's
    probability) and ``rate``.

    A text without telling words, NULL and empty ones included, has the
    domains' shares of the labelled documents as its probabilities.  Rows that
    repeat a doc_id, or have none, are judged one by one.  A domain that no
    document can belong to misses its target, which is named in a warning.
    Other columns are not read.  An empty table gives an empty result.
    """
    domains = list(targets)
    chosen = labels.filter(F.col("domain").isin(domains)).select("doc_id", "domain")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    labelled = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text"), "labelled-texts")
    model, shares = domain_model(labelled, domains, vocabulary)
    posteriors = materialize(domain_posteriors(documents, model, shares), "domain-posteriors")
    rate = fitted_rates(posteriors, targets)
    named = F.create_map(*[x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p_{k}"))])
    return posteriors.select("doc_id", "text_key", "tokens", named.alias("domains"), rate.alias("rate"))


def mixed_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """The documents as often as their rates say; what falls between whole numbers is drawn by a hash of doc_id and text.

    The draw has 40 bits, so even the smallest rates keep their share of the
    documents.  Rates are found by text, so a missing or repeated doc_id does
    no harm.  Columns of any name pass through unchanged.
    """
    draw = F.pmod(F.xxhash64(F.lit("mixing"), "doc_id", "text"), F.lit(2**40)) / 2.0**40
    wanted = rates.groupBy(F.col("text_key").alias("__key")).agg(F.max("rate").alias("__rate")).filter("__rate > 0")
    rows = documents.join(wanted, text_key(F.col("text")) == F.col("__key"))
    taken = rows.withColumn("__times", F.floor(F.col("__rate") + draw).cast("int")).filter("__times > 0")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).drop("__key", "__rate", "__times", "__copy")


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents by domain: toxic ones first, then good and poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for the whole ``documents`` table that hold poor and toxic text to small shares."""
    labels = quality_domains(read_table(spark, data_dir, "labels"))
    return mixing_rates(read_table(spark, data_dir, "documents"), labels, TARGETS)
