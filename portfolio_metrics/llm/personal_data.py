"""Personal data and credentials in texts.

E-mail addresses, IP addresses, cards and phone numbers have exact patterns.
Credentials (keys, tokens, passwords), identity numbers, names and postal
addresses have none that is sure, so several weak labelers vote on everything
that could be one.  Expectation-maximisation estimates from the votes alone how far each
labeler can be trusted.  The resulting probabilities train a small classifier
of the candidates' shapes and surroundings, which has the last say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

EXACT_KINDS = ("email", "ip", "card", "phone")
VOTED_KINDS = ("secret", "id", "name", "address")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD_WITH_DIGIT = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+")
SHORTEST_SECRET = 8
CONTEXT = 24  # characters read before a word
KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|[0-9a-f]{32,}")
CREDENTIAL_WORDS = re.compile(r"password|passwd|pwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential|bearer", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
CHANGES = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")
PLAIN_NAME = re.compile(r"[A-Za-z]+[-_]?[0-9]{1,4}|[0-9]{1,4}[-_]?[A-Za-z]+")

#: What is given after "=" or ":" is a candidate if a credential is named before; shorter values are prose.
VALUE = re.compile(r"[=:][ \t]{0,3}[\"']?([^\s\"'<>]+)")
SHORTEST_VALUE = 6
END_OF_SENTENCE = ".,;:!?)"
IDENTITY_NUMBER = re.compile(r"(?<![0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ -][0-9]{3}[ -][0-9]{3})(?![0-9-])")
IDENTITY_WORDS = re.compile(r"ssn|social|insurance|identi|passport|licen[cs]e|\b(?:sin|id)\b", re.I)
TWO_NAMES = re.compile(r"\b([A-Z][a-z]+) [A-Z][a-z]+(?:-[A-Z][a-z]+)?\b")
PERSON_WORDS = re.compile(r"(?:\b(?:mr|mrs|ms|dr|prof)\.?|name|contact|dear|signed|by|from|customer|patient|client)\W*$", re.I)
STREET = re.compile(r"\b[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Place|Way)\b")
#: Common first names in English.
FIRST_NAMES = frozenset(
    "James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica Thomas Sarah "
    "Charles Karen Christopher Lisa Daniel Nancy Matthew Betty Anthony Sandra Mark Margaret Donald Ashley Steven Kimberly Andrew Emily "
    "Paul Donna Joshua Michelle Kenneth Carol Kevin Amanda Brian Melissa George Deborah Timothy Stephanie Peter Anna Laura Emma".split())

VOTES = 3  # of a labeler: 0 no, 1 yes, 2 abstains
LEVELS = 4  # of each feature

#: Words of letters alone are no candidates, but their number tells the models how rare credentials are.
ORDINARY_WORD = re.compile(r"[A-Za-z]{8,}")
ORDINARY_BALLOT = (2, 2, 2, 0, 0)
ORDINARY_FEATURES = (0, 0, 1, 0, 0, 0)


class Candidate(NamedTuple):
    """Something that may be personal; votes and features are numbers whose digits are the single values."""

    kind: str
    start: int
    end: int
    votes: int
    features: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ in one pass."""
    done = 0
    for match in AT_DOMAIN.finditer(text):
        before = text[max(done, match.start() - 64) : match.start()]
        if len(before) == 64 and not before.strip(LOCAL_PART):
            before = text[done : match.start()]
        size = len(before) - len(before.rstrip(LOCAL_PART))
        if size:
            done = match.end()
            yield match.start() - size, done


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of emails, IPv4 addresses, payment cards and phone numbers."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _code(digits: tuple[int, ...], base: int) -> int:
    return sum(d * base**k for k, d in enumerate(digits))


def _level(value: float, *limits: float) -> int:
    return sum(value >= limit for limit in limits)


def _places(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all that may be personal, in the order in which kinds take precedence."""
    for match in VALUE.finditer(text):
        value = match[1].rstrip(END_OF_SENTENCE)
        if len(value) >= SHORTEST_VALUE and CREDENTIAL_WORDS.search(text, max(0, match.start() - CONTEXT), match.start()):
            yield "secret", match.start(1), match.start(1) + len(value)
    for match in WORD_WITH_DIGIT.finditer(text):
        if match.end() - match.start() >= SHORTEST_SECRET and any(map(str.isalpha, match[0])):
            yield "secret", *match.span()
    for match in IDENTITY_NUMBER.finditer(text):
        yield "id", *match.span()
    for match in TWO_NAMES.finditer(text):
        if match[1] in FIRST_NAMES:
            yield "name", *match.span()
    for match in STREET.finditer(text):
        yield "address", *match.span()


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[Candidate]:
    """What may be personal outside the exact spans, with each labeler's vote and its features; none overlaps another."""
    taken = [(start, end) for _, start, end in taken]
    for kind, start, end in _places(text):
        if any(s < end and start < e for s, e in taken):
            continue
        taken.append((start, end))
        word, before = text[start:end], text[max(0, start - CONTEXT) : start]
        letters, changes = sum(map(str.isalpha, word)), len(CHANGES.findall(word))
        assigned = bool(ASSIGNED.search(before))
        if kind == "secret":
            named, formatted = bool(CREDENTIAL_WORDS.search(before)), bool(KEY_FORMAT.fullmatch(word))
            given = named and assigned  # how random a password looks says nothing then
            looks = 2 if given else 1 if changes >= 4 else 0 if changes <= 1 else 2
            plain = 0 if PLAIN_NAME.fullmatch(word) and not given else 2
        else:
            named = kind != "id" or bool(IDENTITY_WORDS.search(before))
            assigned = assigned or kind == "name" and bool(PERSON_WORDS.search(before))
            formatted, looks, plain = kind != "name", 2, 2
        # pattern, gazetteer, context, randomness, names with a number
        ballot = (1 if formatted else 2, 1 if named else 2, 1 if assigned else 2, looks, plain)
        features = (
            _level(end - start, 12, 16, 32),
            _level(changes, 2, 4, 8),
            _level(len(set(word)), 6, 9, 12),
            int(named) + 2 * int(assigned),
            _level(sum(map(str.isupper, word)) / max(letters, 1), 0.01, 0.5, 1.0),
            VOTED_KINDS.index(kind),
        )
        yield Candidate(kind, start, end, _code(ballot, VOTES), _code(features, LEVELS))


N_LABELERS, N_FEATURES = 5, 6


def _digits(codes: np.ndarray, base: int, n: int) -> np.ndarray:
    return codes[:, None] // base ** np.arange(n) % base


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each pattern of votes marks a credential, by expectation-maximisation.

    Labelers are taken to err independently.  The first guess is the majority;
    every round weighs the labelers by how they agree with the last estimate.
    """
    votes = _digits(patterns, VOTES, N_LABELERS)
    yes, no = (votes == 1).sum(axis=1), (votes == 0).sum(axis=1)
    truth = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)) * np.ones(len(patterns))
        for k in range(N_LABELERS):
            seen = votes[:, k, None] == np.arange(VOTES)
            true, false = ((counts * t) @ seen + 0.1 for t in (truth, 1 - truth))
            odds += np.log(true / true.sum() / (false / false.sum()))[votes[:, k]]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def span_classifier(features: np.ndarray, positive: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic regression on feature levels, trained on soft labels; the probability for every possible combination."""
    def one_hot(codes: np.ndarray) -> np.ndarray:
        levels = _digits(codes, LEVELS, N_FEATURES)
        return np.hstack([np.ones((len(codes), 1)), *(levels[:, k, None] == np.arange(LEVELS) for k in range(N_FEATURES))])

    x, weights = one_hot(features), np.zeros(1 + LEVELS * N_FEATURES)
    share = np.sqrt(counts) / np.sqrt(counts).sum()  # so that rare shapes count too
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 4 * (x.T @ (share * (p - positive / counts)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-one_hot(np.arange(LEVELS**N_FEATURES)) @ weights))


def _scan(documents: DataFrame) -> DataFrame:
    """Exact spans and candidates of every text, in one pass."""
    schema = pa.schema({
        "doc_id": pa.null(),
        "found": pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})),
        "maybe": pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "votes": pa.int32(), "features": pa.int32()})),
        "ordinary": pa.int64(),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, maybe, ordinary = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                spans = exact_spans(text)
                found.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
                maybe.append([c._asdict() for c in candidates(text, spans)])
                ordinary.append(len(ORDINARY_WORD.findall(text)))
            columns = [batch.column(0), *map(pa.array, (found, maybe, ordinary), schema.types[1:])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run,
        f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint>>, "
        "maybe array<struct<kind:string,start:bigint,end:bigint,votes:int,features:int>>, ordinary bigint",
    )


def personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of emails, IPv4 addresses, payment cards, phone numbers, credentials, identity numbers, names and postal addresses.

    Returns one row per input row: ``doc_id`` and ``found``, an array of
    (kind, start, end) in the order of ``EXACT_KINDS`` and ``VOTED_KINDS``,
    counted in code points with the end exclusive.

    A NULL or empty text has no spans.  Rows that repeat a doc_id are read one
    by one.  Columns beside doc_id and text are not read.  A corpus without any
    candidate gets the exact kinds alone, and an empty table
    gives an empty result.
    """
    scanned = materialize(_scan(documents), "personal-data")
    words = scanned.select(F.explode("maybe").alias("word")).select("word.votes", "word.features", F.lit(1).alias("n"))
    ordinary = scanned.select(F.lit(_code(ORDINARY_BALLOT, VOTES)), F.lit(_code(ORDINARY_FEATURES, LEVELS)), F.col("ordinary"))
    words = words.union(ordinary)
    # Both tables have a bounded number of rows: 3**5 vote patterns and 4**6 feature combinations.
    patterns = words.groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    personal: list[int] = []
    if patterns["n"].sum():
        truth = label_model(patterns["votes"].to_numpy(), patterns["n"].to_numpy(float))
        weight = F.create_map(*[F.lit(x) for pair in zip(patterns["votes"].tolist(), truth.tolist()) for x in pair])
        positive = F.sum(weight[F.col("votes")] * F.col("n"))
        shapes = words.groupBy("features").agg(positive.alias("positive"), F.sum("n").alias("n")).filter("n > 0").toPandas()
        scores = span_classifier(*(shapes[c].to_numpy(t) for c, t in (("features", int), ("positive", float), ("n", float))))
        personal = np.flatnonzero(scores >= threshold).tolist()
    sure = F.filter("maybe", lambda w: w["features"].isin(personal) if personal else F.lit(False))

    def voted(kind: str) -> Column:
        spans = F.array_sort(F.transform(F.filter(sure, lambda w: w["kind"] == kind), lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"))))
        return F.transform(spans, lambda w: F.struct(F.lit(kind).alias("kind"), w["start"].alias("start"), w["end"].alias("end")))

    return scanned.select("doc_id", F.concat("found", *map(voted, VOTED_KINDS)).alias("found"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in the whole ``documents`` table."""
    found = personal_data(read_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("found", lambda s: s["kind"].isin(*EXACT_KINDS))
    return found.select(
        "doc_id", *map(counted, EXACT_KINDS), F.sha2(written(exact), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"), *map(counted, VOTED_KINDS),
    )
