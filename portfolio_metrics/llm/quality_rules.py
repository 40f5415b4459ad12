"""Quality rules: texts that do not read like their language are rejected.

Two histograms describe a text: its characters by class, and its words by the
language's most common ones.  References for each language come from the whole
corpus.  A text is rejected if the Jensen-Shannon distance of either histogram
to the reference is too large.  Texts too short for a histogram to mean
anything are spared that test, and so are languages with too few words for a
reference.  Everything is Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
#: What to take out of a text to keep one character class.  Small letters and the rest are the histogram's last bin.
CLASSES = {
    "upper": r"\P{Lu}+",
    "digit": r"\P{Nd}+",
    "stops": r"[^.,;:?'\"()-]+",
    "marks": r"[\p{L}\p{M}\p{N}\s.,;:?'\"()-]+",
}
PLAIN = r"[abcdefghijklmnopqrstuvwxyz \t\n\x0B\f\r]+"  # listed one by one, which is the quickest to search for
COMMON_WORDS = 30  # of each language
REFERENCE_WORDS = 20_000  # of a language at least; by chance, its word shares are then off by 0.01 (see WORD_NOISE)

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in 3-word windows that occur again
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.18
WORD_NOISE = 1.4  # by chance, n words of a good text lie about this / sqrt(n) away from their language


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for a row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _window_hash(words: Column, i: Column) -> Column:
    """A 64-bit hash of the 3-word window that starts at ``i``.

    The last two windows are cut short.  They hold fewer words and so equal no other.
    """
    return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))


def _shared_starts(ordered: Column) -> Column:
    """Window starts whose hash another window of the text has too, from (h, i) in order of h."""

    def same(w: Column, other: Column) -> Column:
        return F.coalesce(other["h"] == w["h"], F.lit(False))  # get() gives NULL beyond either end

    again = F.filter(ordered, lambda w, k: same(w, F.get(ordered, k - 1)) | same(w, F.get(ordered, k + 1)))
    return F.array_sort(F.transform(again, lambda w: w["i"]))


def _covered_words(starts: Column) -> Column:
    """How many words lie in 3-word windows with these sorted starts."""
    new_words = F.transform(starts, lambda i, k: F.least(F.lit(3), i - F.coalesce(F.get(starts, k - 1), i - 3)))
    return F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a 3-word window that occurs twice or more.

    Windows are told apart by a 64-bit hash; two different ones of a text share
    it with a chance below one in a billion even at 100,000 words.  Plain
    numbers sort much faster than pairs, so each window first becomes one
    number: the upper 33 bits of its hash, then where it starts.  Only windows
    that have a neighbour with the same upper bits are compared in full.
    """

    def near(numbers: Column) -> Column:
        def close(x: Column, k: Column) -> Column:
            return x.bitwiseXOR(F.get(numbers, k)) < 2**31

        return F.filter(numbers, lambda x, k: close(x, k - 1) | close(x, k + 1))

    def pair(number: Column) -> Column:
        start = number.bitwiseAND(F.lit(2**31 - 1))
        return F.struct(_window_hash(words, start.cast("int")).alias("h"), start.alias("i"))

    numbers = F.transform(words, lambda w, i: _window_hash(words, i).bitwiseAND(F.lit(-(2**31))).bitwiseOR(i.cast("long")))
    pairs = F.sort_array(F.transform(with_value(F.sort_array(numbers), near), pair))
    return with_value(with_value(pairs, _shared_starts), _covered_words)


def common_words(documents: DataFrame) -> DataFrame:
    """(lang, common): the ``COMMON_WORDS`` most frequent words of each language with their counts, most frequent first."""
    words = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.split("text", SPACE)).alias("word")).filter("word <> ''")
    counts = words.groupBy("lang", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    best = counts.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS)
    return best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("common"))


def _measured(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Each text with its word counts and histograms; other columns are left out."""
    documents = documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(common, "lang", "left")
    names = F.coalesce("common.word", F.array().cast("array<string>"))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def counts(words: Column) -> Column:
        used = F.filter(F.transform(words, F.lower), lambda w: F.array_contains(names, w))
        hits = with_value(used, lambda u: F.transform(names, lambda name: F.size(u) - F.size(F.array_remove(u, name))))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"), hits.alias("hits"))

    def parts_counts(parts: Column) -> Column:
        # A space lies between two parts.
        return F.struct((F.size(parts) - 1).alias("spaces"), with_value(F.filter(parts, lambda w: w != ""), counts).alias("words"))

    read = documents.select(
        "doc_id",
        "lang",
        F.length(text).cast("long").alias("chars"),
        with_value(F.split(text, SPACE), parts_counts).alias("parts"),
        # Most of a text is small letters and spaces; what is left is short and quick to search.
        F.regexp_replace(F.regexp_replace(text, PLAIN, ""), r"\p{Ll}+", "").alias("rest"),
        with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return read.select(
        "doc_id", "lang", "parts.words.n_words", "parts.words.n_repeat_words", "parts.words.hits",
        (F.col("chars") - F.col("parts.spaces")).alias("word_chars"),
        F.regexp_count("rest", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.array(*[F.length(F.regexp_replace("rest", others, "")).cast("double") for others in CLASSES.values()]).alias("classes"),
    )


def language_references(measured: DataFrame, common: DataFrame) -> DataFrame:
    """Class shares and the common words' shares, for each language of ``REFERENCE_WORDS`` words or more."""
    sums = measured.groupBy("lang").agg(
        F.sum("n_words").alias("n_words"), F.sum("word_chars").alias("chars"),
        *[F.sum(F.col("classes")[k]).alias(name) for k, name in enumerate(CLASSES)],
    )
    return sums.filter(F.col("n_words") >= REFERENCE_WORDS).join(common, "lang", "left").select(
        "lang",
        F.array(*[F.col(name) / F.greatest("chars", F.lit(1)) for name in CLASSES]).alias("class_shares"),
        F.transform(F.coalesce("common.n", F.array().cast("array<bigint>")), lambda n: n / F.col("n_words")).alias("word_shares"),
    )


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits."""
    middle = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)) / 2


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms without their last bin, which holds the rest."""
    rest = _divergence(F.greatest(1 - _total(p), F.lit(0.0)), F.greatest(1 - _total(q), F.lit(0.0)))
    return F.sqrt(F.greatest(_total(F.zip_with(p, q, _divergence)) + rest, F.lit(0.0)))


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and the verdict for each document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of
    them in repeated 3-word windows), ``class_distance``, ``word_distance`` and
    ``kept``.

    A NULL text is empty and so rejected.  Texts with a NULL language are held
    against each other.  A language with under ``REFERENCE_WORDS`` words has no
    reference; its texts have NULL distances and are judged by the other rules.
    Rows that repeat a doc_id are judged one by one.  Columns beside doc_id,
    text and lang are not read.  An empty table gives an empty result.
    """
    common = materialize(common_words(documents), "common-words")
    measured = materialize(_measured(documents, common), "text-measures")
    references = materialize(language_references(measured, common), "language-references")
    reference = F.struct("class_shares", "word_shares").alias("reference")
    judged = measured.join(references.select("lang", reference), "lang", "left")
    chars, n_words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    found = F.transform("hits", lambda n: n / n_words)

    known = F.col("reference").isNotNull()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    scored = judged.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        F.when(known, _distance(F.transform("classes", lambda n: n / chars), F.col("reference.class_shares"))).alias("class_distance"),
        F.when(known, with_value(found, lambda shares: _distance(shares, F.col("reference.word_shares")))).alias("word_distance"),
    )
    word_limit = MAX_WORD_DISTANCE + WORD_NOISE / F.sqrt(F.greatest("n_words", F.lit(1)))
    unlike = F.coalesce((F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > word_limit), F.lit(False))
    return scored.withColumn("kept", ~F.col("base_failed") & ~(unlike & (F.col("n_words") >= MIN_WORDS)))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict for every document of the ``documents`` table."""
    return quality_rules(read_table(spark, data_dir, "documents"))
