"""From raw documents to packed training windows.

Each stage works on all rows that the stage before it kept.  Its result is
stored in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portfolio_metrics.llm.exact_dedup import exact_groups
from portfolio_metrics.llm.mixture_packing import mixture_windows
from portfolio_metrics.llm.quality_rules import quality_rules
from portfolio_metrics.llm.simhash_dedup import near_duplicates
from portfolio_metrics.llm.source_mixing import TARGETS, mixed_documents, mixing_rates, quality_domains
from portfolio_metrics.operators.joins import materialize
from portfolio_metrics.sources.tables import read_table


def with_row_id(docs: DataFrame, name: str) -> DataFrame:
    """Adds what tells rows apart: a doc_id may be missing or repeated, so text and language count too."""
    text = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.withColumn(name, F.struct("doc_id", text.alias("text"), "lang"))


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose row ids are the doc_id of ``verdicts``, with the id as ``__row``."""
    ids = verdicts.select(F.col("doc_id").alias("__id"))
    return with_row_id(docs, "__row").join(ids, F.col("__row") == F.col("__id"), "left_semi")


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each judged by its own text.

    Texts that are NULL or empty do not pass.
    """
    judged = quality_rules(with_row_id(docs, "doc_id"))
    return chosen(docs, judged.filter("kept")).drop("__row")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts: the one with the largest doc_id.

    Different texts stay even if they share a doc_id or have none.  A NULL text
    counts as empty, and one empty text stays.
    """
    groups = exact_groups(with_row_id(docs, "doc_id"))
    return chosen(docs, groups.filter("kept")).dropDuplicates(["__row"]).drop("__row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, a missing one before all others.

    Texts without words, NULL included, form one group.
    """
    groups = near_duplicates(with_row_id(docs, "doc_id"), shingle_words=3, radius=3)
    return chosen(docs, groups.filter("doc_id = component_id")).dropDuplicates(["__row"]).drop("__row")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken at the rates that hold poor and toxic text to small shares.

    Rates go by text, so a missing or repeated doc_id does no harm.  Texts
    without telling words are judged by the labelled documents' shares.
    """
    labels = quality_domains(read_table(spark, sf_dir, "labels"))
    return mixed_documents(docs, materialize(mixing_rates(docs, labels, TARGETS), "mixing-rates"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Windows of 2,048 tokens that all hold the sources in the same proportions.

    Every row is packed, whatever its doc_id; a NULL text is its end mark alone.
    """
    return mixture_windows(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("domain mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed windows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
