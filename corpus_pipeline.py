"""From raw documents to a training mix: the stages of corpus preparation in order.

Each stage takes the session, the documents its predecessor left and the
folder of tables, and returns a table that is written and read again before
the next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.decontamination import mark_contamination
from tidyflow.llm.language import UNKNOWN, fit_languages, identify_languages
from tidyflow.llm.line_dedup import drop_shared_lines
from tidyflow.llm.mixing import cycled_weights, mix_sources
from tidyflow.llm.near_copies import keep_one_of_each
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

#: Documents of which a smaller share of letter n-grams fits any language are rejected.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters and those that resemble no language of the labelled ones."""
    found = identify_languages(docs, fit_languages(docs))
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share, from all but one of them, and documents left without a word."""
    kept = drop_shared_lines(docs).filter(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    found = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("hits") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix; ``copies`` says how often it takes each."""
    return mix_sources(docs, cycled_weights(docs)).filter("copies > 0")


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
