"""Find party names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.functions.spelling import one_error_apart, plain_form, shortened_hashes
from tidyflow.sources.tables import read_table


def similar_names(records: DataFrame, name: str = "name") -> DataFrame:
    """Pairs of names that one typing error turns into each other, with the records of each.

    Names are compared without regard to white space and ASCII case; null
    and blank names take no part.  Each name is looked up under itself and
    under every text with one of its characters left out, so only names that
    share such a text meet, and those that do are compared exactly, once.  A
    name's records are counted before that, so a frequent name costs no more
    than a rare one.  Names meet by their hashes, as a long name has many
    shorter texts and would be moved with each of them.
    """
    written = records.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("records"))
    plain = written.select(plain_form(F.col("name")).alias("name"), "records")
    names = plain.groupBy("name").agg(F.sum("records").alias("records")).withColumn("id", F.xxhash64("name"))
    keys = names.select("id", F.explode(shortened_hashes(F.col("name"))).alias("key"))
    met = keys.select("key", F.col("id").alias("id_a")).join(keys.select("key", F.col("id").alias("id_b")), "key")
    pairs = met.filter("id_a < id_b").select("id_a", "id_b").distinct()
    first, second = (names.select(*[F.col(c).alias(f"{c}_{x}") for c in ("id", "name", "records")]) for x in "ab")
    swap = F.col("name_a") > F.col("name_b")
    # Asked of a pair, as Spark would take a test of single names back to every record.
    not_blank = F.least("name_a", "name_b") != ""
    return (
        pairs.join(first, "id_a")
        .join(second, "id_b")
        .filter(not_blank & one_error_apart(F.col("name_a"), F.col("name_b")))
        .select(
            F.least("name_a", "name_b").alias("name_a"),
            F.greatest("name_a", "name_b").alias("name_b"),
            F.when(swap, F.col("records_b")).otherwise(F.col("records_a")).alias("records_a"),
            F.when(swap, F.col("records_a")).otherwise(F.col("records_b")).alias("records_b"),
        )
    )


def similar_party_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_names(read_table(spark, tables_dir, "raw_records"))
