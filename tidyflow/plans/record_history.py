"""Every version of each record, kept while corrected files arrive.

The store holds all valid records, not only those that start a version: a
file that arrives late may put a record between two that were equal so far,
and then the second of them starts a version of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyflow.operators.audit import content_fingerprint, repeated_fingerprints
from tidyflow.operators.cleaning import RECORD_COLUMNS, kept_records
from tidyflow.plans.record_reports import CLASSIFIED_RECORDS_SQL
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table

KEY = ["id", "source_file", "row_no"]
VALUES = ["name", "note", "amount"]

#: Records of one id that a single task puts in order; an id with more is dealt by file.
MANY_RECORDS = 1_000_000


def add_records(spark: SparkSession, batch: DataFrame, new_path: str, stored_path: str | None = None) -> None:
    """Add a batch of raw records to the store at ``stored_path``, as a new version of it at ``new_path``.

    A record that is there already is left out, so a file can be sent again.
    The earlier version of the store stays as it was until it is dropped.
    Only records that may be there twice are moved between tasks.
    """
    records, keys = kept_records(batch), batch.select(*KEY)
    if stored_path is not None:
        stored = spark.read.parquet(stored_path)
        records, keys = records.unionByName(stored), keys.unionByName(stored.select(*KEY))
    repeated = repeated_fingerprints(keys, KEY)
    if repeated is None:
        once = records.dropDuplicates(KEY)
    else:
        tagged, repeated = records.withColumn("__fp", content_fingerprint(records, KEY)), F.broadcast(repeated)
        once = tagged.join(repeated, "__fp", "left_anti").unionByName(tagged.join(repeated, "__fp", "left_semi").dropDuplicates(KEY))
    once.select(*RECORD_COLUMNS).write.parquet(new_path)


def _differs(other: str) -> Column:
    return F.col(other).isNull() | ~F.struct(*VALUES).eqNullSafe(F.col(other))


def _starts(records: DataFrame) -> DataFrame:
    """The records that start a version, each id in one task."""
    by_id = Window.partitionBy("id").orderBy("source_file", "row_no")
    return records.withColumn("before", F.lag(F.struct(*VALUES)).over(by_id)).filter(_differs("before"))


def _starts_by_file(records: DataFrame) -> DataFrame:
    """The same for ids that fill many files, which are spread over as many tasks.

    Files are compared first within themselves, then by their last records.
    """
    values = F.struct(*VALUES)
    in_file = Window.partitionBy("id", "source_file").orderBy("row_no")
    across = Window.partitionBy("id").orderBy("source_file")
    ends = (
        records.groupBy("id", "source_file")
        .agg(F.max_by(values, F.col("row_no")).alias("last"))
        .select("id", "source_file", F.lag("last").over(across).alias("earlier"))
    )
    before = records.withColumn("before", F.lag(values).over(in_file)).join(ends, ["id", "source_file"])
    return before.withColumn("before", F.coalesce("before", "earlier")).filter(_differs("before"))


def _versions(starts: DataFrame) -> DataFrame:
    by_id = Window.partitionBy("id").orderBy("source_file", "row_no")
    return starts.select(
        "id",
        F.row_number().over(by_id).alias("version"),
        "name",
        "amount",
        "note",
        "source_file",
        "row_no",
        F.lead("source_file").over(by_id).alias("until_file"),
        F.lead("row_no").over(by_id).alias("until_row"),
    )


def record_history(records: DataFrame, many_records: int = MANY_RECORDS) -> DataFrame:
    """One row per version of each id, with where it starts and where the next one does.

    An id's records are taken in order of file and position.  A record
    starts a version if its name, note or amount differs from the one before.
    Records are moved once, to the task of their id; only ids with more than
    ``many_records`` take the longer way over their files.
    """
    frequent = records.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > many_records).select("id")
    rare, often = (records.join(F.broadcast(frequent), "id", how) for how in ("left_anti", "left_semi"))
    return _versions(_starts(rare)).unionByName(_versions(_starts_by_file(often)))


def record_history_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """The history after all source files of the raw records came in ``batches`` deliveries, in no order."""
    raw = read_table(spark, tables_dir, "raw_records")
    delivery = F.pmod(F.xxhash64("source_file"), F.lit(batches))
    path = None
    for k in range(batches):
        new_path = scratch_path(spark, f"record-history-{k}")
        add_records(spark, raw.filter(delivery == k), new_path, path)
        path = new_path
    return record_history(spark.read.parquet(path))


RECORD_HISTORY_SQL = (
    "WITH valid AS (SELECT DISTINCT id, name, amount_value AS amount, note, source_file, row_no FROM ("
    + CLASSIFIED_RECORDS_SQL
    + """) WHERE status = 'kept'),
starts AS (
  SELECT * FROM valid WINDOW w AS (PARTITION BY id ORDER BY source_file, row_no)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
    OR note IS DISTINCT FROM lag(note) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w
)
SELECT id, row_number() OVER w AS version, name, amount, note, source_file, row_no,
       lead(source_file) OVER w AS until_file, lead(row_no) OVER w AS until_row
FROM starts WINDOW w AS (PARTITION BY id ORDER BY source_file, row_no)
"""
)
