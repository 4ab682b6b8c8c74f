"""The latest valid record per id, kept up to date while record files arrive.

Of an id's valid records the last one stands: the greatest file name, then the
greatest position in the file.  Taking the greatest gives the same table in
whatever order and batches the files come, and a batch applied twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.operators.cleaning import RECORD_COLUMNS, kept_records
from tidyflow.plans.record_reports import CLASSIFIED_RECORDS_SQL
from tidyflow.session import scratch_path
from tidyflow.sources.tables import read_table


def latest_per_id(records: DataFrame) -> DataFrame:
    """One row per id, its last.  Each task keeps one row per id before the shuffle, also of a very frequent id."""
    others = [c for c in RECORD_COLUMNS if c not in ("id", "source_file", "row_no")]
    last = F.max(F.struct("source_file", "row_no", *others)).alias("last")
    return records.groupBy("id").agg(last).select("id", "last.*").select(*RECORD_COLUMNS)


def merge_records(spark: SparkSession, batch: DataFrame, new_path: str, current_path: str | None = None) -> None:
    """Merge a batch of raw records into the table at ``current_path``, as a new version at ``new_path``.

    Without ``current_path`` the batch starts a table.  The earlier version
    stays as it was, so a failed merge loses nothing and can be run again.
    """
    records = kept_records(batch)
    if current_path is not None:
        records = records.unionByName(spark.read.parquet(current_path))
    latest_per_id(records).write.parquet(new_path)


def current_records_job(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """The table after all source files of the raw records came in ``batches`` deliveries."""
    raw = read_table(spark, tables_dir, "raw_records")
    delivery = F.pmod(F.xxhash64("source_file"), F.lit(batches))
    path = None
    for k in range(batches):
        new_path = scratch_path(spark, f"current-records-{k}")
        merge_records(spark, raw.filter(delivery == k), new_path, path)
        path = new_path
    return spark.read.parquet(path)


CURRENT_RECORDS_SQL = (
    "SELECT id, name, amount_value AS amount, note, source_file, row_no FROM ("
    + CLASSIFIED_RECORDS_SQL
    + ") WHERE status = 'kept' QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, row_no DESC) = 1"
)
