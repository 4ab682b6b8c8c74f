"""A splittable CSV reader: files of any size, read as lines by many tasks.

Reading a file as one text value puts the whole file on one task.  Here the
file is read by Spark's line reader, which splits large files into blocks
read in parallel, and records are rebuilt from lines:

* a line feed ends a record only outside quotes.  For each line, a pattern
  tells whether a quoted part is open at its end, once if the line starts
  outside quotes and once if it starts inside;
* these steps are chained in two levels: inside each block (a window over
  one block, so bounded by the block size), and from block to block in file
  order (a window over one row per block);
* the record number of each line is counted the same way, keeping, for every
  block, the count for both possible starting states until the real one
  is known;
* a quote that never closes takes in the rest of its file, the last line feed
  included, as other CSV readers do;
* lines that start and end a record are records as they are; only records
  that span several lines are grouped (by file and record number) and
  joined back together with their line feeds.

The numbered lines are checkpointed once, so the later branches (block
totals, single-line records, multi-line records, headers) all read the same
positions without scanning the files again.  The result has the shape of
:func:`tidyflow.sources.csv_files.csv_scan`, so everything downstream is
shared.  No group is larger than one block of one
file or one record, so a file holding a third of all rows is spread over as
many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidyflow.functions.csvtext import BYTE_ORDER_MARK, CLOSED_LINE_PATTERN, split_fields
from tidyflow.sources.tables import file_name


def read_csv_lines(spark: SparkSession, folder: str | list[str], min_bytes: int | None = None) -> DataFrame:
    """Physical lines of the files in ``folder`` (or a list of files), with their place in the file.

    Columns: file_path, file_name, block_start (byte offset of the block
    that holds the line), pos (increasing with the line's place within its
    block), line (without its line feed; a CRLF line keeps its CR), file_size
    in bytes.  With
    ``min_bytes`` only files of at least that size are read.
    """
    lines = spark.read.text(folder, lineSep="\n")
    if min_bytes is not None:
        lines = lines.filter(F.col("_metadata.file_size") >= F.lit(min_bytes))
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
        F.col("_metadata.file_size").alias("file_size"),
    )


def _without_cr(text):
    return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))


def _ends_inside(line: Column) -> Column:
    """1 if a quoted part is open at the end of a line that starts outside quotes, else 0."""
    return (~line.rlike(CLOSED_LINE_PATTERN)).cast("int")


def _next_state(state: str) -> Column:
    return F.when(F.col(state) == 0, F.col("end0")).otherwise(F.col("end1"))


def _with_start_states(steps: DataFrame, before: WindowSpec, name: str) -> DataFrame:
    """Add the state (0 outside quotes, 1 inside) that each step starts in.

    A step (a line, or a block of them) ends in ``end0`` or ``end1`` when it
    starts outside or inside.  Equal ends set the state whatever it was; else
    the step keeps or flips it.  So the state is that of the last step that
    set it, or the window's first state (``<name>0`` for outside,
    ``<name>1`` for inside), flipped as often as steps flipped it since.
    """
    flips = (F.col("end0") > F.col("end1")).cast("int")
    upto = F.coalesce(F.sum(flips).over(before), F.lit(0))
    counted = steps.withColumn("__flips", upto)
    own = F.when(F.col("end0") == F.col("end1"), F.struct(F.col("end0").alias("state"), F.col("__flips").alias("flips")))
    last = counted.withColumn("__set", F.last(own, ignorenulls=True).over(before))
    since = F.coalesce(F.col("__set.state") + F.col("__flips") - F.col("__set.flips"), F.col("__flips"))
    return last.withColumns(
        {f"{name}0": since % 2, f"{name}1": (since + F.col("__set").isNull().cast("int")) % 2}
    ).drop("__flips", "__set")


# The block table has one row per block; beyond this many rows it is joined
# without a broadcast.
MAX_BROADCAST_BLOCKS = 100_000


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Records rebuilt from lines: file_path, file_name, record_idx (1 = header), text."""
    return _records_and_block_count(lines)[0]


def _records_and_block_count(lines: DataFrame) -> tuple[DataFrame, int]:
    """Records rebuilt from lines, and the number of blocks (capped at the broadcast bound + 1).

    The per-block table is broadcast to the lines when it has at most
    ``MAX_BROADCAST_BLOCKS`` rows (one per input block, so it grows with the
    input only by a factor of the block size).
    """
    in_block = Window.partitionBy("file_path", "block_start").orderBy("pos")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)

    step1 = lines.withColumn("end0", _ends_inside(F.col("line"))).withColumn(
        "end1", _ends_inside(F.concat(F.lit('"'), F.col("line")))
    )
    # With a line feed for each, the lines are as long as the file, unless the last one has none.
    step1 = step1.withColumn("bytes", F.octet_length("line") + 1)
    step2 = _with_start_states(step1, before, "x").withColumn("line_no", F.row_number().over(in_block))
    first_line = (F.col("block_start") == 0) & (F.col("line_no") == 1)
    step2 = step2.withColumn(
        "line",
        F.when(first_line, F.regexp_replace("line", F.lit("^" + BYTE_ORDER_MARK), F.lit(""))).otherwise(
            F.col("line")
        ),
    )
    step3 = (
        step2.withColumn("filled", _without_cr(F.col("line")) != F.lit(""))
        .withColumn("s0", F.sum(F.when((F.col("x0") == 0) & F.col("filled"), 1).otherwise(0)).over(upto))
        .withColumn("s1", F.sum(F.when((F.col("x1") == 0) & F.col("filled"), 1).otherwise(0)).over(upto))
    )

    # Line positions come from monotonically_increasing_id, which Spark
    # treats as nondeterministic: without a cut, every branch below would
    # scan and window the files again.  The checkpoint (in the session's
    # shared checkpoint folder) fixes the positions once for all branches.
    step3 = step3.checkpoint(eager=True)

    blocks = step3.groupBy("file_path", "block_start").agg(
        F.max_by(_next_state("x0"), "pos").alias("end0"),
        F.max_by(_next_state("x1"), "pos").alias("end1"),
        F.max("s0").alias("t0"),
        F.max("s1").alias("t1"),
        F.sum("bytes").alias("bytes"),
    )
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _with_start_states(blocks, earlier, "b").withColumnRenamed("b0", "bp")
    blocks = blocks.withColumn("starts", F.when(F.col("bp") == 0, F.col("t0")).otherwise(F.col("t1")))
    blocks = blocks.withColumn("starts_before", F.coalesce(F.sum("starts").over(earlier), F.lit(0))).select(
        "file_path", "block_start", "bp", "starts_before", F.sum("bytes").over(Window.partitionBy("file_path")).alias("file_bytes")
    )

    n_blocks = blocks.limit(MAX_BROADCAST_BLOCKS + 1).count()
    block_side = F.broadcast(blocks) if n_blocks <= MAX_BROADCAST_BLOCKS else blocks
    placed = step3.join(block_side, on=["file_path", "block_start"], how="inner")
    state = F.when(F.col("bp") == 0, F.col("x0")).otherwise(F.col("x1"))
    after = F.when(state == 0, F.col("end0")).otherwise(F.col("end1"))
    placed = placed.select(
        "file_path",
        "file_name",
        "block_start",
        "pos",
        "line",
        (state == 0).alias("starts"),
        (after == 0).alias("ends"),
        F.when(F.col("file_bytes") == F.col("file_size"), "\n").otherwise("").alias("last_break"),
        (F.col("starts_before") + F.when(F.col("bp") == 0, F.col("s0")).otherwise(F.col("s1"))).alias(
            "record_idx"
        ),
    )
    placed = placed.filter(~(F.col("starts") & (_without_cr(F.col("line")) == F.lit(""))))

    single = placed.filter(F.col("starts") & F.col("ends")).select(
        "file_path", "file_name", "record_idx", _without_cr(F.col("line")).alias("text")
    )
    spread = (
        placed.filter(~(F.col("starts") & F.col("ends")))
        .groupBy("file_path", "file_name", "record_idx")
        .agg(
            F.sort_array(F.collect_list(F.struct("block_start", "pos", "line"))).alias("parts"),
            F.bool_or("ends").alias("closed"),
            F.first("last_break").alias("last_break"),
        )
        .withColumn("text", F.array_join(F.transform("parts", lambda p: p["line"]), "\n"))
        .select(
            "file_path",
            "file_name",
            "record_idx",
            F.when(F.col("closed"), _without_cr(F.col("text"))).otherwise(F.concat("text", "last_break")).alias("text"),
        )
    )
    return single.unionByName(spread), n_blocks


def csv_scan_lines(
    spark: SparkSession, folder: str | list[str], min_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Headers and records of the CSV files in ``folder``, read splittably.

    Returns ``(headers, records)``: headers has one row per non-empty file
    (file_path, file_name, header); records has one row per record after
    the header (file_path, file_name, record_no, header, fields), the shape
    of :func:`tidyflow.sources.csv_files.csv_scan` plus the file path.
    Calling it runs the checkpoint of the numbered lines and one small job
    counting blocks, which bounds both broadcast tables.
    """
    records, n_blocks = _records_and_block_count(read_csv_lines(spark, folder, min_bytes))
    headers = records.filter(F.col("record_idx") == 1).select(
        "file_path", "file_name", split_fields(F.col("text")).alias("header")
    )
    body = records.filter(F.col("record_idx") > 1).select(
        "file_path",
        (F.col("record_idx") - 1).cast("int").alias("record_no"),
        split_fields(F.col("text")).alias("fields"),
    )
    # One header per file and every file has at least one block, so the
    # header table is no larger than the block table; joining it by
    # broadcast keeps a file that holds a third of all records off a single
    # reducer.
    header_side = F.broadcast(headers) if n_blocks <= MAX_BROADCAST_BLOCKS else headers
    scanned = body.join(header_side, on="file_path", how="inner").select(
        "file_path", "file_name", "record_no", "header", "fields"
    )
    return headers, scanned
