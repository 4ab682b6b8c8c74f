"""Drop lines that many documents share, such as menus, notices and copied passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import broadcast_if_small, pack, unpack
from tidyflow.llm.lines import fingerprint, line_key, lines_of, without_lines
from tidyflow.sources.tables import read_table

#: What LINE_DEDUP_SQL and the job return: documents after dropping long lines found in five or more.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped
    FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """The documents without the long lines that ``min_docs`` or more of them share.

    Lines are compared by :func:`~tidyflow.llm.lines.line_key`; only keys of
    at least ``min_chars`` characters count.  A shared line stays in the
    document with the largest id that holds it.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``.

    A null text has one empty line and stays null.  A text may lose all its
    lines and is then empty.  Rows with equal id and text are treated alike,
    each counting as a document; a null id is below all others.

    Each (document, line) pair travels as hashes, counts are combined before
    their shuffle, and the texts move at most once, to meet the positions of
    their dropped lines.  The shared lines are written to the checkpoint
    folder first, so that a line found everywhere meets its documents by a
    broadcast or, when there are too many such lines, by a join that Spark
    can split.
    """
    packed = pack(docs, id=id_col, text=text_col).withColumn("mark", F.xxhash64("text"))
    keys = F.transform(
        lines_of(F.col("text")), lambda line: F.when(F.length(line) >= min_chars, line_key(line)).otherwise("")
    )
    hashed = F.transform(
        keys, lambda key, pos: F.when(F.length(key) >= min_chars, F.struct(pos.alias("pos"), fingerprint(key).alias("line")))
    )
    lines = packed.select("id", "mark", F.array_compact(hashed).alias("lines"))
    shared = (
        lines.select("id", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
        .filter(F.col("docs") >= min_docs)
        .select("line", "keeper")
    )
    dropped = (
        lines.select("id", "mark", F.explode("lines").alias("at"))
        .select("id", "mark", "at.pos", "at.line")
        .join(broadcast_if_small(shared.checkpoint()), "line")
        .filter(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "mark")
        .agg(F.collect_set("pos").alias("positions"))
        .select(F.col("id").alias("at_id"), F.col("mark").alias("at_mark"), "positions")
    )
    joined = packed.join(
        dropped, F.col("id").eqNullSafe(F.col("at_id")) & (F.col("mark") == F.col("at_mark")), "left"
    ).select(
        *[c for c in packed.columns if c not in ("text", "mark")],
        F.when(F.col("positions").isNull(), F.col("text"))
        .otherwise(without_lines(F.col("text"), F.col("positions")))
        .alias("text"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return unpack(joined, docs.columns, ["n_lines", "n_dropped"], id=id_col, text=text_col)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the SHA-256 of the text left."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
