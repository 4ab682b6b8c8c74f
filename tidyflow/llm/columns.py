"""Helpers that let operators work on tables with any further columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.session import scratch_path

REST = "rest"


def pack(table: DataFrame, **named: str) -> DataFrame:
    """The columns an operator works on under its own names, all others in one struct.

    ``named`` maps the operator's names to the table's.  The other columns
    cannot clash with names that the operator makes up, and cost nothing
    when the result is not asked for them.
    """
    others = [F.col(f"`{c}`") for c in table.columns if c not in named.values()]
    rest = F.struct(*others) if others else F.lit(None)
    return table.select(*[F.col(f"`{c}`").alias(n) for n, c in named.items()], rest.alias(REST))


def unpack(packed: DataFrame, columns: list[str], added: list[str], **named: str) -> DataFrame:
    """Undo :func:`pack`: the table's ``columns`` in order, then the ``added`` ones.

    An added column replaces one of the table's own that has its name.
    """
    back = {c: n for n, c in named.items()}
    taken = {a.lower() for a in added}
    kept = [
        (F.col(back[c]) if c in back else F.col(f"{REST}.`{c}`")).alias(c)
        for c in columns
        if c.lower() not in taken
    ]
    return packed.select(*kept, *[F.col(a) for a in added])


def broadcast_if_small(table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a table of short rows for broadcasting when it has at most ``max_rows``.

    A larger one is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def written(table: DataFrame) -> DataFrame:
    """The table, written to a new folder under the checkpoint folder and read again.

    Like a checkpoint it outlives lost executors, but compressed columns take
    a fraction of the disk that checkpointed rows do.
    """
    path = scratch_path(table.sparkSession, "step")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
