"""Whiten embeddings: turn their main directions into independent numbers of equal spread.

The covariance comes from squares alone.  The variance of the sum of two
dimensions is the sum of their variances plus twice their covariance, so the
squares of every dimension and of every sum of two give all covariances.
Vectors are whole numbers here and their squares are summed exactly, so the
result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack, written
from tidyflow.sources.tables import read_table

#: Vectors become whole multiples of one part in this many.
SCALE = 256
#: Directions with a smaller share of the variance than this hold rounding errors only.
LEAST_SHARE = 1e-12
_SAFE = 1 << 62


@dataclass
class Whitening:
    """What whitening needs: ``n`` vectors with ``sums`` per dimension, and the directions with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened numbers of each vector, one per direction."""
        means = np.array([s / self.n for s in self.sums])
        return (vectors - means) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Each vector's exact squared distance from the mean, times ``n`` squared."""
        most = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if most**2 * max(len(self.sums), 1) < _SAFE else object
        apart = vectors.astype(exact) * self.n - np.array(self.sums, dtype=exact)
        return [Decimal(int(total)) for total in np.square(apart).sum(axis=1)]


def _stacked(vectors: pd.Series, dims: int) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.int64) if len(vectors) else np.zeros((0, dims), dtype=np.int64)


def scaled(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows that can be whitened, with each entry as a whole number of parts of ``SCALE``.

    Rows whose vector is null, or holds a null, infinite or NaN entry, go; so
    do those that have another number of dimensions than most.
    """
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = vectors.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda c: F.coalesce(entry_ok(c), F.lit(False))))
    usual = usable.groupBy(F.size(vector_col).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    return usable.filter(F.size(vector_col) == (usual.dims if usual else 0)).withColumn(vector_col, whole)


def _exact_sums(fitted: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and their sum per dimension."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [int(s) for s in _stacked(batch["x"], dims).astype(object).sum(axis=0)]
            yield pd.DataFrame({"i": range(-1, dims), "total": [Decimal(s) for s in (len(batch), *sums)]})

    rows = fitted.mapInPandas(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).collect()
    totals = {r.i: int(r.total) for r in rows}
    return totals.get(-1, 0), [totals.get(i, 0) for i in range(dims)]


def _covariance(fitted: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix from the squares of every dimension and of every sum of two.

    Tasks take off the whole number nearest to the mean; what the mean has
    beyond it is taken off exactly at the end.  The driver gets one number
    per pair of dimensions, however many vectors there are.
    """
    dims = len(sums)
    centres = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centres, strict=True)]

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = np.triu_indices(dims)
        totals = np.zeros(len(first), dtype=object)
        for batch in batches:
            apart = _stacked(batch["x"], dims) - np.array(centres, dtype=np.int64)
            if (2 * int(np.abs(apart).max(initial=0))) ** 2 * len(apart) >= _SAFE:
                apart = apart.astype(object)
            parts = []
            for i in range(dims):
                both = apart[:, i:] + apart[:, [i]]
                both[:, 0] = apart[:, i]
                parts.append(np.square(both).sum(axis=0))
            totals += np.concatenate(parts).astype(object)
        yield pd.DataFrame({"i": first, "j": second, "total": [Decimal(int(t)) for t in totals]})

    summed = fitted.mapInPandas(squares, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    raw = {(r.i, r.j): int(r.total) for r in summed.collect()}
    alone = [n * raw[i, i] - rest[i] ** 2 for i in range(dims)]
    matrix = np.zeros((dims, dims))
    for (i, j), total in raw.items():
        together = alone[i] if i == j else (n * total - (rest[i] + rest[j]) ** 2 - alone[i] - alone[j])
        matrix[i, j] = matrix[j, i] = together / (n * n if i == j else 2 * n * n)
    return matrix


def _identity_error(fitted: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, as its largest entry."""
    wide = len(model.variances)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((wide, wide))
        for batch in batches:
            found = model.project(_stacked(batch["x"], len(model.sums)))
            total += found.T @ found
        yield pd.DataFrame({"k": range(wide * wide), "total": total.ravel()})

    summed = fitted.mapInPandas(products, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(wide * wide)
    for row in summed:
        found[row.k] = row.total / model.n
    return float(np.abs(found.reshape(wide, wide) - np.eye(wide)).max(initial=0))


def fit_whitening(whole: DataFrame, vector_col: str, n_directions: int = 4) -> Whitening:
    """Learn from the distinct vectors of a :func:`scaled` table, each once.

    Directions are those of largest variance, first the largest, each signed
    so that its largest entry is positive; there are fewer than
    ``n_directions`` where the vectors vary in fewer, and none without two
    different vectors.
    """
    fitted = written(whole.select(F.col(vector_col).alias("x")).distinct())
    first = fitted.first()
    dims = len(first.x) if first else 0
    n, sums = _exact_sums(fitted, dims)
    if not n or not dims:
        return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0)
    matrix = _covariance(fitted, n, sums)
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:n_directions]
    order = order[variances[order] > LEAST_SHARE * np.trace(matrix)]
    directions = directions[:, order]
    directions *= np.where(directions[np.abs(directions).argmax(axis=0), range(len(order))] < 0, -1, 1)
    model = Whitening(n, sums, directions, variances[order], float(np.trace(matrix)))
    model.identity_error = _identity_error(fitted, model)
    return model


def whiten(whole: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """Add ``deviation``, ``n`` squared times the squared distance from the mean, and ``whitened``, a number per direction.

    ``whole`` is a :func:`scaled` table.  Columns with the new names are replaced.
    """
    sent = whole.sparkSession.sparkContext.broadcast(model)
    added = ["deviation", "whitened"]

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _stacked(batch, len(sent.value.sums))
            yield pd.DataFrame({"deviation": sent.value.deviations(vectors), "whitened": list(sent.value.project(vectors))})

    packed = pack(whole, vector=vector_col).withColumn("found", found.asNondeterministic()("vector"))
    return unpack(packed.select("*", *[f"found.{c}" for c in added]), whole.columns, added, vector=vector_col)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and main direction: the whitened number, and how well the whitening fits.

    ``deviation`` is null where it exceeds a long.
    """
    whole = scaled(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(whole, "embedding")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (
        whiten(whole, model, "embedding")
        .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
