"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are a text's words and the first letters of its words, so an inflected
insult counts as one term whatever its ending.  Besides a weight per term the
machine learns a short vector per term.  The product of two terms' vectors
weighs their meeting in one text, such as an insult with the name of a group,
which says more than the sum of what each says alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyflow.llm.columns import pack, unpack, written
from tidyflow.llm.language import is_held_out
from tidyflow.llm.words import start_hashes
from tidyflow.sources.tables import read_table

TERM_BITS = 18
#: Each word gives one term per length: its first bytes up to that number.
TERM_BYTES = (5, 7, 40)
FACTORS = 4
#: A missed toxic text counts as much in the learning as this many clean ones taken for toxic.
TOXIC_WEIGHT = 3.0
STEPS = 300


def _slots(text: str | None) -> Iterator[np.ndarray]:
    """The slot of every term of the whole text, a bounded block at a time."""
    for hashes in start_hashes(text, TERM_BYTES):
        yield (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _density(counts: np.ndarray, n_terms: int) -> np.ndarray:
    """The logarithm of one plus the number per hundred words: one use in a long text weighs little."""
    return np.log1p(counts * (100.0 * len(TERM_BYTES) / max(n_terms, 1)))


@dataclass
class FactorizationMachine:
    """A bias, and a weight and a vector for each input."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, values: np.ndarray) -> np.ndarray:
        """One value per row of inputs; the meetings of all pairs take time linear in the inputs."""
        sums = values @ self.factors
        squares = np.square(values) @ np.square(self.factors).sum(axis=1)
        return self.bias + values @ self.weights + 0.5 * (np.square(sums).sum(axis=1) - squares)

    def chances(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(values), -500, 500)))

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, decay: float = 1e-3) -> FactorizationMachine:
        """Learn from rows of inputs by Adam steps over all of them; the same rows give the same machine."""
        row_weights = row_weights / row_weights.sum()
        share = np.clip(row_weights @ labels, 1e-3, 1 - 1e-3)
        start = np.random.default_rng(0).normal(0, 0.05, (values.shape[1], FACTORS))
        parts = [np.array(np.log(share / (1 - share))), np.zeros(values.shape[1]), start]
        means, scales = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        squared = np.square(values)
        for step in range(1, STEPS + 1):
            machine = cls(float(parts[0]), parts[1], parts[2])
            errors = (machine.chances(values) - labels) * row_weights
            meetings = values.T @ (errors[:, None] * (values @ parts[2])) - (squared.T @ errors)[:, None] * parts[2]
            slopes = [errors.sum(), values.T @ errors + decay * parts[1], meetings + decay * parts[2]]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                scales[i] = 0.999 * scales[i] + 0.001 * np.square(slope)
                rate = 0.05 / (1 - 0.9**step)
                parts[i] = parts[i] - rate * means[i] / (np.sqrt(scales[i] / (1 - 0.999**step)) + 1e-8)
        return cls(float(parts[0]), parts[1], parts[2])


@dataclass
class ToxicityModel:
    """The slots of the telling terms, in ascending order, and what their densities say."""

    slots: np.ndarray
    machine: FactorizationMachine

    def inputs(self, texts: pd.Series) -> np.ndarray:
        """Per text, the density of each telling term."""
        places = np.full(1 << TERM_BITS, -1, dtype=np.int32)
        places[self.slots] = np.arange(len(self.slots))
        rows = np.zeros((len(texts), len(self.slots)))
        for row, text in zip(rows, texts, strict=True):
            counts, n_terms = np.zeros(len(self.slots), dtype=np.int64), 0
            for slots in _slots(text):
                found = places[slots]
                counts += np.bincount(found[found >= 0], minlength=len(counts))
                n_terms += len(slots)
            row[:] = _density(counts, n_terms)
        return rows


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``per_class`` labelled texts of each class, and how many labels each class has.

    Labels are picked by a hash of their id before they meet the texts, so
    only a few ids are sent to the tasks that read the documents.
    """
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == c, F.lit(min(1.0, per_class / n))) for c, n in sizes.items()], F.lit(0.0))
    chosen = labels.filter(F.xxhash64("id") / 2.0**64 + 0.5 < share)
    return written(docs.join(F.broadcast(chosen), "id").select("text", "toxic")), sizes


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per class and slot, the texts that have the term and the sum of its densities."""
    docs, sums = np.zeros((2, 1 << TERM_BITS), dtype=np.int64), np.zeros((2, 1 << TERM_BITS))
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            parts = list(_slots(text))
            if parts:
                slots, counts = np.unique(np.concatenate(parts), return_counts=True)
                docs[toxic, slots] += 1
                sums[toxic, slots] += _density(counts, int(counts.sum()))
    for toxic in (0, 1):
        slots = np.flatnonzero(docs[toxic])
        yield pd.DataFrame({"toxic": toxic, "slot": slots, "docs": docs[toxic, slots], "total": sums[toxic, slots]})


def _telling_slots(sample: DataFrame, n_terms: int, min_docs: int) -> np.ndarray:
    """The slots whose density differs most between the classes, beyond what chance would do."""
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, dtype=np.int64)
    of_class = lambda c: F.sum(F.when(F.col("toxic") == c, F.col("total")).otherwise(0.0))
    gap = F.abs(of_class(1) / toxic - of_class(0) / clean) / F.sqrt(F.sum("docs"))
    top = (
        sample.mapInPandas(_count_terms, "toxic int, slot long, docs long, total double")
        .groupBy("slot")
        .agg(F.sum("docs").alias("docs"), F.round(gap, 9).alias("gap"))
        .filter((F.col("docs") >= min_docs) & (F.col("gap") > 0))
        .orderBy(F.desc("gap"), "slot")
        .limit(n_terms)
    )
    return np.sort(np.array([r.slot for r in top.select("slot").collect()], dtype=np.int64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = 10_000,
    n_terms: int = 256,
    min_docs: int = 3,
) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0 (clean).

    The machine is fitted on the driver to the densities of at most
    ``n_terms`` terms in about ``per_class`` texts of each class, at most
    some 40 MB; classes sampled at different rates are weighed back.  Rows
    with a null id or another label teach nothing.  Without texts of both
    classes every text gets the same score, the share of toxic labels, or a
    low one when there are none.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().filter("toxic IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample, sizes = _sample(texts, known, per_class)
    slots = _telling_slots(sample, n_terms, min_docs)
    empty = FactorizationMachine(0.0, np.zeros(len(slots)), np.zeros((len(slots), FACTORS)))
    if not len(slots):
        share = (sizes.get(1, 0) + 0.1) / (sum(sizes.values()) + 1)
        empty.bias = float(np.log(share / (1 - share)))
        return ToxicityModel(slots, empty)
    model = ToxicityModel(slots, empty)

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = model.inputs(batch["text"])
            held = [np.flatnonzero(row) for row in rows]
            values = [row[at] for row, at in zip(rows, held, strict=True)]
            yield pd.DataFrame({"toxic": batch["toxic"], "places": held, "density": values})

    found = sample.mapInPandas(inputs, "toxic int, places array<int>, density array<double>")
    rows = found.orderBy("toxic", "places", "density").toPandas()
    values = np.zeros((len(rows), len(slots)))
    for row, places, density in zip(values, rows["places"], rows["density"], strict=True):
        row[np.asarray(places, dtype=np.int64)] = density
    toxic = rows["toxic"].to_numpy()
    weights = np.where(toxic == 1, TOXIC_WEIGHT * sizes[1] / toxic.sum(), sizes[0] / (1 - toxic).sum())
    model.machine = FactorizationMachine.fit(values, toxic, weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the whole text is toxic.

    Null, empty and wordless texts get the score of a text without any
    telling term.  An existing column named ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.machine.chances(sent.value.inputs(texts)), dtype="float64")

    packed = pack(docs, text=text_col).withColumn("score", score("text"))
    return unpack(packed, docs.columns, ["score"], text=text_col)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it was held out of the learning, its score, and 1 if toxic is the likelier label."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
