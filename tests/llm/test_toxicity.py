"""Toxicity scores: held-out labels, meetings of terms, and odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD_TEXTS, documents
from tidyflow.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity, toxicity_job
from tidyflow.sources.tables import read_table


def test_held_out_toxic_texts_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity_job(spark, folder).filter("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] > 0.85 * (found[1, 1] + found[1, 0]) and found.get((0, 1), 0) < 0.01 * found[0, 0]


def test_terms_that_are_toxic_only_together():
    """Either input alone is clean, both together are toxic: no sum of single weights tells that apart."""
    source = np.random.default_rng(1)
    values = (source.random((400, 6)) < 0.5).astype(float)
    labels = (values[:, 0] == values[:, 1]).astype(float)
    machine = FactorizationMachine.fit(values, labels, np.ones(len(labels)), decay=1e-4)
    assert ((machine.chances(values) >= 0.5) == (labels == 1)).mean() > 0.98
    pairs = [machine.factors[i] @ machine.factors[j] * row[i] * row[j] for row in values[:1] for i in range(6) for j in range(i)]
    assert np.isclose(machine.logits(values[:1])[0], machine.bias + values[0] @ machine.weights + sum(pairs))


def test_odd_rows_and_missing_labels(spark):
    texts = ["you are a blorking fool"] * 12 + ["a fine day in the old town"] * 40 + ODD_TEXTS
    docs = documents(spark, texts).withColumnRenamed("hits", "score")
    toxic = F.when(F.col("doc_id") <= 12, 1).when(F.col("doc_id") <= 52, 0)
    labels = docs.select("doc_id", toxic.alias("toxic"))
    labels = labels.union(spark.createDataFrame([(None, 1), (7777, 0), (3, None), (4, 5)], "doc_id long, toxic int"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns.count("score") == 1 and len(scores) == len(texts)
    assert all((scores[i] >= 0.5) == (i <= 12) for i in scores) and all(0 <= s <= 1 for s in scores.values())
    for few in (labels.filter("false"), labels.filter("toxic = 0")):
        assert max(r.score for r in score_toxicity(docs, fit_toxicity(docs, few)).collect()) < 0.5
    assert score_toxicity(docs.filter("false"), fit_toxicity(docs.filter("false"), labels)).count() == 0
