"""Whitened embeddings against numpy on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from tidyflow.llm.whitening import fit_whitening, scaled, whiten, whitening_job

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_equal_numpy(spark, tmp_path):
    source = np.random.default_rng(2)
    good = (source.normal(0, 1, (60, 5)) @ source.normal(0, 1, (5, 5)) + 7).astype("float32").tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    table(spark, [*good, *odd, *good[:30], good[0]]).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitening_job(spark, str(tmp_path)).collect()
    whole = np.floor(np.array(good, dtype=float) * 256)
    apart = whole - whole.mean(axis=0)
    variances, directions = np.linalg.eigh(apart.T @ apart / 60)
    assert len(rows) == 4 * 91 and {r.n for r in rows} == {60}
    for r in rows:
        k, i = 5 - r.component, r.vec_id if r.vec_id < 60 else (r.vec_id - 66) % 30
        assert r.deviation == int(np.square(60 * whole[i] - whole.sum(axis=0)).sum())
        assert abs(abs(r.whitened) - abs(apart[i] @ directions[:, k]) / math.sqrt(variances[k])) < 1e-8
        assert abs(r.explained - variances[k] / variances.sum()) < 1e-12 and r.identity_error < 1e-9


def test_large_entries_are_summed_exactly(spark):
    vectors = [[2.0**40, 1.0], [-(2.0**40), 3.0], [0.0, 2.0]]
    whole = scaled(table(spark, vectors), "embedding")
    model = fit_whitening(whole, "embedding")
    assert model.sums == [0, 6 * 256] and model.n == 3
    rows = {r.vec_id: r for r in whiten(whole, model, "embedding").collect()}
    assert int(rows[0].deviation) == 9 * (2**96 + 256**2) and int(rows[2].deviation) == 0


def test_vectors_that_do_not_vary_have_no_directions(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        whole = scaled(table(spark, vectors), "embedding")
        model = fit_whitening(whole, "embedding")
        rows = whiten(whole, model, "embedding").collect()
        assert len(rows) == sum(v is not None for v in vectors)
        assert all(r.whitened == [] and r.deviation == 0 for r in rows)
