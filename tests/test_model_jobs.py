"""Fits against plain NumPy versions of themselves, and the laws of the jobs that train
and align. The small rating tables are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimfreq.operators import encode, glm
from claimfreq.plans import features, models
from claimfreq.plans.portfolio import capped


def plain_fit(X, y, e, alpha=0.0):
    """Coefficients, model-based and robust errors of a log-link fit by Newton steps."""
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(y.sum() / e.sum())
    for _ in range(60):
        mu = e * np.exp(X @ beta)
        w = mu / (1 + alpha * mu)
        bread = np.linalg.inv(X.T @ (X * w[:, None]))
        beta = beta + bread @ (X.T @ (w * (y - mu) / mu))
    meat = X.T @ (X * ((y - mu) ** 2)[:, None])
    return beta, np.sqrt(np.diag(bread)), np.sqrt(np.diag(bread @ meat @ bread))


@pytest.fixture(scope="module")
def rated(spark):
    rng = np.random.default_rng(21)
    n, levels = 1500, ["a", "b", "c", "d", "e"]
    g, bonus, e = rng.choice(levels, n), rng.choice([50.0, 60.0, 90.0], n), np.round(rng.uniform(0.2, 1, n), 3)
    y = rng.poisson(e * np.exp(-1.0 + 0.9 * (g == "c") + 0.004 * (bonus - 50))).astype(float)
    rows = [(float(a), float(b), float(c), str(d)) for a, b, c, d in zip(y, e, bonus, g, strict=True)]
    df = spark.createDataFrame(rows, "claim_count double, exposure double, bonus_malus double, g string")
    X = np.column_stack([np.ones(n), bonus, *[(g == x).astype(float) for x in levels[1:]]])
    return df, encode.GlmDesign(["bonus_malus"], {}, {"g": levels}), X, y, e


def test_negative_binomial_fit(rated):
    df, design, X, y, e = rated
    fit = glm.fit_glm(models.poisson_rows(df, design), design, "negbin", alpha=0.4, robust=False, tol=1e-13)
    coef, errors, _ = plain_fit(X, y, e, 0.4)
    assert fit.coef == pytest.approx(coef, rel=1e-5, abs=1e-7) and fit.std_err_model() == pytest.approx(errors, rel=1e-5)


def test_backward_elimination_drops_the_weakest_column_first(rated):
    df, design, X, y, e = rated
    fit, active = glm.backward_elimination(models.poisson_rows(df, design), design)
    left = list(range(X.shape[1]))
    while True:
        coef, _, robust = plain_fit(X[:, left], y, e)
        p = {c: math.erfc(abs(b / s) / math.sqrt(2)) for c, b, s in zip(left, coef, robust, strict=True) if c > 1}
        worst = max(p, key=p.get)
        if p[worst] <= 0.05:
            break
        left.remove(worst)
    assert [0, *active] == left == fit.positions and 3 in left and len(left) < X.shape[1]
    assert fit.coef == pytest.approx(coef, rel=1e-4, abs=1e-6) and fit.std_err_hc0() == pytest.approx(robust, rel=1e-4)


def test_aligned_rows_know_only_trained_dummies(spark, odd):
    levels = encode.learn_levels(capped(spark, odd), encode.CATEGORIES)
    known = {f"{f}_{x}" for f, values in levels.items() for x in values[1:]}
    new = {r.policy_id: r for r in features.changed_policies(spark, odd).collect()}
    rows = features.align_design(spark, odd).collect()
    assert len(rows) == len(new) > 100
    for r in rows:
        own = new[r.policy_id]
        assert [r[c] for c in encode.TREE_NUMERIC] == [own[c] or 0.0 for c in encode.TREE_NUMERIC]
        assert r.dummies == sorted({f"{f}_{own[f]}" for f in encode.CATEGORIES} & known)


def test_training_scores_every_policy(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "GBM_CONFIGS", ((6, 0.1, 8, 300, 1.0), (9, 0.1, 8, 200, 1.0)))
    monkeypatch.setattr(models, "NEGBIN_ALPHAS", (0.1, 0.5))
    monkeypatch.setattr(models, "_FITS", {})
    scored = models.train_frequency_models(spark, odd, out_dir=str(tmp_path))
    port = capped(spark, odd)
    assert scored.count() == scored.select("policy_id").distinct().count() == port.count()
    sums = {r.split: r for r in scored.groupBy("split").agg(F.count("*").alias("n"), F.sum("claim_count").alias("y"), F.sum("yhat_poisson").alias("mu")).collect()}
    assert sums["train"].mu == pytest.approx(sums["train"].y, rel=1e-6)
    total = sum(r.n for r in sums.values())
    assert sums["test"].n == pytest.approx(0.15 * total, abs=2) and sums["valid"].n == pytest.approx(0.15 * total, abs=3)
    assert scored.where("least(yhat_poisson, yhat_negbin, yhat_gbm) < 1e-12 OR yhat_gbm IS NULL").isEmpty()
    assert models.load_models(spark, str(tmp_path / "models"))[4] in (0.1, 0.5)
    assert {r.split for r in spark.read.parquet(str(tmp_path / "deviance_report")).collect()} == {"train", "valid", "test"}
