"""Boosted trees and the model store on small made-up portfolios."""

from __future__ import annotations

import glob
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimfreq.operators import encode, glm
from claimfreq.plans import models


@pytest.fixture(scope="module")
def portfolio(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3000):
        age = float(rng.integers(18, 80))
        bm = float(rng.choice([50, 50, 50, 60, 80, 100, 150]))
        fuel = "Diesel" if rng.random() < 0.4 else "Regular"
        area = "ABCD"[int(rng.integers(0, 4))]
        e = float(np.round(rng.uniform(0.1, 1.0), 3))
        lam = e * 0.08 * math.exp(0.012 * (bm - 50) + (0.5 if age < 26 else 0.0) + (0.3 if fuel == "Diesel" else 0.0))
        y = int(rng.poisson(lam))
        rows.append((i + 1, min(y, 4), e, float(y * 900.0), age, 3.0, 6.0, "R1", area, 500.0, "B1", fuel, bm))
    cols = "policy_id long, claim_count long, exposure double, claim_amount double, driver_age double, vehicle_age double, vehicle_power double, region string, area string, density double, vehicle_brand string, fuel string, bonus_malus double"
    return spark.createDataFrame(rows, cols).repartition(4).persist()


def _weighted_poisson_loss(df, rate_col):
    return df.agg(F.sum(F.col("exposure") * F.col(rate_col) - F.col("claim_count") * F.log(rate_col))).first()[0]


def test_sums_of_a_fit_are_the_same_wherever_they_are_added(portfolio, monkeypatch):
    design = encode.learn_glm_design(portfolio)
    rows = models.poisson_rows(portfolio, design).persist()
    fits = []
    for entries in (10**9, 0):
        monkeypatch.setattr(glm, "DIRECT_REDUCE_ENTRIES", entries)
        fits.append(glm.fit_glm(rows, design, "poisson", robust=True))
    rows.unpersist()
    assert list(fits[0].coef) == list(fits[1].coef) and fits[0].deviance == fits[1].deviance


def test_too_many_levels_are_refused(spark):
    rows = spark.range(30).select(F.col("id").cast("string").alias("plate"))
    assert len(encode.learn_levels(rows, ["plate"], most=30)["plate"]) == 30
    with pytest.raises(ValueError, match="plate"):
        encode.learn_levels(rows, ["plate"], most=29)


def test_a_failed_save_leaves_the_last_version(spark, portfolio, tmp_path, monkeypatch):
    design = encode.GlmDesign(["bonus_malus"], {}, {})
    fit = glm.fit_glm(models.poisson_rows(portfolio, design), design, "poisson", robust=False)
    folder = str(tmp_path / "store")
    assert models.store_models(spark, folder, design, [1], fit, alpha=0.5) == 1

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(models.versions, "publish", fail)
        with pytest.raises(OSError):
            models.store_models(spark, folder, design, [1], fit, alpha=0.7)
    assert models.load_models(spark, folder)[4] == 0.5
    assert models.store_models(spark, folder, design, [1], fit, alpha=0.9) == 2
    assert models.load_models(spark, folder)[4] == 0.9 and models.load_models(spark, folder, 1)[4] == 0.5
    with pytest.raises(FileNotFoundError):
        models.load_models(spark, folder, 3)


def test_binomial_fit_recovers_log_odds(spark):
    # one binary factor: the fitted log-odds equal the weighted observed ones
    rows = [(1.0 if i % 3 == 0 else 0.0, "a" if i % 2 else "b", 1.0 + (i % 4)) for i in range(400)]
    df = spark.createDataFrame(rows, "y double, g string, w double")
    design = encode.GlmDesign([], {}, {"g": ["a", "b"]})
    fit = glm.fit_glm(glm.design_rows(df, design, F.col("y"), None, F.col("w")), design, "binomial")
    for level, coef in (("a", fit.coef[0]), ("b", fit.coef[0] + fit.coef[1])):
        sub = [(y, w) for y, g, w in rows if g == level]
        p = sum(y * w for y, w in sub) / sum(w for _, w in sub)
        assert coef == pytest.approx(math.log(p / (1 - p)), abs=1e-7)


def test_sums_over_active_dummies_equal_those_of_the_whole_design_matrix():
    rng = np.random.default_rng(4)
    idx = [[1, 4], [], [2], [2, 5], [3, 4], [1]] * 20
    lin, posmap, lin_cols = rng.normal(size=(120, 2)), np.array([0, 2, 3, -1, 4, 5]), np.array([1, -1])
    whole = np.zeros((120, 6))
    whole[:, 0], whole[:, 1] = 1.0, lin[:, 0]
    for row, active in zip(whole, idx, strict=True):
        row[[posmap[i] for i in active if posmap[i] >= 0]] = 1.0
    rows = glm.SparseRows(120, pa.array(list(lin)), pa.array(idx, pa.list_(pa.int32())), posmap, lin_cols, 6)
    w, beta = rng.normal(size=120), rng.normal(size=6)
    np.testing.assert_allclose(rows.times(beta), whole @ beta, atol=1e-12)
    np.testing.assert_allclose(rows.sums(w), whole.T @ w, atol=1e-12)
    np.testing.assert_allclose(rows.products(w), whole.T @ (whole * w[:, None]), atol=1e-12)
    none = glm.SparseRows(3, pa.array([[]] * 3, pa.list_(pa.float64())), pa.array([[]] * 3, pa.list_(pa.int32())), posmap, np.array([], int), 1)
    assert none.products(np.ones(3)).tolist() == [[3.0]]
