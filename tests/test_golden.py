"""Small hand-computed cases for ranking, calibration, GLM fits and binning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimfreq.operators import binning, evaluate, glm
from claimfreq.operators.encode import GlmDesign

# (id, exposure, claims, predicted count)
RANKING = [(1, 1.0, 0.0, 0.05), (2, 0.5, 0.0, 0.05), (3, 0.5, 1.0, 0.10), (4, 1.0, 0.0, 0.20), (5, 0.5, 1.0, 0.20), (6, 0.5, 2.0, 0.40)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, e, y, mu, mu, mu, "test") for i, e, y, mu in RANKING]
    return spark.createDataFrame(
        rows,
        "policy_id long, exposure double, claim_count double, yhat_poisson double, yhat_negbin double, yhat_gbm double, split string",
    ).repartition(3)


def test_gini_breaks_ties_by_id(scored):
    got = {r["model"]: r["gini"] for r in evaluate.gini(scored).collect()}
    assert got["poisson"] == pytest.approx(0.5625)


def test_equal_exposure_bins_put_edge_rows_in_upper_bin(scored):
    rows = evaluate.decile_calibration(scored, ("poisson",), n_bins=4).collect()
    assert {r["bin"]: r["n"] for r in rows} == {1: 2, 2: 1, 3: 3}


def test_gains_table(scored):
    got = {r["threshold_expo_share"]: (r["expo_share"], r["claim_share"]) for r in evaluate.gains_table(scored, ("poisson",)).collect()}
    assert got[0.1] == (0.0, 0.0)
    assert got[0.2] == pytest.approx((0.125, 0.5))
    assert got[0.3] == pytest.approx((0.25, 0.75))
    assert got[0.5] == pytest.approx((0.375, 1.0))
    assert got[0.75] == pytest.approx((0.75, 1.0))
    assert got[1.0] == pytest.approx((1.0, 1.0))


def test_deviance_auc_logloss_mse(scored):
    dev = evaluate.poisson_deviance(scored, ("poisson",)).first()["value"]
    assert dev == pytest.approx(1.376966, abs=1e-6)
    auc = evaluate.roc_auc(scored, ("poisson",)).first()
    assert auc["auc"] == pytest.approx(0.944444, abs=1e-6)
    ll = evaluate.log_loss(scored, ("poisson",)).first()
    assert ll["log_loss"] == pytest.approx(0.521445, abs=1e-6)
    mse = evaluate.regression_error(scored, ("poisson",)).first()
    assert mse["mse"] == pytest.approx(0.675833, abs=1e-6)


def test_lorenz_is_monotone_from_origin_to_one(scored):
    pts = sorted((r["point"], r["cx"], r["cy"]) for r in evaluate.lorenz_curve(scored, ("poisson",)).collect())
    assert pts[0] == (0, 0.0, 0.0)
    assert pts[-1][1:] == pytest.approx((1.0, 1.0))
    assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(pts, pts[1:]))


GLM_ROWS = [(0.0, 1.0, 0.0), (0.0, 1.0, 1.0), (0.0, 0.5, 0.0), (0.0, 1.5, 1.0), (1.0, 1.0, 2.0), (1.0, 0.5, 0.0), (1.0, 0.5, 1.0), (1.0, 1.0, 3.0)]


@pytest.fixture(scope="module")
def glm_frame(spark):
    return spark.createDataFrame(GLM_ROWS, "x double, exposure double, y double").repartition(3)


def test_one_factor_poisson_closed_form(glm_frame):
    design = GlmDesign(["x"], {}, {})
    fit = glm.fit_glm(glm.design_rows(glm_frame, design, F.col("y"), F.log("exposure"), None), design, "poisson")
    assert fit.coef == pytest.approx([math.log(0.5), math.log(4.0)], abs=1e-7)
    assert fit.std_err_model() == pytest.approx([0.707107, 0.816497], abs=1e-6)
    assert fit.std_err_hc0() == pytest.approx([0.395285, 0.460223], abs=1e-6)


def test_weighted_gaussian_closed_form(glm_frame):
    design = GlmDesign(["x"], {}, {})
    fit = glm.fit_glm(glm.design_rows(glm_frame, design, F.col("y"), None, F.col("exposure")), design, "gaussian")
    assert fit.coef == pytest.approx([0.625, 1.208333], abs=1e-6)


def test_poisson_fitted_mean_matches_observed_total(glm_frame):
    design = GlmDesign(["x"], {}, {})
    fit = glm.fit_glm(glm.design_rows(glm_frame, design, F.col("y"), F.log("exposure"), None), design, "poisson")
    mu = glm_frame.select(glm.predict_count(design, fit.coefs).alias("mu")).agg(F.sum("mu")).first()[0]
    assert mu == pytest.approx(sum(r[2] for r in GLM_ROWS), rel=1e-6)


def test_quantile_edges_and_right_closed_bins(spark):
    vals = [1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(0.0,), (11.0,), (None,)], "v double")
    edges = binning.quantile_edges(df.filter((F.col("v") >= 1) & (F.col("v") <= 10)), ["v"], 4)["v"]
    assert edges == [1.0, 3.0, 5.0, 10.0]
    got = df.select("v", binning.right_closed_bin("v", edges).alias("b")).collect()
    counts: dict = {}
    for r in got:
        counts[r["b"]] = counts.get(r["b"], 0) + 1
    assert counts == {0: 5, 1: 2, 2: 2, None: 3}


def test_quantile_edges_fall_back_to_midpoint(spark):
    df = spark.createDataFrame([(2.0,)] * 5 + [(4.0,)] * 5, "v double")
    assert binning.quantile_edges(df, ["v"], 10)["v"] == [2.0, 3.0, 4.0]


def test_select_split_checks_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0, 0.1)], "policy_id long, exposure double, claim_count double, yhat_poisson double")
    with pytest.raises(ValueError, match="yhat_negbin, yhat_gbm"):
        evaluate.select_split(df)
    full = df.withColumn("yhat_negbin", F.lit(0.1)).withColumn("yhat_gbm", F.lit(0.1))
    # without a split column every row counts as test
    assert evaluate.select_split(full).count() == 1


def test_gini_is_null_without_claims(spark):
    rows = [(i, 1.0, 0.0, 0.1 * i, 0.1, 0.1, "test") for i in range(1, 5)]
    df = spark.createDataFrame(
        rows, "policy_id long, exposure double, claim_count double, yhat_poisson double, yhat_negbin double, yhat_gbm double, split string"
    )
    assert all(r["gini"] is None for r in evaluate.gini(df).collect())
    assert all(r["auc"] is None for r in evaluate.roc_auc(df).collect())
