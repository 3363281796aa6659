"""Pricing and repricing: the Gamma severity model, and rates before and after changes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimfreq.operators import encode, glm
from claimfreq.plans import models
from claimfreq.plans.features import changed_policies
from claimfreq.plans.portfolio import capped, uncapped


def test_gamma_means_of_one_factor(spark):
    # with one factor, the fitted cost of a level is its weighted mean
    rows = [("a", 100.0, 1.0), ("a", 400.0, 2.0), ("b", 50.0, 1.0), ("b", 70.0, 3.0), (None, 900.0, 1.0), ("a", 10.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, y double, w double")
    design = encode.GlmDesign([], {}, {"g": ["a", "b"]})
    fit = glm.fit_glm(glm.design_rows(df, design, F.col("y"), None, F.col("w")), design, "gamma", robust=False, tol=1e-13)
    a = (100 + 800 + 40 + 900) / 8  # a missing level has no dummy, like the first one
    assert fit.converged and fit.coef == pytest.approx([math.log(a), math.log((50 + 210) / 4 / a)], rel=1e-6)
    residuals = sum(w * ((y - m) / m - math.log(y / m)) for g, y, w in rows for m in [65.0 if g == "b" else a])
    assert fit.deviance == pytest.approx(2 * residuals)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_priced_portfolio_adds_up(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    priced = models.price_portfolio(spark, data_dir, str(tmp_path))
    port = capped(spark, data_dir).select("policy_id", "claim_count", "claim_amount")
    paid = (F.col("claim_count") > 0) & (F.col("claim_amount") > 0)
    sums = (
        priced.join(port, "policy_id")
        .agg(
            F.count("*"),
            F.sum(F.col("frequency") * F.col("exposure")),
            F.sum("claim_count"),
            F.sum(F.when(paid, F.col("claim_amount") / F.col("severity"))),
            F.sum(F.when(paid, F.col("claim_count"))),
            F.max(F.abs(F.col("pure_premium") - F.col("frequency") * F.col("severity"))),
        )
        .first()
    )
    assert sums[0] == port.count() == priced.count()
    assert sums[1] == pytest.approx(sums[2], rel=1e-6) and sums[3] == pytest.approx(sums[4], rel=1e-6) and sums[5] == 0
    terms = [r.term for r in spark.read.parquet(f"{tmp_path}/severity_coefficients").orderBy("position").collect()]
    assert terms[:3] == ["const", "bonus_malus", "driver_age"] and len(terms) > 6


def test_a_portfolio_without_payments_has_no_severity(spark, sf001):
    design, fit = models.fit_severity(capped(spark, sf001).where("claim_count = 0"))
    assert fit is None and design.levels == {"fuel": [], "area": []}


def test_repriced_changes(spark, odd):
    repriced = {r.policy_id: r for r in models.reprice_changes(spark, odd).collect()}
    design, coefs = models.frequency_model(spark, odd)
    rate = F.exp(design.linear_predictor(coefs)).alias("rate")
    new = {r.policy_id: r.rate for r in changed_policies(spark, odd).select("policy_id", rate).collect()}
    old = {r.policy_id: r.rate for r in uncapped(spark, odd).select("policy_id", rate).collect()}
    assert set(repriced) == set(new) and len(new) > 100
    for policy, r in repriced.items():
        assert r.new_rate == new[policy] and r.old_rate == old.get(policy)
        assert (r.rate_change is None) == (policy not in old)
    assert any(r.rate_change is None for r in repriced.values()) and any(r.rate_change for r in repriced.values())
    # the stored model is what scores: it isn't fitted again
    again, same = models.frequency_model(spark, odd)
    assert same == coefs and again == design
