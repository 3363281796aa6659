"""Physical plans of the ranking jobs: no row-at-a-time Python UDF, filters
and column pruning reach the Parquet scan, and ordered windows over rows are
partitioned by (group, bucket) rather than gathered into one partition."""

from __future__ import annotations

import re

import pytest

from claimfreq.operators import profile
from claimfreq.plans import evaluation, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [evaluation.lorenz_curve, evaluation.gains_table, evaluation.decile_calibration, evaluation.population_lorenz],
    ids=lambda f: f.__name__,
)
def test_ranking_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert re.search(r"hashpartitioning\(model#\d+, _b#\d+", plan)
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)" in plan


def test_split_plan_is_bucketed(spark, sf001):
    plan = _plan(features.stratified_split(spark, sf001))
    assert re.search(r"hashpartitioning\(has_claim#\d+, _b#\d+", plan)
    assert "BatchEvalPython" not in plan


def test_correlations_add_rows_up_before_pairs_are_formed(spark):
    rows = spark.range(10).selectExpr("id as a", "id % 3 as b", "id * id as c")
    pairs = _plan(profile.correlation_matrix(rows)).split("Generate inline")
    assert len(pairs) == 2 and "HashAggregate" in pairs[1]
