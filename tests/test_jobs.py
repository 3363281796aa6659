"""Properties of the jobs that write tables: exact sample sizes, rows that come
from the input, and reruns that rewrite the same tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from claimfreq.plans import evaluation, models, portfolio
from claimfreq.sources import tables


def test_inspection_sample(spark, odd, tmp_path):
    out = str(tmp_path / "inspect")
    sample = portfolio.inspect_portfolio(spark, odd, out_dir=out, n=500)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == 500
    # a missing exposure is NaN, which equals no other NaN, so lines are compared as text
    source = Counter(repr(r) for r in map(tuple, tables.policies(spark, odd).collect()))
    for row, k in Counter(map(repr, rows)).items():
        assert source[row] >= k
    again = [tuple(r) for r in portfolio.inspect_portfolio(spark, odd, out_dir=str(tmp_path / "again"), n=500).collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert spark.read.parquet(out + "/overview").count() == 12


def test_change_feed_job_rerun_is_stable(spark, odd, tmp_path):
    out = str(tmp_path / "current")
    first = sorted(map(repr, portfolio.apply_policy_changes(spark, odd, out_dir=out).collect()))
    second = sorted(map(repr, portfolio.apply_policy_changes(spark, odd, out_dir=out).collect()))
    assert first == second
    ids = [r["IDpol"] for r in spark.read.parquet(out).select("IDpol").collect()]
    assert len(ids) == len(set(ids))


def test_prepare_portfolio_writes_tables_and_totals(spark, odd, tmp_path):
    out = str(tmp_path / "portfolio")
    capped = portfolio.prepare_portfolio(spark, odd, out_dir=out)
    totals = {r["stage"]: r for r in spark.read.parquet(out + "/totals").collect()}
    assert totals["capped"]["policies"] == capped.count()
    assert totals["capped"]["claims_total"] <= totals["uncapped"]["claims_total"]
    assert capped.filter((F.col("exposure") < 0.02) | (F.col("claim_count") > 4)).count() == 0


def test_split_portfolio_covers_every_row(spark, odd):
    rows = models.split_portfolio(spark, odd)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert set(counts) == {"train", "valid", "test"}
    assert sum(counts.values()) == portfolio.capped(spark, odd).filter(F.col("exposure") > 0).count()


def test_evaluation_writes_a_one_way_table_of_each_factor(spark, odd, tmp_path):
    comparison = evaluation.evaluation_tables(spark, odd, out_dir=str(tmp_path))
    assert comparison.count() > 0
    written = {p.name for p in tmp_path.iterdir()}
    assert {f"one_way_{c}" for c in evaluation.FEATURES} | {"outlier_rows", "gini", "split_summary"} <= written

    def rows(df):
        return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())

    assert rows(spark.read.parquet(str(tmp_path / "one_way_region"))) == rows(evaluation.one_way_categorical(spark, odd))
    assert rows(spark.read.parquet(str(tmp_path / "one_way_driver_age"))) == rows(evaluation.one_way_numeric(spark, odd))
    assert rows(spark.read.parquet(str(tmp_path / "outlier_rows"))) == rows(portfolio.outlier_rows(spark, odd))


def test_any_target_chooses_its_family(spark, odd):
    found = {r.target: r for r in models.model_any_target(spark, odd).collect()}
    assert {t: r.family for t, r in found.items()} == {"has_claim": "binomial", "claim_count": "gaussian", "claim_amount": "gaussian"}
    r = found["has_claim"]
    assert r.glm_mse is None and 0.5 < r.glm_auc < 1 and r.glm_gini == 2 * r.glm_auc - 1 and r.glm_deviance == 2 * r.n_test * r.glm_log_loss
    assert found["claim_count"].glm_auc is None and found["claim_count"].gbm_rmse ** 2 == pytest.approx(found["claim_count"].gbm_mse)
    assert 3.5 < r.n_train / r.n_test < 4.5
