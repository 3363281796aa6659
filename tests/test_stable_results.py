"""Results that depend on the rows alone: not on how files are split, on models
without scores, or on tables that were read before."""

from __future__ import annotations

import math
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from claimfreq.operators import drift, evaluate, profile
from claimfreq.sources import tables


def test_model_without_scores_has_rate_zero(spark):
    schema = "policy_id long, exposure double, claim_count double, yhat_poisson double, yhat_negbin double, yhat_gbm double, split string"
    preds = spark.createDataFrame([(1, 0.5, 1.0, 0.2, None, 0.1, "test"), (2, 1.0, 0.0, 0.1, None, 0.2, "test")], schema)
    rates = {r["model"]: r["rate"] for r in evaluate.weighted_rate(preds).collect()}
    assert len(rates) == 4 and 0.0 in rates.values() and rates["observed"] == pytest.approx(1 / 1.5)
    row = evaluate.split_summary(preds).first().asDict()
    assert [v for k, v in row.items() if k.startswith("pred_rate")].count(0.0) == 1


def test_table_version_follows_the_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/policies.parquet")
    before = tables.table_version(spark, str(tmp_path), ["policies"])
    assert tables.table_version(spark, str(tmp_path), ["policies"]) == before
    spark.range(4).write.mode("overwrite").parquet(f"{tmp_path}/policies.parquet")
    assert tables.table_version(spark, str(tmp_path), ["policies"]) != before


def test_correlations_use_the_rows_that_have_both_values(spark):
    nan = math.nan
    rows = [(1.0, 2, None, 5.0), (2.0, 1, 7.0, 5.0), (2.0, 1, 7.0, 5.0), (4.0, None, 1.0, 5.0), (nan, 6, 3.0, 5.0), (None, None, None, None), (7.0, 9, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b long, c double, same double").withColumn("none", F.lit(None).cast("double"))
    got = {(r["a"], r["b"]): r["r"] for r in profile.correlation_matrix(df).collect()}
    assert len(got) == 25
    for i, a in enumerate(df.columns):
        for j, b in enumerate(df.columns):
            both = [(r[i], r[j]) for r in ((*r, None) for r in rows) if not {None} & {r[i], r[j]} and r[i] == r[i] and r[j] == r[j]]
            x, y = zip(*both, strict=True) if both else ((), ())
            if len(set(x)) < 2 or len(set(y)) < 2:
                assert got[a, b] is None
            else:
                assert got[a, b] == pytest.approx(correlation(x, y))
    assert all(r["r"] is None for r in profile.correlation_matrix(df.limit(0)).collect())


def test_drift_reads_each_table_once_and_handles_odd_rows(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    table = lambda rows: spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "age double, power long, fuel string")
    base = table([(20.0, 4, "gas"), (20.0, 4, "gas"), (30.0, 4, None), (math.nan, None, ""), (None, 4, "gas")])
    new = table([(10.0, 4, "gas"), (25.0, 5, "oil"), (math.nan, None, None), (30.0, 4, "")])
    got = {r["feature"]: r for r in drift.feature_drift(base, new, ["age", "power"], ["fuel"], q=2).collect()}
    assert reads.value == 9
    assert [got[f]["missing_base"] for f in ("age", "power", "fuel")] == [0.4, 0.2, 0.2]
    assert [got[f]["missing_new"] for f in ("age", "power", "fuel")] == [0.25, 0.25, 0.25]
    assert [got[f]["unseen_new"] for f in ("age", "power", "fuel")] == [0.25, 0.25, 0.25]
    psi = lambda shares: sum((n - b) * math.log(n / b) for b, n in shares)
    # the ages' median is their minimum, so the bins are those of 20, 25 and 30
    assert got["age"]["psi"] == pytest.approx(psi([(0.4, 0.25), (0.4, 0.5), (0.2, 0.25)]))
    assert got["power"]["psi"] == pytest.approx(psi([(0.2, 0.25), (0.8, 0.75)]))
    assert got["fuel"]["psi"] == pytest.approx(psi([(0.2, 0.25), (0.6, 0.25), (0.2, 0.25), (1e-4, 0.25)]))
    empty = drift.feature_drift(base, new.limit(0), ["age", "power"], ["fuel"]).collect()
    assert len(empty) == 3 and all(r["psi"] is None and r["unseen_new"] is None and r["missing_base"] is not None for r in empty)
