"""The distributed prefix sum equals a global window, also with heavy ties,
and exact quantiles equal NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimfreq.operators.ordered import exact_quantiles, running_totals


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    score = np.round(rng.gamma(2.0, 1.0, n), 1)
    score[: n // 3] = 1.5  # a third of all rows share one score
    rows = [(int(i), "a" if i % 4 else "b", float(s), float(rng.integers(0, 3))) for i, s in enumerate(score)]
    return spark.createDataFrame(rows, "id long, g string, s double, y double").repartition(5)


def test_running_totals_match_global_window(spark):
    df = _frame(spark)
    rt = running_totals(df, "s", "id", {"cy": F.col("y"), "n": F.lit(1).cast("long")}, ["g"], buckets=7)
    got = {r["id"]: (r["cy"], r["n"]) for r in rt.rows.collect()}
    w = Window.partitionBy("g").orderBy("s", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: (r["cy"], r["n"]) for r in df.select("id", F.sum("y").over(w).alias("cy"), F.count(F.lit(1)).over(w).alias("n")).collect()}
    assert got == want
    totals = {r["g"]: r["n"] for r in rt.totals.collect()}
    assert sum(totals.values()) == df.count()


@pytest.mark.parametrize("small_table", [True, False])
def test_exact_quantiles_match_numpy(spark, monkeypatch, small_table):
    from claimfreq.operators import ordered

    if not small_table:
        # force the distributed prefix-sum path
        monkeypatch.setattr(ordered, "COLLECTED_COUNTS", 0)
        monkeypatch.setattr(ordered, "PARTS", 7)
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 50, 500).astype(float), np.full(300, 7.0)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double").repartition(4)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "v", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_hot_score_is_spread_over_buckets(spark):
    df = _frame(spark)
    rt = running_totals(df, "s", "id", {"n": F.lit(1).cast("long")}, [], buckets=6, keep_bucket=True)
    sizes = [r["count"] for r in rt.rows.groupBy("_b").count().collect()]
    # a third of the rows share one score, yet no bucket holds a third of them
    assert len(sizes) >= 5 and max(sizes) < 0.3 * df.count()
