"""Evaluation jobs over the scored book (`predictions`): test-split metrics,
ranking curves, calibration, one-way tables, samples and hold-out rows.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.operators import evaluate as ev
from claimfreq.operators import factors, prepare, split
from claimfreq.plans.portfolio import uncapped
from claimfreq.sources import tables

NUMERIC_FEATURES = ["driver_age", "vehicle_age", "vehicle_power", "bonus_malus", "density"]
CATEGORICAL_FEATURES = ["vehicle_brand", "fuel", "area", "region"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def scored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.predictions(spark, data_dir)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.select_split(scored_book(spark, data_dir), "test")


def select_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated test split of the scored book."""
    return test_rows(spark, data_dir)


def add_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with observed and predicted annual rates."""
    return ev.add_rates(test_rows(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the rating factors of the uncapped portfolio."""
    return ev.attach_features(test_rows(spark, data_dir), uncapped(spark, data_dir), FEATURES)


def poisson_deviance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Poisson deviance per model on the test split."""
    test = test_rows(spark, data_dir)
    dev = ev.poisson_deviance(test)
    frame = spark.createDataFrame([(m,) for m in ev.MODELS], "model string")
    return frame.join(dev.drop("metric"), "model", "left").select(
        F.lit("poisson_deviance").alias("metric"), "model", "value", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and predicted exposure-weighted frequency on the test split."""
    return ev.weighted_rate(test_rows(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure Lorenz curve per model on the test split."""
    return ev.lorenz_curve(test_rows(spark, data_dir))


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted Gini per model on the test split."""
    g = ev.gini(test_rows(spark, data_dir))
    frame = spark.createDataFrame([(m,) for m in ev.MODELS], "model string")
    return frame.join(g, "model", "left").select("model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "gini")


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and claim shares captured at fixed exposure thresholds."""
    return ev.gains_table(test_rows(spark, data_dir))


def topk_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and claims captured by the riskiest 5-50% of exposure."""
    return ev.topk_capture(test_rows(spark, data_dir))


def decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-exposure calibration bins per model."""
    return ev.decile_calibration(test_rows(spark, data_dir))


def calibration_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-exposure calibration bins per model."""
    return ev.calibration_spectrum(test_rows(spark, data_dir))


def extreme_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest- and highest-risk calibration bins per model."""
    return ev.extreme_bins(ev.calibration_spectrum(test_rows(spark, data_dir)))


def population_lorenz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim share against share of policies, riskiest first, per model."""
    return ev.population_lorenz(test_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each model's rate for having a claim."""
    return ev.roc_auc(test_rows(spark, data_dir))


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty-bin density of each model's rates, trimmed at the 99th percentile."""
    return ev.rate_density(test_rows(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, exposure, frequencies, deviance and Gini per split."""
    return ev.split_summary(ev.select_split(scored_book(spark, data_dir), None))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary log-loss of each model's rate as a claim probability."""
    return ev.log_loss(test_rows(spark, data_dir))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of each model's predicted count."""
    return ev.regression_error(test_rows(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics side by side, one column per model."""
    return ev.compare_models(test_rows(spark, data_dir))


def union_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores stacked in long form, labelled by model."""
    return ev.union_labelled(ev.select_split(scored_book(spark, data_dir), None))


def one_way_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way table by region: top 15 regions, the rest pooled."""
    return ev.one_way_categorical(attach_features(spark, data_dir), "region", 15)


def one_way_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way table by driver-age decile."""
    return ev.one_way_numeric(attach_features(spark, data_dir), "driver_age", 10)


def one_way_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-way tables of all nine rating factors, written as one partition per factor
    and returned together."""
    out = out_dir or tables.work_dir(spark, "one_way_tables", data_dir)
    result = factors.one_way_tables(attach_features(spark, data_dir), CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    path = tables.sink_parquet(result.coalesce(1), out, partition_by=["feature"])
    return spark.read.schema(result.schema).parquet(path).select(*result.columns)


def paired_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """GLM and tree calibration in the same GLM-score deciles."""
    return ev.paired_calibration(test_rows(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible simple random sample of 1,000 scored policies."""
    return split.sample_rows(scored_book(spark, data_dir), 1000, 1, key="policy_id")


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test roles from the scored book's split label 'train'."""
    return split.split_by_label(scored_book(spark, data_dir), "split", "train").select("policy_id", "split", "role")


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows outside the training split."""
    book = scored_book(spark, data_dir)
    return split.holdout_rows(book, book.filter(F.col("split") == "train"))


def evaluation_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every evaluation table of the test split under one folder and
    return the model comparison: metrics, curves, calibration, a one-way table of
    each rating factor, and the portfolio's outliers. The test rows and their
    factors are written once and every table is computed from that copy."""
    out = out_dir or tables.work_dir(spark, "evaluation", data_dir)
    test_path = tables.sink_parquet(test_rows(spark, data_dir), os.path.join(out, "_test_rows"))
    test = spark.read.parquet(test_path)
    port = uncapped(spark, data_dir)
    feats_path = tables.sink_parquet(ev.attach_features(test, port, FEATURES), os.path.join(out, "_test_features"))
    feats = spark.read.parquet(feats_path)
    jobs = {
        "poisson_deviance": ev.poisson_deviance(test),
        "weighted_rate": ev.weighted_rate(test),
        "lorenz_curve": ev.lorenz_curve(test),
        "gini": ev.gini(test),
        "gains_table": ev.gains_table(test),
        "topk_capture": ev.topk_capture(test),
        "decile_calibration": ev.decile_calibration(test),
        "calibration_spectrum": ev.calibration_spectrum(test),
        "rate_density": ev.rate_density(test),
        **{f"one_way_{c}": ev.one_way_categorical(feats, c, 15) for c in CATEGORICAL_FEATURES},
        **{f"one_way_{c}": ev.one_way_numeric(feats, c, 10) for c in NUMERIC_FEATURES},
        "outlier_rows": prepare.outlier_rows(port),
        "split_summary": ev.split_summary(ev.select_split(scored_book(spark, data_dir), None)),
    }
    for name, df in jobs.items():
        tables.sink_parquet(df, os.path.join(out, name))
    cmp_path = tables.sink_parquet(ev.compare_models(test).coalesce(1), os.path.join(out, "compare_models"))
    return spark.read.parquet(cmp_path)

