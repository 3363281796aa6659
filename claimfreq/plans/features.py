"""Feature and split jobs on the capped portfolio: bin edges, bin assignment,
dummy encodings, GLM and tree designs, and train/valid/test splits.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.functions.columns import claim_indicator
from claimfreq.operators import binning, edit, encode, prepare, split
from claimfreq.plans.portfolio import capped
from claimfreq.sources import tables


def _edges_frame(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    return spark.createDataFrame([(f, [float(x) for x in e]) for f, e in edges.items()], "feature string, edges array<double>")


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges of the four binned GLM features on the capped portfolio."""
    return _edges_frame(spark, binning.quantile_edges(capped(spark, data_dir), encode.GLM_BINNED, 10))


def approx_quantile_edges(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Decile edges from one mergeable quantile sketch per feature (rank error
    at most n/accuracy), with exact minimum and maximum; the same fallback to
    (min, midpoint, max) when fewer than three distinct edges remain."""
    long = binning.long_values(capped(spark, data_dir), encode.GLM_BINNED).filter(F.col("value").isNotNull())
    inner = [i / 10 for i in range(1, 10)]
    agg = long.groupBy("feature").agg(
        F.min("value").alias("mn"), F.max("value").alias("mx"), F.percentile_approx("value", inner, accuracy).alias("q")
    )
    cand = F.array_sort(F.array_distinct(F.concat(F.array("mn"), F.col("q"), F.array("mx"))))
    fallback = F.array_sort(F.array_distinct(F.array("mn", (F.col("mn") + F.col("mx")) / 2, "mx")))
    frame = spark.createDataFrame([(f, i) for i, f in enumerate(encode.GLM_BINNED)], "feature string, _o int")
    out = frame.join(agg.select("feature", F.when(F.size(cand) >= 3, cand).otherwise(fallback).alias("edges")), "feature", "left")
    return out.orderBy("_o").select("feature", F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))


def assign_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver-age quantile bin of every portfolio policy."""
    port = capped(spark, data_dir)
    edges = binning.quantile_edges(port, ["driver_age"], 10)["driver_age"]
    b = binning.right_closed_bin("driver_age", edges)
    lo, hi = binning.bin_bounds("bin", edges)
    return port.select("policy_id", "driver_age", b.alias("bin")).select("policy_id", "driver_age", "bin", lo.alias("lo"), hi.alias("hi"))


def equal_width_bins(spark: SparkSession, data_dir: str, column: str = "bonus_malus", q: int = 10) -> DataFrame:
    """Fallback equal-width binning of bonus-malus: k = min(q, distinct values)
    right-closed bins over [min, max]."""
    port = capped(spark, data_dir)
    s = port.agg(F.min(column), F.max(column), F.count_distinct(column)).first()
    if s[0] is None:
        edges: list[float] = []
    elif s[0] == s[1]:
        edges = [float(s[0])]
    else:
        lo, hi, k = float(s[0]), float(s[1]), min(q, int(s[2]))
        edges = [lo + (i * (hi - lo)) / k for i in range(k)] + [hi]
    b = binning.right_closed_bin(column, edges)
    lo_c, hi_c = binning.bin_bounds("bin", edges)
    return port.select("policy_id", column, b.alias("bin")).select("policy_id", column, "bin", lo_c.alias("lo"), hi_c.alias("hi"))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form dummies of the four rating factors (first level dropped)."""
    port = capped(spark, data_dir)
    return encode.one_hot(port, encode.learn_levels(port, encode.CATEGORIES))


def glm_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design columns of the Poisson GLM learned on the capped portfolio."""
    return encode.learn_glm_design(capped(spark, data_dir)).table(spark)


def tree_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows of the boosted trees."""
    port = capped(spark, data_dir)
    return encode.tree_design(port, encode.learn_levels(port, encode.CATEGORIES))


def changed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies whose latest change is an insert or update, in portfolio names
    and types (numeric features as doubles, nothing capped)."""
    values = [f.name for f in tables.POLICY_SCHEMA.fields if f.name != "IDpol"]
    latest = edit.latest_changes(tables.policy_changes(spark, data_dir), "IDpol", values)
    rows = latest.filter(F.col("op") != "delete").drop("op").withColumn("claim_amount", F.lit(0.0))
    return prepare.coerce_numeric(prepare.canonical_columns(rows))


def align_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly changed policies conformed to the training tree design."""
    port = capped(spark, data_dir)
    levels = encode.learn_levels(port, encode.CATEGORIES)
    return encode.align_design(changed_policies(spark, data_dir), levels)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split of the capped portfolio stratified on having a claim."""
    port = capped(spark, data_dir).withColumn("has_claim", claim_indicator("claim_count"))
    return split.stratified_split(port, "has_claim").select("policy_id", "has_claim", "split")


def random_split_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent 75/25 train/test label per policy."""
    return split.random_split_column(capped(spark, data_dir), 0.75)


def split_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies up to the 80th percentile of policy_id train, the rest test."""
    return split.split_by_quantile(capped(spark, data_dir), "policy_id", 0.8).select("policy_id", "role")


def fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75% random sample of policies as train."""
    return split.fraction_split(capped(spark, data_dir), "0.75").select("policy_id", "role")

