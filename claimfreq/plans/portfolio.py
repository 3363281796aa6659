"""Portfolio jobs: prepare the modelling portfolio from the raw files, inspect
and profile the raw policy file, and apply user edits and change feeds.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame. Jobs that must persist results write them
under the session's checkpoint folder (shared storage on a cluster) with
overwrite semantics, so a rerun after a failure rewrites the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.functions.columns import claim_indicator
from claimfreq.operators import edit, factors, prepare, profile, split
from claimfreq.sources import tables


def raw_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.policies(spark, data_dir)


def uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical uncapped portfolio (lazy plan over the raw tables)."""
    return prepare.uncapped_portfolio(tables.policies(spark, data_dir), tables.claims(spark, data_dir))


def capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped modelling portfolio (lazy plan over the raw tables)."""
    return prepare.cap_portfolio(uncapped(spark, data_dir))


# ------------------------------------------------------------------ prepare


def prepare_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw policy file and claim ledger -> uncapped and capped portfolio tables.

    Writes `uncapped`, `capped` and the control `totals` (overwrite) and returns
    the capped table read back from storage. The capped table is derived from
    the written uncapped one, so the raw files are joined only once.
    """
    out = out_dir or tables.work_dir(spark, "portfolio", data_dir)
    pol = tables.policies(spark, data_dir)
    clm = tables.claims(spark, data_dir)
    un_path = tables.sink_parquet(prepare.uncapped_portfolio(pol, clm), os.path.join(out, "uncapped"))
    un = spark.read.parquet(un_path)
    cap_path = tables.sink_parquet(prepare.cap_portfolio(un), os.path.join(out, "capped"))
    cap = spark.read.parquet(cap_path)
    tables.sink_parquet(prepare.portfolio_totals(un, cap).coalesce(1), os.path.join(out, "totals"))
    return cap


def claims_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total claim amount per policy of the ledger (orphans included)."""
    return prepare.claims_per_policy(tables.claims(spark, data_dir))


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the portfolio before and after capping."""
    un = uncapped(spark, data_dir)
    return prepare.portfolio_totals(un, prepare.cap_portfolio(un))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio policies with exposure < 0.02 or more than 4 claims."""
    return prepare.outlier_rows(uncapped(spark, data_dir))


def attach_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct policy lines with their total claim amount (0.0 without claims)."""
    pol = prepare.distinct_policies(tables.policies(spark, data_dir))
    return prepare.attach_claims(pol, prepare.claims_per_policy(tables.claims(spark, data_dir)))


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies with claim totals, renamed to the portfolio's column names and
    order, values not yet coerced."""
    return prepare.canonical_columns(attach_claims(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical columns with missing counts, exposure and amounts set to 0
    and numeric features as doubles: the uncapped portfolio."""
    return prepare.coerce_numeric(canonical_columns(spark, data_dir))


def cap_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped portfolio as a lazy plan (nothing written)."""
    return prepare.cap_portfolio(coerce_numeric(spark, data_dir))


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped rows with positive exposure and the 0/1 claim indicator."""
    return prepare.modelling_rows(capped(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first `n` raw policy lines by policy number (a preview; the limit is
    the feature)."""
    return raw_policies(spark, data_dir).orderBy("IDpol").limit(n)


def top_rows(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The `n` regions with the most exposure (ties by region)."""
    return category_exposure(spark, data_dir).orderBy(F.col("exposure_sum").desc(), F.col("region")).limit(n)


# ------------------------------------------------------------------ inspect

POLICY_ROLES = {"IDpol": "key", "ClaimNb": "target", "Exposure": "exposure"}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, column types and modelling role of each raw policy column."""
    return profile.table_overview(raw_policies(spark, data_dir), POLICY_ROLES)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per raw policy column, highest first."""
    return profile.missing_rates(raw_policies(spark, data_dir))


def role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline statistics of columns recognised by name."""
    return profile.role_stats(raw_policies(spark, data_dir))


def inspect_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10000, seed: int = 42) -> DataFrame:
    """Inspect the raw policy file: write the overview, missing rates, role
    statistics and a reproducible simple random sample of lines; return the
    sample read back from storage."""
    out = out_dir or tables.work_dir(spark, "inspect", data_dir)
    pol = raw_policies(spark, data_dir)
    tables.sink_parquet(profile.table_overview(pol, POLICY_ROLES).coalesce(1), os.path.join(out, "overview"))
    tables.sink_parquet(profile.missing_rates(pol).coalesce(1), os.path.join(out, "missing_rates"))
    tables.sink_parquet(profile.role_stats(pol).coalesce(1), os.path.join(out, "role_stats"))
    path = tables.sink_parquet(split.sample_rows(pol, n, seed, key=None), os.path.join(out, "sample"))
    return spark.read.parquet(path)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric raw policy column."""
    return profile.describe_table(raw_policies(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes, mean and exact percentiles of population density."""
    return profile.numeric_profile(raw_policies(spark, data_dir), "Density")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population density profile with sketch-based percentiles."""
    return profile.approx_numeric_profile(raw_policies(spark, data_dir), "Density")


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and the five most frequent regions."""
    return profile.categorical_profile(raw_policies(spark, data_dir), "Region")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of driver age, share of policy lines per bin."""
    return profile.histogram(raw_policies(spark, data_dir), "DrivAge", 20)


def weighted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of driver age, share of exposure per bin."""
    return profile.weighted_histogram(raw_policies(spark, data_dir), "DrivAge", "Exposure", 20)


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy lines and exposure per region."""
    return profile.category_exposure(raw_policies(spark, data_dir), "Region", "Exposure").select(
        F.col("Region").alias("region"), "n", "exposure_sum"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the nine modelling features of the capped portfolio."""
    return profile.feature_summary(capped(spark, data_dir), prepare.NUMERIC_FEATURES, prepare.CATEGORICAL_FEATURES)


def target_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted claim indicator per region."""
    return profile.target_by_level(capped(spark, data_dir), "region", claim_indicator("claim_count"), "exposure")


def target_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted claim indicator per driver-age quintile bin."""
    return profile.target_by_bin(capped(spark, data_dir), "driver_age", claim_indicator("claim_count"), "exposure", 5)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of bonus-malus with the claim indicator."""
    return profile.target_correlation(capped(spark, data_dir), "bonus_malus", claim_indicator("claim_count"), "has_claim")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the capped portfolio's numeric columns."""
    return profile.correlation_matrix(capped(spark, data_dir))


def severity_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean paid claim amount per level or bin of every rating factor."""
    return factors.severity_by_level(capped(spark, data_dir), prepare.CATEGORICAL_FEATURES, prepare.NUMERIC_FEATURES)


def risk_by_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure-weighted claim indicator per level or quintile bin of every rating factor."""
    target = claim_indicator("claim_count")
    return factors.risk_by_variable(capped(spark, data_dir), target, prepare.CATEGORICAL_FEATURES, prepare.NUMERIC_FEATURES)


# -------------------------------------------------------------------- edits


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retype driver age to float and vehicle power to category."""
    pol = raw_policies(spark, data_dir)
    return edit.cast_column(edit.cast_column(pol, "DrivAge", "float"), "VehPower", "category")


def add_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the column `adjustment` typed from the text '-3'."""
    return edit.add_constant(raw_policies(spark, data_dir), "adjustment", "-3")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and encodings of the capped portfolio with target claim_count,
    exposure `exposure` and key policy_id."""
    return edit.select_features(capped(spark, data_dir), "claim_count", "exposure", None, "policy_id")


def current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies after the change feed (lazy plan)."""
    pol = prepare.distinct_policies(raw_policies(spark, data_dir))
    return edit.apply_changes(pol, tables.policy_changes(spark, data_dir), "IDpol")


def apply_policy_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the policy file and write the current policy
    table (overwrite, so a rerun gives the same table); return it read back."""
    out = out_dir or tables.work_dir(spark, "current_policies", data_dir)
    path = tables.sink_parquet(current_policies(spark, data_dir), out)
    return spark.read.parquet(path)
