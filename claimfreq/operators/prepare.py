"""From raw policy file and claim ledger to the canonical modelling portfolio.

Plan shape: the ledger is aggregated per policy *before* the join (partial
aggregation on the map side, so a fleet policy holding a tenth of all ledger
lines still contributes one row per map task), the policy file is deduplicated
on its key, and both sides meet in one equi-join on the policy number that
reuses the hash partitioning of the two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfreq.functions.columns import nan_to_null

# Raw column name -> canonical name of the portfolio.
CANONICAL_NAMES = {
    "IDpol": "policy_id",
    "ClaimNb": "claim_count",
    "Exposure": "exposure",
    "DrivAge": "driver_age",
    "VehAge": "vehicle_age",
    "VehPower": "vehicle_power",
    "Region": "region",
    "Area": "area",
    "Density": "density",
    "VehBrand": "vehicle_brand",
    "VehGas": "fuel",
    "BonusMalus": "bonus_malus",
}

# Column order of the canonical portfolio.
PORTFOLIO_COLUMNS = [
    "policy_id",
    "claim_count",
    "exposure",
    "claim_amount",
    "driver_age",
    "vehicle_age",
    "vehicle_power",
    "region",
    "area",
    "density",
    "vehicle_brand",
    "fuel",
    "bonus_malus",
]

NUMERIC_FEATURES = ["driver_age", "vehicle_age", "vehicle_power", "bonus_malus", "density"]
CATEGORICAL_FEATURES = ["vehicle_brand", "fuel", "area", "region"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Capping defaults of the modelling portfolio.
MAX_CLAIMS = 4
MAX_EXPOSURE = 1.0
MIN_EXPOSURE_CLIP = 1e-6
MIN_EXPOSURE_KEEP = 0.02


def claims_per_policy(claims: DataFrame, key: str = "IDpol", amount: str = "ClaimAmount") -> DataFrame:
    """Total claim amount per policy: the sum of non-null amounts, 0.0 if none.

    Every ledger line counts (repeats included), recoveries reduce the total,
    and orphan policies are kept.
    """
    return claims.groupBy(key).agg(
        F.coalesce(F.sum(nan_to_null(amount)), F.lit(0.0)).alias("claim_amount")
    )


def distinct_policies(policies: DataFrame, key: str = "IDpol") -> DataFrame:
    """One line per policy number. Lines sharing a key are exact copies, so any
    of them represents the policy."""
    return policies.dropDuplicates([key])


def attach_claims(policies: DataFrame, totals: DataFrame, key: str = "IDpol") -> DataFrame:
    """Left join of policies to their claim totals; no claims gives 0.0.

    Claim totals of policies absent from the policy file drop out here.
    """
    return policies.join(totals, key, "left").withColumn(
        "claim_amount", F.coalesce(F.col("claim_amount"), F.lit(0.0))
    )


def canonical_columns(df: DataFrame, mapping: dict[str, str] = CANONICAL_NAMES) -> DataFrame:
    """Rename raw columns and select the portfolio's columns in canonical order."""
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    return renamed.select(*[c for c in PORTFOLIO_COLUMNS if c in renamed.columns])


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Count, exposure and amount default to 0 when missing (NaN included); the
    count is a whole number; the five numeric features become doubles and stay
    NULL when missing. Text columns are kept exactly as given."""
    out = df.withColumns(
        {
            # double -> bigint truncates toward zero, as the count rule asks
            "claim_count": F.coalesce(nan_to_null(F.col("claim_count").cast("double")), F.lit(0.0)).cast("long"),
            "exposure": F.coalesce(nan_to_null(F.col("exposure").cast("double")), F.lit(0.0)),
            "claim_amount": F.coalesce(nan_to_null(F.col("claim_amount").cast("double")), F.lit(0.0)),
        }
    )
    return out.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in NUMERIC_FEATURES if c in df.columns})


def cap_portfolio(
    df: DataFrame,
    max_claims: int = MAX_CLAIMS,
    max_exposure: float = MAX_EXPOSURE,
    min_exposure: float = MIN_EXPOSURE_KEEP,
) -> DataFrame:
    """Clip counts to [0, max_claims] and exposure to [1e-6, max_exposure], then
    keep exposure >= min_exposure. Claim amounts are not capped."""
    clipped = df.withColumns(
        {
            "claim_count": F.least(F.greatest(F.col("claim_count"), F.lit(0)), F.lit(max_claims)).cast("long"),
            "exposure": F.least(F.greatest(F.col("exposure"), F.lit(MIN_EXPOSURE_CLIP)), F.lit(float(max_exposure))),
        }
    )
    return clipped.filter(F.col("exposure") >= F.lit(min_exposure))


def uncapped_portfolio(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Canonical portfolio: one row per distinct policy, claim totals attached,
    columns renamed and coerced, nothing capped."""
    totals = claims_per_policy(claims)
    joined = attach_claims(distinct_policies(policies), totals)
    return coerce_numeric(canonical_columns(joined))


def capped_portfolio(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """The modelling portfolio: `uncapped_portfolio` with counts and exposure capped."""
    return cap_portfolio(uncapped_portfolio(policies, claims))


def modelling_rows(df: DataFrame) -> DataFrame:
    """Rows with positive exposure, plus `has_claim` (0/1)."""
    return df.filter(F.col("exposure") > 0).withColumn(
        "has_claim", (F.col("claim_count") > 0).cast("int")
    )


def portfolio_totals(uncapped: DataFrame, capped: DataFrame) -> DataFrame:
    """Control totals per stage: policies, exposure, claims and the mean amount
    over policies with a positive claim amount (0.0 if there is none)."""

    def totals(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("policies"),
            F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("exposure_sum"),
            F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("claims_total"),
            F.coalesce(
                F.avg(F.when(F.col("claim_amount") > 0, F.col("claim_amount"))), F.lit(0.0)
            ).alias("mean_paid_amount"),
        )

    return totals(uncapped, "uncapped").unionByName(totals(capped, "capped"))


def outlier_rows(portfolio: DataFrame, min_exposure: float = MIN_EXPOSURE_KEEP, max_claims: int = MAX_CLAIMS) -> DataFrame:
    """Rows with too little exposure or too many claims, columns unchanged."""
    return portfolio.filter((F.col("exposure") < F.lit(min_exposure)) | (F.col("claim_count") > F.lit(max_claims)))
