"""Per-policy claim totals kept up to date from the claim ledger read as a stream.

The streaming aggregation keeps, per policy, the sum of amounts, the number of
lines and the latest booking time in the state store; nothing is dropped for
lateness (late bookings are ordinary ledger lines), so no watermark is set and
the state holds one row per policy. Each micro-batch upserts the totals of the
policies it touched (see `claimfreq.streaming.upsert_log`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.functions.columns import nan_to_null
from claimfreq.sources import tables
from claimfreq.streaming.upsert_log import read_latest, run_to_end, stream_source

TOTAL_COLUMNS = ["claim_amount", "n_lines", "last_booked_at"]


def claim_total_updates(ledger: DataFrame) -> DataFrame:
    """Running totals per policy of a (streaming or static) ledger."""
    return ledger.groupBy("IDpol").agg(
        F.coalesce(F.sum(nan_to_null("ClaimAmount")), F.lit(0.0)).alias("claim_amount"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("booked_at").alias("last_booked_at"),
    )


def run_claim_totals(spark: SparkSession, ledger_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all ledger lines available now into the totals table under
    `out_dir` and return the current totals. Restartable: progress is kept in
    `out_dir/checkpoint`."""
    source = stream_source(spark, ledger_path, tables.CLAIM_SCHEMA, max_files_per_trigger)
    sink = os.path.join(out_dir, "totals_log")
    run_to_end(claim_total_updates(source), sink, os.path.join(out_dir, "checkpoint"))
    return current_totals(spark, out_dir)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, os.path.join(out_dir, "totals_log"), "IDpol", TOTAL_COLUMNS)
    if latest is None:
        return spark.createDataFrame([], "IDpol bigint, claim_amount double, n_lines bigint, last_booked_at timestamp")
    return latest.select("IDpol", "claim_amount", F.col("n_lines").cast("long"), "last_booked_at")


def stream_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim totals per policy after streaming the whole ledger of `data_dir`."""
    ledger = tables.table_path(data_dir, "claims")
    return run_claim_totals(spark, ledger, tables.work_dir(spark, "claim_totals", data_dir))
