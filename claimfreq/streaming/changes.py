"""The policy change feed applied as a stream to the current policy table.

The state store keeps, per policy, the winning change so far: the one with the
greatest (changed_at, change_id). A change arriving after a newer one of the
same policy therefore cannot override it, and a change delivered twice carries
the same values, so it cannot move the winner either. Each micro-batch upserts
the winners of the policies it touched into an upsert log (deletes included,
as tombstones). The current table is the starting policy table without any
changed policy, plus every changed policy whose winner is not a delete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.operators import prepare
from claimfreq.sources import tables
from claimfreq.streaming.upsert_log import read_latest, run_to_end, stream_source

VALUE_COLUMNS = [f.name for f in tables.POLICY_SCHEMA.fields if f.name != "IDpol"]
WINNER_COLUMNS = ["changed_at", "change_id", "op"] + VALUE_COLUMNS


def winner_updates(feed: DataFrame) -> DataFrame:
    """Per policy the winning change so far, with its ordering fields."""
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    image = F.struct(*[F.col(c) for c in WINNER_COLUMNS])
    return feed.groupBy("IDpol").agg(F.max_by(image, order).alias("_w")).select("IDpol", "_w.*")


def current_table(spark: SparkSession, start: DataFrame, out_dir: str) -> DataFrame:
    """Starting table merged with the winners recorded so far."""
    winners = read_latest(spark, os.path.join(out_dir, "winners_log"), "IDpol", WINNER_COLUMNS)
    if winners is None:
        return start
    untouched = start.join(winners.select("IDpol"), "IDpol", "left_anti")
    upserts = winners.filter(F.col("op") != "delete").select("IDpol", *VALUE_COLUMNS)
    return untouched.unionByName(upserts)


def run_policy_changes(
    spark: SparkSession,
    policies_path: str,
    feed_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every change available now; progress is checkpointed under
    `out_dir`, so a restart neither loses nor repeats a change."""
    source = stream_source(spark, feed_path, tables.CHANGE_SCHEMA, max_files_per_trigger)
    run_to_end(winner_updates(source), os.path.join(out_dir, "winners_log"), os.path.join(out_dir, "checkpoint"))
    start = prepare.distinct_policies(tables.read_table(spark, policies_path, tables.POLICY_SCHEMA))
    return current_table(spark, start, out_dir)


def stream_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current policy table after streaming the whole change feed of `data_dir`."""
    feed = tables.table_path(data_dir, "policy_changes")
    out = tables.work_dir(spark, "policy_changes", data_dir)
    return run_policy_changes(spark, tables.table_path(data_dir, "policies"), feed, out)

