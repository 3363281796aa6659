"""Readers and writers: fixed-schema Parquet and CSV scans, sinks, model tables."""

from claimfreq.sources.tables import (
    CHANGE_SCHEMA,
    CLAIM_SCHEMA,
    POLICY_SCHEMA,
    PREDICTION_SCHEMA,
    claims,
    policies,
    policy_changes,
    predictions,
    read_table,
    scan_csv,
    scan_parquet,
    sink_csv,
    sink_parquet,
    table_path,
    work_dir,
)

__all__ = [
    "CHANGE_SCHEMA",
    "CLAIM_SCHEMA",
    "POLICY_SCHEMA",
    "PREDICTION_SCHEMA",
    "claims",
    "policies",
    "policy_changes",
    "predictions",
    "read_table",
    "scan_csv",
    "scan_parquet",
    "sink_csv",
    "sink_parquet",
    "table_path",
    "work_dir",
]
