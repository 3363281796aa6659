"""Jobs that watch the data around the models: validation of the raw policy file
before modelling, and drift of changed and new policies since.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfreq.operators import drift, prepare, validate
from claimfreq.operators.validate import Rule
from claimfreq.plans.features import changed_policies
from claimfreq.plans.portfolio import capped
from claimfreq.sources import tables

POLICY_RULES = [
    Rule("ClaimNb", 0, 4),
    Rule("Exposure", 0.02, 1),
    Rule("VehPower", 4, 15),
    Rule("VehAge", 0),
    Rule("DrivAge", 18, 99),
    Rule("BonusMalus", 50),
    Rule("Density", 0),
    Rule("Area", allowed=tuple("ABCDEF")),
    Rule("VehGas", allowed=("Diesel", "Regular")),
    Rule("VehBrand", allowed=tuple(f"BR{i:02d}" for i in range(1, 13))),
    Rule("Region", allowed=tuple(f"RG{i:02d}" for i in range(1, 27))),
]


def validate_policies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every problem of every policy: IDpol, column and problem.

    Writes `policies`, with the status 'clean' or 'quarantined' as its partitions, so
    each set can be read alone and no policy can be in both or neither, and `report`,
    the number of policies per column and problem. Quarantined policies keep all their
    columns as they came, and say what is wrong with them. Copies of a line count once.
    A file whose columns or types differ fails at once, naming them."""
    out = out_dir or tables.work_dir(spark, "validation", data_dir)
    raw = validate.require_schema(tables.read_table(spark, tables.table_path(data_dir, "policies")), tables.POLICY_SCHEMA, "policies")
    checked = validate.with_problems(prepare.distinct_policies(raw), POLICY_RULES)
    status = F.when(F.size("problems") == 0, "clean").otherwise("quarantined")
    path = tables.sink_parquet(checked.withColumn("status", status), os.path.join(out, "policies"), partition_by=["status"])
    problems = (
        spark.read.schema(checked.withColumn("status", status).schema).parquet(path)
        .where("status = 'quarantined'").select("IDpol", F.inline("problems"))
    )
    report = problems.groupBy("column", "problem").agg(F.count("*").alias("policies"))
    tables.sink_parquet(report.coalesce(1), os.path.join(out, "report"))
    return problems


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the nine rating factors of changed and new policies have moved from the
    portfolio that the models were trained on."""
    return drift.feature_drift(
        capped(spark, data_dir), changed_policies(spark, data_dir), prepare.NUMERIC_FEATURES, prepare.CATEGORICAL_FEATURES
    )
