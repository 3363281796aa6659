"""Output jobs: result tables as CSV reports, the scored book partitioned by
split, and the training portfolio read from the prepared tables.

Each function takes a SparkSession and the folder holding the `<name>.parquet`
tables and returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimfreq.operators import evaluate as ev
from claimfreq.plans import portfolio
from claimfreq.plans.evaluation import test_rows
from claimfreq.sources import tables

COMPARISON_SCHEMA = T.StructType(
    [T.StructField("metric", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in ev.MODELS]
)


def report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model comparison, gains table and decile calibration of the
    test split as CSV files with a header; return the comparison read back."""
    out = out_dir or tables.work_dir(spark, "report_csv", data_dir)
    test = test_rows(spark, data_dir)
    tables.sink_csv(ev.compare_models(test).coalesce(1), os.path.join(out, "compare_models"))
    tables.sink_csv(ev.gains_table(test).coalesce(1), os.path.join(out, "gains_table"))
    tables.sink_csv(ev.decile_calibration(test).coalesce(1), os.path.join(out, "decile_calibration"))
    return tables.scan_csv(spark, os.path.join(out, "compare_models"), COMPARISON_SCHEMA)


def scored_book_by_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored book partitioned by split, so evaluation of one split
    reads only its files; return the table read back."""
    out = out_dir or tables.work_dir(spark, "scored_book", data_dir)
    book = tables.predictions(spark, data_dir)
    tables.sink_parquet(book, out, partition_by=["split"])
    back = spark.read.parquet(out)
    return back.select(*book.columns)


def training_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The portfolio models are trained on: the prepared capped table, or the
    uncapped one when no capped table was written, rows with exposure > 0."""
    out = out_dir or tables.work_dir(spark, "portfolio", data_dir)
    portfolio.prepare_portfolio(spark, data_dir, out)
    df = tables.scan_parquet(spark, os.path.join(out, "capped"), fallback=os.path.join(out, "uncapped"))
    return df.filter(F.col("exposure") > 0)
