"""Fixed schemas and readers for the portfolio tables, plus file sinks.

Raw inputs are read with an explicit schema (no inference), so a renamed or
retyped column fails at the scan instead of deep inside a model fit, and the
Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLICY_VALUE_FIELDS = [
    T.StructField("ClaimNb", T.LongType()),
    T.StructField("Exposure", T.DoubleType()),
    T.StructField("Area", T.StringType()),
    T.StructField("VehPower", T.LongType()),
    T.StructField("VehAge", T.LongType()),
    T.StructField("DrivAge", T.LongType()),
    T.StructField("BonusMalus", T.LongType()),
    T.StructField("VehBrand", T.StringType()),
    T.StructField("VehGas", T.StringType()),
    T.StructField("Density", T.LongType()),
    T.StructField("Region", T.StringType()),
]

POLICY_SCHEMA = T.StructType([T.StructField("IDpol", T.LongType())] + POLICY_VALUE_FIELDS)

CLAIM_SCHEMA = T.StructType(
    [
        T.StructField("IDpol", T.LongType()),
        T.StructField("ClaimAmount", T.DoubleType()),
        T.StructField("claim_ref", T.StringType()),
        T.StructField("booked_at", T.TimestampType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("exposure", T.DoubleType()),
        T.StructField("claim_count", T.DoubleType()),
        T.StructField("yhat_poisson", T.DoubleType()),
        T.StructField("yhat_negbin", T.DoubleType()),
        T.StructField("yhat_gbm", T.DoubleType()),
        T.StructField("split", T.StringType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("IDpol", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + POLICY_VALUE_FIELDS
)

SCHEMAS = {
    "policies": POLICY_SCHEMA,
    "claims": CLAIM_SCHEMA,
    "predictions": PREDICTION_SCHEMA,
    "policy_changes": CHANGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of `<name>.parquet` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan with a fixed schema; a missing input fails with a clear message."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table not found: {path}") from exc
        raise


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known portfolio tables from `data_dir` with its schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS.get(name))


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "policies")


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "claims")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored book. Read without forcing a schema so that the column check of
    `select_split` can name what is missing."""
    return read_table(spark, table_path(data_dir, "predictions"))


def policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "policy_changes")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_value: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """Comma-separated file with a header. With a schema nothing is inferred;
    without one the types are inferred from the data. An empty field is
    missing, `NaN` is a floating-point NaN, surrounding spaces are kept.
    `multi_line` allows quoted values with line breaks (files are then read
    whole, not split)."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
    )
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str, fallback: str | None = None) -> DataFrame:
    """Parquet scan of `path`, or of `fallback` when `path` does not exist."""
    try:
        return read_table(spark, path)
    except FileNotFoundError:
        if fallback is None:
            raise
        return read_table(spark, fallback)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite `path` with `df`. Rerunning after a failure rewrites the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def sink_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Overwrite `path` with `df` as comma-separated text with a header. Missing
    values are empty fields, empty strings are quoted, spaces are kept."""
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def table_version(spark: SparkSession, data_dir: str, names: list[str]) -> int:
    """A number that changes when a file of these tables is added, removed or
    rewritten. Only the files' names, sizes and times are read."""
    paths = [table_path(data_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()[0]


_LOCAL_DIRS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (`spark.checkpoint.dir`).

    On a cluster it must be set to shared storage that every executor reaches.
    Only a local-mode session without the setting gets a fresh folder of its
    own, registered as the checkpoint folder of its SparkContext.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    if id(sc) in _LOCAL_DIRS:
        return _LOCAL_DIRS[id(sc)]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder for job outputs")
    import tempfile

    base = tempfile.mkdtemp(prefix="claimfreq-")
    sc.setCheckpointDir(os.path.join(base, "rdd"))
    _LOCAL_DIRS[id(sc)] = base
    return base


def work_dir(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """A folder for tables a job writes, under the session's checkpoint folder;
    with `data_dir`, one folder per input folder, so jobs over different inputs
    never overwrite each other's tables."""
    if data_dir is not None:
        import hashlib

        name = f"{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return os.path.join(checkpoint_dir(spark), "claimfreq", name)
