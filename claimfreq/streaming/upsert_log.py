"""An upsert log written by a streaming query, read back as a keyed table.

A stateful streaming aggregation emits, per micro-batch, the current value of
every key the batch touched (update output mode). `foreachBatch` writes those
rows to `<sink>/batch_id=<n>` with overwrite, so a batch that is replayed after
a restart rewrites the same folder: no change is lost or applied twice. The
current table is the newest row per key across batches (merge on read), so a
read scans the whole log.

This keeps each micro-batch's write proportional to the keys it touched, not
to the table, which is what makes per-batch upserts affordable at scale
without a transactional table format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimfreq.sources.tables import read_table


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming Parquet reader for a folder of files, or for one local file
    (matched by name inside its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def batch_writer(sink: str):
    """foreachBatch function writing one batch's rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={int(batch_id)}"))

    return write


def run_to_end(updates: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now and stop (restartable from `checkpoint`)."""
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(sink)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_latest(spark: SparkSession, sink: str, key: str, columns: list[str]) -> DataFrame:
    """Newest row per key across all batch folders (the log's current state),
    or None when no batch has been written yet."""
    try:
        log = read_table(spark, sink)
    except FileNotFoundError:
        return None  # no batch written yet
    newest = log.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_v"))
    return newest.select(key, "_v.*")
