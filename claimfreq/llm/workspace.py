"""Intermediate tables of one job run, kept in the session's shared folder.

A table written here survives the loss of any executor and cuts the lineage of
what reads it. Every run has a folder of its own, so runs never meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimfreq.sources.tables import checkpoint_dir


class Workspace:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._saved: list[tuple[DataFrame, str]] = []

    def path(self) -> str:
        """A new path inside this run's folder."""
        return f"{self.root}/{uuid.uuid4().hex[:12]}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return the written table."""
        path = self.path()
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace saved and nothing reads any more."""
        jvm = self.spark._jvm
        for df, path in [x for x in self._saved if any(x[0] is t for t in tables)]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
            self._saved = [x for x in self._saved if x[1] != path]
