"""Intermediate tables and files of one run in the cluster's shared folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from dimforge.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of its own below the shared folder; only what a run wrote there is ever removed.

    Saved tables cut the lineage: a lost executor costs a re-read of stored
    files instead of a replay of all earlier steps. The shuffle files of a step go
    as soon as its table is stored; else they lie on the executors' disks until
    the driver happens to collect garbage.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = new_run_dir(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        with _setting(self.spark, SHUFFLE_CLEANUP, "true"):
            df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved._scratch_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` returned and that no later step reads."""
        jvm = self.spark._jvm
        for t in tables:
            path = jvm.org.apache.hadoop.fs.Path(t._scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI (local, HDFS, S3, ...) and the path inside it."""
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str | int):
    """Hold a setting of the session at a value."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def rows_per_batch(spark: SparkSession, rows: int):
    """Hand packed rows to Python a few at a time."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)
