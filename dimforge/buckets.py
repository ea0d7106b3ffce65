"""Keyed tables stored in hash buckets: a new version rewrites only the buckets it changes.

A version is a folder whose ``version`` table holds one row: the folder of each
bucket's rows, wherever an earlier version wrote them, the columns and a few
numbers to carry on. It is written last, so a version is there whole or not at
all, and readers of an earlier version keep the files they opened.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import folder_names

BUCKETS = 64
VERSION = "buckets int, columns string, keys array<string>, parts map<int,string>, numbers map<string,bigint>"


@dataclass(frozen=True)
class BucketedTable:
    """One version of a bucketed table; ``parts`` has the folder of each bucket that holds rows."""

    spark: SparkSession
    buckets: int
    columns: T.StructType
    keys: tuple[str, ...]
    parts: dict[int, str]
    numbers: dict[str, int | None]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedTable:
        row = spark.read.schema(VERSION).parquet(f"{path}/version").first()
        return cls(spark, row.buckets, T.StructType.fromJson(json.loads(row["columns"])), tuple(row["keys"]), row.parts, row.numbers)

    def bucket(self, *columns: str) -> Column:
        """The bucket of a row whose key lies in ``columns``, by default those of the table."""
        return bucket_of(columns or self.keys, self.buckets)

    def touched(self, rows: DataFrame, *columns: str) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most as many numbers as there are buckets."""
        return [r[0] for r in rows.select(self.bucket(*columns)).distinct().collect()]

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets; no file of another bucket is listed or opened."""
        parts = self.parts if buckets is None else set(buckets) & self.parts.keys()
        if not parts:
            return self.spark.createDataFrame([], self.columns)
        return self.spark.read.schema(self.columns).parquet(*(self.parts[b] for b in sorted(parts)))

    def save(self, path: str) -> BucketedTable:
        """Make this the version at ``path``; its rows stay where they are."""
        row = (self.buckets, self.columns.json(), list(self.keys), self.parts, self.numbers)
        self.spark.createDataFrame([row], VERSION).coalesce(1).write.mode("overwrite").parquet(f"{path}/version")
        return self


def bucket_of(columns: Iterable[str], buckets: int) -> Column:
    return F.pmod(F.hash(*columns), F.lit(buckets))


def write_buckets(rows: DataFrame, path: str, keys: Iterable[str], before: BucketedTable | None = None,
                  touched: Iterable[int] = (), buckets: int = BUCKETS, numbers: dict[str, Column] | None = None) -> BucketedTable:
    """Store ``rows`` as a new version at ``path``.

    With ``before``, the rows replace the ``touched`` buckets and all others stay
    where they are. ``numbers`` are highest values in the rows, found while they are
    written; a higher one of the version before stays.
    """
    keys, count = tuple(keys), before.buckets if before else buckets
    numbers, seen = numbers or {}, Observation()
    folder = f"{path}/rows-{uuid.uuid4().hex[:12]}"
    # Large buckets are dealt over several tasks, small ones share a task.
    dealt = rows.withColumn("_bucket", bucket_of(keys, count)).hint("rebalance", "_bucket").sortWithinPartitions("_bucket", *keys)
    dealt.observe(seen, F.count("*").alias("_rows"), *(c.alias(n) for n, c in numbers.items())).write.partitionBy("_bucket").parquet(folder)
    written = {int(n.split("=")[1]): f"{folder}/{n}" for n in folder_names(rows.sparkSession, folder) if n.startswith("_bucket=")}
    parts = {b: p for b, p in (before.parts if before else {}).items() if b not in set(touched)} | written
    known = dict(before.numbers) if before else {}
    known |= {n: max(v, known.get(n) or v) for n, v in seen.get.items() if v is not None and n != "_rows"}
    return BucketedTable(rows.sparkSession, count, rows.schema, keys, parts, known).save(path)
