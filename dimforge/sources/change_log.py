"""The change log stored in ranges of versions, each holding the commits of one week.

A load opens only the ranges above its sync position, and retention drops whole
ranges: only the one that the cutoff runs through is rewritten. Every change of
the store writes a new list of ranges last, so readers see it whole or not at all.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import folder_names, path_exists
from dimforge.sources.schemas import SOURCE_SCHEMAS

SCHEMA = SOURCE_SCHEMAS["change_log"]
RANGES = "number bigint, path string, first_time timestamp, last_time timestamp, last_version bigint"


class ChangeLogStore:
    """A change log below ``root``, in ranges that hold the commits of ``seconds`` each.

    ``ranges`` lists those that hold rows, one row each; a range with a path of
    NULL was trimmed and tells the highest version it held.
    """

    def __init__(self, spark: SparkSession, root: str, seconds: int = 7 * 86400):
        self.spark, self.root, self.seconds = spark, root.rstrip("/"), seconds

    def _number(self) -> Column:
        """The range of a change; whole seconds since 1970, so no session's time zone matters."""
        return F.floor(F.unix_seconds("commit_time") / self.seconds)

    def ranges(self) -> list:
        lists = [n for n in (folder_names(self.spark, self.root) if path_exists(self.spark, self.root) else [])
                 if n.startswith("ranges-") and path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]
        return self.spark.read.schema(RANGES).parquet(f"{self.root}/{max(lists)}").collect() if lists else []

    def _commit(self, ranges: list) -> None:
        done = [int(n.split("-")[1]) for n in (folder_names(self.spark, self.root) if path_exists(self.spark, self.root) else [])
                if n.startswith("ranges-")]
        rows = self.spark.createDataFrame([tuple(r) for r in ranges], RANGES)
        rows.coalesce(1).write.parquet(f"{self.root}/ranges-{max(done, default=0) + 1:08d}")

    def _read(self, ranges: list) -> DataFrame:
        paths = [r.path for r in ranges if r.path]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def _write(self, rows: DataFrame) -> list:
        """Store rows in folders of their ranges and describe these."""
        folder = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        rows.withColumn("number", self._number()).hint("rebalance", "number").write.partitionBy("number").parquet(folder)
        if not any(n.startswith("number=") for n in folder_names(self.spark, folder)):
            return []
        held = self.spark.read.schema(SCHEMA).parquet(folder).groupBy(self._number().alias("number")).agg(
            F.min("commit_time").alias("first_time"), F.max("commit_time").alias("last_time"), F.max("version").alias("last_version"))
        path = F.concat(F.lit(f"{folder}/number="), F.col("number").cast("string"))
        return held.select("number", path.alias("path"), "first_time", "last_time", "last_version").collect()

    def append(self, rows: DataFrame) -> None:
        """Add changes; late ones rewrite the ranges that they belong to."""
        known = {r.number: r for r in self.ranges()}
        touched = [r[0] for r in rows.select(self._number()).distinct().collect()]
        new = self._write(self._read([known[n] for n in touched if n in known]).unionByName(rows))
        self._commit([*(r for n, r in known.items() if n not in touched or not r.path), *new])

    def since(self, version: int | None = None) -> DataFrame:
        """Changes above ``version``; ranges that lie below it are not opened."""
        ranges = [r for r in self.ranges() if version is None or r.last_version > version]
        rows = self._read(ranges)
        return rows if version is None else rows.where(F.col("version") > version)

    def trim(self, before: dt.datetime) -> int:
        """Remove changes committed before an instant; returns how many ranges had to be rewritten."""
        if before.tzinfo:  # collected times are local ones without a zone
            before = before.astimezone().replace(tzinfo=None)
        ranges = self.ranges()
        cut = [r for r in ranges if r.path and r.first_time < before]
        crossed = [r for r in cut if r.last_time >= before]
        if not cut:
            return 0
        early = F.col("commit_time") < F.lit(before).cast("timestamp")
        removed = [r.last_version for r in cut if r not in crossed] + [r.last_version for r in ranges if not r.path]
        if crossed:
            removed.append(self._read(crossed).where(early).agg(F.max("version")).first()[0])
        kept = self._write(self._read(crossed).where(~early)) if crossed else []
        mark = (-1, None, None, None, max(removed))
        self._commit([mark, *(r for r in ranges if r.path and r not in cut), *kept])
        return len(crossed)

    def trimmed_through(self) -> int | None:
        """The highest version removed; None while the log is whole."""
        return max((r.last_version for r in self.ranges() if not r.path), default=None)
