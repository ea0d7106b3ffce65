"""The change log in version ranges, and snapshots compared by range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimforge.plans.source_changes import changed_columns, differing_ranges
from dimforge.sources.change_log import SCHEMA, ChangeLogStore

FIRST = 284_000  # number of the range that starts here
START = dt.datetime.fromtimestamp(FIRST * 6000, dt.timezone.utc)


def changes(spark, versions):
    return spark.createDataFrame([dict(version=v, commit_time=START + dt.timedelta(minutes=v), source_table="Product",
                                       operation="U", product_id=v % 7) for v in versions], SCHEMA)


def test_trimming_drops_whole_ranges_and_loads_open_few(spark, tmp_path):
    log = ChangeLogStore(spark, str(tmp_path / "log"), seconds=6000)
    assert log.since().isEmpty() and log.trimmed_through() is None and log.trim(START) == 0
    log.append(changes(spark, range(100, 1000)))
    log.append(changes(spark, [*range(1000, 1050), 150, 150]))  # late copies
    assert log.since().count() == 952
    late = log.since(980)
    assert sorted(r.version for r in late.collect()) == list(range(981, 1050)) and len(late.inputFiles()) <= 4
    paths = {r.number: r.path for r in log.ranges()}
    assert log.trim(START + dt.timedelta(minutes=430)) == 1
    assert log.trimmed_through() == 429
    assert sorted(r.version for r in log.since().collect()) == list(range(430, 1050))
    after = {r.number: r.path for r in log.ranges() if r.path}
    assert sorted(after) == list(range(FIRST + 4, FIRST + 11)) and [n for n, p in after.items() if paths[n] != p] == [FIRST + 4]
    assert log.trim(START + dt.timedelta(minutes=430)) == 0 and log.trimmed_through() == 429
    assert log.trim(START + dt.timedelta(days=9)) == 0 and log.trimmed_through() == 1049 and log.since().isEmpty()


def test_one_changed_row_leads_to_one_range(spark):
    before = spark.range(20000).selectExpr("id AS k", "CAST(NULL AS string) AS a", "CAST(id AS string) AS b", "id % 3 AS c")
    swapped = F.col("k") == 7000  # the value moves to the column beside it, which was NULL
    after = before.select("k", F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("a"),
                          F.when(~swapped, F.col("b")).alias("b"), "c")
    assert [r.range for r in differing_ranges(before, after, "k", ["a", "b", "c"], 1000).collect()] == [7]
    assert [tuple(r) for r in changed_columns(before, after, "k").collect()] == [(7000, "U", ["a", "b"])]
    edges = before.where("k NOT IN (0, 1999)").unionByName(spark.sql("SELECT -5L AS k, 'x' AS a, 'y' AS b, 1L AS c"))
    found = changed_columns(before, edges, "k", width=1000).collect()
    assert sorted(map(tuple, found)) == [(-5, "I", None), (0, "D", None), (1999, "D", None)]
    assert changed_columns(before, before, "k").isEmpty()
