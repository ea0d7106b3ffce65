"""Stored histories: few buckets are rewritten, dimensions are read without aggregation, lookups read few files."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.buckets import BucketedTable, write_buckets
from dimforge.functions.text import loose_equals
from dimforge.operators.bitmaps import id_bitmaps, merge_bitmaps, where_in
from dimforge.plans import changesets as cs
from dimforge.plans import history_store, jobs
from dimforge.plans.dimensions import DIM_PRODUCT, dim_product
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.sources.tables import SourceTables

NOW = dt.datetime(2025, 1, 2, 12)


def commit(spark, src, version: int, changes: list[tuple[str, int]], **tables) -> SourceTables:
    """The source after one more commit that changes some products."""
    at = dt.datetime(2025, 1, 1, 12) + dt.timedelta(hours=version - (cs.current_version(src.change_log) or 0))
    rows = spark.createDataFrame(
        [dict(version=version, commit_time=at, source_table="Product", operation=o, product_id=p) for o, p in changes],
        SOURCE_SCHEMAS["change_log"])
    return src.with_tables(change_log=src.change_log.unionByName(rows), **tables)


def sorted_rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """A warehouse after a first load and three more, with a deleted, a renamed and a returning product."""
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-store-"))
    jobs.dimension_initial_load(wh, src, cs.PRODUCT, now=NOW)
    top, catalog = cs.current_version(src.change_log), src.product_catalog
    ids = sorted(r[0] for r in history_store.history_table(wh, cs.PRODUCT).select("product_id").collect())
    parts = [history_store.open_part(wh, cs.PRODUCT).parts]
    renamed = catalog.withColumn("name", F.when(F.col("product_id") == ids[1], "New name").otherwise(F.col("name")))
    steps = [([("D", ids[0]), ("U", ids[1])], renamed.where(F.col("product_id") != ids[0])),
             ([("I", ids[0]), ("U", ids[2])], renamed), ([("U", ids[1])], renamed)]
    for i, (changes, table) in enumerate(steps, 1):
        src = commit(spark, src, top + i, changes, product_catalog=table)
        jobs.dimension_incremental_load(wh, src, cs.PRODUCT, now=NOW)
        parts.append(history_store.open_part(wh, cs.PRODUCT).parts)
    return wh, ids, parts


def test_a_load_rewrites_only_the_buckets_of_changed_entities(loaded):
    wh, ids, parts = loaded
    for before, after, changed in zip(parts, parts[1:], (2, 2, 1)):
        assert 1 <= len(set(after.items()) - set(before.items())) <= changed
    history = history_store.history_table(wh, cs.PRODUCT)
    assert history.count() == len(ids) + 4 and history.select("surrogate_key").distinct().count() == len(ids) + 4
    assert history.where("row_current_flag").count() == len(ids)
    # Keys go on from the highest one given out, not from the highest in the buckets read.
    assert history.agg(F.max("surrogate_key")).first()[0] == len(ids) + 4


def test_stored_dimension_equals_the_computed_one_without_aggregation(loaded):
    wh, _, _ = loaded
    stored = history_store.stored_dimension(wh, cs.PRODUCT, DIM_PRODUCT)
    assert sorted_rows(stored) == sorted_rows(dim_product(history_store.history_table(wh, cs.PRODUCT)))
    assert "Aggregate" not in stored._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_finds_all_versions_by_id_or_last_name_and_reads_few_files(loaded):
    wh, ids, _ = loaded
    whole = history_store.stored_dimension(wh, cs.PRODUCT, DIM_PRODUCT)
    model = whole.where(f"product_id = {ids[5]}").first()["product_model"]
    by_id = history_store.dimension_lookup(wh, cs.PRODUCT, DIM_PRODUCT, [ids[0], ids[1], -1])
    assert sorted_rows(by_id) == sorted_rows(whole.where(F.col("product_id").isin(ids[0], ids[1])))
    assert len(by_id.inputFiles()) < len(whole.inputFiles()) / 2
    named = history_store.dimension_lookup(wh, cs.PRODUCT, DIM_PRODUCT, [ids[0]], loose_equals(F.col("last.product_model"), model + " "))
    assert sorted_rows(named) == sorted_rows(whole.where((F.col("product_id") == ids[0]) | (F.col("product_model") == model)))
    assert history_store.dimension_lookup(wh, cs.PRODUCT, DIM_PRODUCT, [-1]).isEmpty()


@pytest.mark.parametrize("order", [("I", "D"), ("D", "I")])
def test_an_entity_that_comes_and_goes_leaves_no_open_row(spark, sf0001, order):
    """The source no longer holds it when its insert is loaded, and its delete comes in another load, before or after."""
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-gone-"))
    first = jobs.dimension_initial_load(wh, src, cs.PRODUCT, now=NOW).output.count()
    top = cs.current_version(src.change_log)
    for i, operation in enumerate(order, 1):
        src = commit(spark, src, top + i, [(operation, 987654)])
        jobs.dimension_incremental_load(wh, src, cs.PRODUCT, now=NOW)
    history = history_store.history_table(wh, cs.PRODUCT)
    assert history.count() == first and history.where("product_id IS NULL").isEmpty()


def test_buckets_keep_untouched_parts_and_highest_numbers(spark, tmp_path):
    a = write_buckets(spark.range(500).selectExpr("id AS k", "id AS v"), f"{tmp_path}/a", ["k"], numbers={"top": F.max("v")})
    touched = a.touched(spark.createDataFrame([(3,), (3,), (None,)], "k bigint"))
    b = write_buckets(a.rows(touched).where("k <> 3"), f"{tmp_path}/b", ["k"], a, touched, numbers={"top": F.max("v")})
    again = BucketedTable.open(spark, f"{tmp_path}/b")
    assert again.parts == b.parts and again.numbers == {"top": 499}
    assert sorted(r.k for r in again.rows().collect()) == [i for i in range(500) if i != 3]
    assert a.rows().count() == 500  # readers of the earlier version are not disturbed
    empty = write_buckets(spark.createDataFrame([], "k bigint"), f"{tmp_path}/c", ["k"], numbers={"top": F.max("k")})
    assert empty.rows().isEmpty() and not empty.numbers


def test_bitmaps_know_every_id(spark):
    ids = [-40000, -5, 0, 1, 7, 8, 32768, 32769, 65536, 10**12, None, 7]
    table = spark.createDataFrame([(i,) for i in ids], "id bigint")
    merged = merge_bitmaps(id_bitmaps(table.where("id < 8"), "id").unionByName(id_bitmaps(table.where("id >= 7"), "id")))
    asked = spark.range(-40001, 70000).union(table.where("id > 70000 OR id IS NULL"))
    assert sorted(r.id for r in where_in(asked, "id", merged).collect()) == sorted({i for i in ids if i is not None})


def test_loaded_orders_are_known_without_reading_the_fact(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-orders-"))
    facts = spark.createDataFrame([(i, i // 2) for i in range(200, 240)], "sales_order_detail_id bigint, sales_order_id bigint")
    orders = [r[0] for r in src.order_header.select("sales_order_id").orderBy("sales_order_id").limit(20).collect()]
    facts = facts.join(spark.createDataFrame(list(enumerate(orders, 100)), "sales_order_id bigint, o bigint"), "sales_order_id")
    out = jobs.write_fact(wh, facts.select("sales_order_detail_id", F.col("o").alias("sales_order_id")), "run_id=r")
    wh.log_run("sales_orders_sync", "r", None, NOW, out)
    known = jobs.loaded_order_ids(wh, src)
    assert sorted(r[0] for r in known.collect()) == orders
    assert not any("/fact/" in f for f in known.inputFiles())


def test_merged_fact_runs_keep_rows_orders_and_readers(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-merge-"))
    orders = [r[0] for r in src.order_header.select("sales_order_id").orderBy("sales_order_id").limit(6).collect()]
    rows = "sales_order_detail_id bigint, sales_order_id bigint, order_date timestamp_ntz, line_total_due decimal(38,6)"

    def load(name: str, ids: list[int]) -> None:
        facts = spark.createDataFrame([(10 * i, i, dt.datetime(2024, i % 3 + 1, 5), Decimal(1)) for i in ids], rows)
        wh.log_run("sales_orders_sync", name, None, NOW, jobs.write_fact(wh, facts, f"run_id={name}"))

    for i, order in enumerate(orders[:5]):
        load(f"r{i}", [order])
    before, position = jobs.fact_table(wh), wh.last_run("sales_orders_sync")
    want = sorted_rows(before)
    merge = jobs.merge_fact_runs(wh, now=NOW)
    months = {r.order_month: (r.merged_runs, r.fact_rows) for r in jobs.merged_months(wh, merge).collect()}
    assert sum(n for n, _ in months.values()) == sum(n for _, n in months.values()) == 5
    assert sorted_rows(jobs.fact_table(wh)) == want == sorted_rows(before)  # the old folders are still there
    assert len(jobs.fact_folders(wh)) == 1 and wh.last_run("sales_orders_sync") == position
    assert jobs.merge_fact_runs(wh, now=NOW).skipped
    load("r5", orders[5:])
    assert sorted(r[0] for r in jobs.loaded_order_ids(wh, src).collect()) == orders
    jobs.merge_fact_runs(wh, now=NOW)
    assert len(jobs.fact_folders(wh)) == 1 and jobs.fact_table(wh).count() == 6
