"""Mending a warehouse and reading the finished fact; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from dimforge.plans import changesets as cs
from dimforge.plans import jobs, marts, recovery
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.tables import SourceTables

NOW = dt.datetime(2025, 1, 2, 12, 0)


def test_fact_rows_take_new_keys_or_leave_with_their_order(spark):
    facts = spark.createDataFrame([(1, 10, 5, 7, "a"), (2, 10, 5, 8, "b"), (3, 11, 5, 7, "c"), (4, 12, 6, 7, "d"),
                                   (5, 12, 6, 8, "e")],
                                  "sales_order_detail_id long, sales_order_id long, customer_sk long, product_sk long, note string")
    keys = spark.createDataFrame([(1, 10, 5, 9), (2, 10, 5, 8), (3, 11, 5, 7), (4, 12, 6, 7), (5, 12, 6, None)],
                                 "sales_order_detail_id long, sales_order_id long, customer_sk long, product_sk long")
    found = recovery.key_corrections(facts, keys)
    assert sorted(map(tuple, found.collect())) == [
        (1, 10, "rekeyed", 5, 5, 7, 9), (4, 12, "withdrawn", 6, 6, 7, 7), (5, 12, "withdrawn", 6, 6, 8, None)]
    right = recovery.corrected_facts(facts, found)
    assert sorted(map(tuple, right.collect())) == [(1, 10, 5, 9, "a"), (2, 10, 5, 8, "b"), (3, 11, 5, 7, "c")]
    assert recovery.key_corrections(right, keys).isEmpty()


def test_snapshot_differences_treat_null_as_a_value(spark):
    schema = "id long, name string, size string"
    old = spark.createDataFrame([(1, "a", None), (2, "b", "M"), (3, "c", None), (4, "d", "S")], schema)
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, "c", "L"), (5, "e", None), (None, "f", None)], schema)
    got = recovery.snapshot_differences(old, new, "id", ["id", "name", "size"]).select("ct_key", "ct_operation", "changed_columns")
    assert sorted(map(tuple, got.collect())) == [
        (2, "U", ["name", "size"]), (3, "U", ["size"]), (4, "D", None), (5, "I", None)]


def test_wide_snapshots_are_compared_with_changed_columns_last(spark):
    rows = spark.range(3).selectExpr("id", *[f"id + {i} AS c{i:02d}" for i in range(16)])
    found = recovery.snapshot_differences(rows, rows.where("id > 0").withColumn("c07", F.lit(1)), "id", rows.columns)
    assert found.columns[-1] == "changed_columns"  # before the values, it takes gigabytes to plan
    assert sorted((r.ct_key, r.ct_operation, r.changed_columns) for r in found.collect()) == [
        (0, "D", None), (1, "U", ["c07"]), (2, "U", ["c07"])]


def test_resync_loads_the_differences_once(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-wh-"))
    first = jobs.dimension_initial_load(wh, src, cs.PRODUCT, now=NOW).output
    gone, renamed = sorted(r[0] for r in first.select("product_id").collect())[:2]
    later = src.with_tables(product_catalog=src.product_catalog.where(f"product_id <> {gone}").selectExpr(
        *[f"if(product_id = {renamed}, 'New name', name) AS name" if c == "name" else c for c in src.product_catalog.columns]))
    result = recovery.dimension_resync(wh, later, cs.PRODUCT, now=NOW)
    found = result.extras["differences"].select("ct_key", "ct_operation", "changed_columns").collect()
    assert sorted(map(tuple, found)) == [(gone, "D", None), (renamed, "U", ["name"])]
    open_names = {r.product_id: r.name for r in result.output.where("row_current_flag").collect()}
    assert gone not in open_names and open_names[renamed] == "New name"
    assert result.output.count() == first.count() + 1
    assert recovery.dimension_resync(wh, later, cs.PRODUCT, now=NOW).extras["differences"].isEmpty()


def test_wide_sales_table_keeps_every_line_once(spark):
    facts = spark.sql("""SELECT id AS sales_order_detail_id, 1L AS sales_order_id, TIMESTAMP_NTZ '2024-01-01' AS order_date,
        TIMESTAMP_NTZ '2024-01-02' AS ship_date, true AS online_order_flag, 1L AS customer_sk, 4L AS customer_id, id AS product_sk,
        9L AS product_id, 3S AS order_qty, 5.0000BD AS unit_price, 0.0000BD AS unit_price_discount,
        CAST(15 AS DECIMAL(38,6)) AS line_total, 1.0000BD AS allocated_tax_amt, 0.5000BD AS allocated_freight,
        CAST(16.5 AS DECIMAL(38,6)) AS line_total_due FROM range(1, 3)""")
    customers = spark.sql("SELECT 1L AS surrogate_key, 'Shop' AS company_name, NULL AS sales_person, 'Rome' AS main_office_city, "
                          "'Lazio' AS main_office_state_province, 'Italy' AS main_office_country_region")
    products = spark.sql("SELECT id AS surrogate_key, 'Cup' AS name, NULL AS color, CAST(id * 4 AS DECIMAL(19,4)) AS standard_cost, "
                         "9.0000BD AS list_price, 'm' AS product_model, 's' AS product_subcategory, 'c' AS product_category FROM range(1, 9)")
    got = marts.sales_mart(facts, customers, products).orderBy("sales_order_detail_id").collect()
    assert [(r.sales_order_detail_id, r.company_name, r.product_name, float(r.line_margin)) for r in got] == [
        (1, "Shop", "Cup", 3.0), (2, "Shop", "Cup", -9.0)]


def test_quiet_months_are_added_after_sorting(spark, capsys):
    active = spark.sql("SELECT 1L AS customer_id, DATE '2024-01-01' AS month, 2L AS order_count, 5BD AS due "
                       "UNION ALL SELECT 1L, DATE '2024-04-01', 1L, 3BD UNION ALL SELECT 2L, DATE '2024-05-01', 1L, 1BD")
    rows = marts.with_quiet_months(active, dt.date(2024, 5, 1))
    assert [(r.customer_id, r.month.month, r.order_count, int(r.line_total_due), int(r.total_to_date), r.months_since_order)
            for r in rows.orderBy("customer_id", "month").collect()] == [
        (1, 1, 2, 5, 5, 0), (1, 2, 0, 0, 5, 1), (1, 3, 0, 0, 5, 2), (1, 4, 1, 3, 8, 0), (1, 5, 0, 0, 8, 1), (2, 5, 1, 1, 1, 0)]
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Window") < plan.index("Sort")  # what runs last is printed first
