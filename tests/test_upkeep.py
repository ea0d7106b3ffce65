"""Upkeep jobs and deltas for other teams; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from dimforge.operators.asof import point_in_time_key
from dimforge.plans import changesets as cs
from dimforge.plans import history_store, jobs, marts, upkeep
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import build_facts, foreign_key_violations
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.tables import SourceTables

NOW = dt.datetime(2025, 1, 2, 12)
END = "9999-12-31"
VERSIONS = ("surrogate_key long, id long, name string, size string, row_effective_date string, row_expiration_date string, "
            "row_current_flag boolean")


def versions(spark, rows):
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("row_effective_date", "row_expiration_date")}
    return spark.createDataFrame(rows, VERSIONS).withColumns(times)


def values_on_days(history) -> list[tuple]:
    """Which name and size each entity shows on each day of January 2024."""
    days = history.select("id").distinct().crossJoin(history.sparkSession.range(1, 32).select(
        F.make_date(F.lit(2024), F.lit(1), F.col("id").cast("int")).cast("timestamp_ntz").alias("at")))
    found = point_in_time_key(days, history, "id", "at", "surrogate_key").join(history.select("surrogate_key", "name", "size"), "surrogate_key", "left")
    return sorted(((r.id, str(r.at), r.name, r["size"]) for r in found.collect()), key=str)


def test_only_versions_that_change_nothing_are_merged(spark):
    history = versions(spark, [
        (1, 1, "a", None, "2024-01-01", "2024-01-05", False), (4, 1, "a", None, "2024-01-05", "2024-01-09", False),
        (6, 1, "a", None, "2024-01-09", END, True),
        (2, 2, "b", "M", "2024-01-01", "2024-01-05", False), (5, 2, "B", "M", "2024-01-05", "2024-01-09", False),
        (7, 2, "b", "M", "2024-01-09", "2024-01-12", False),
        (8, 2, "b", "M", "2024-01-14", END, True),  # a gap: deleted for two days
        (3, 3, "c", None, "2024-01-01", END, True)])
    removed = upkeep.unchanged_versions(history, "id", ["id", "name", "size"])
    assert sorted((r.business_id, r.removed_key, r.kept_key, str(r.row_expiration_date)[:10], r.row_current_flag) for r in removed.collect()) == [
        (1, 4, 1, END, True), (1, 6, 1, END, True)]
    merged = upkeep.merged_history(history, removed)
    assert merged.count() == 6 and values_on_days(merged) == values_on_days(history)
    assert upkeep.unchanged_versions(merged, "id", ["id", "name", "size"]).isEmpty()
    assert upkeep.unchanged_versions(history.limit(0), "id", ["id", "name", "size"]).isEmpty()


def test_erasure_keeps_other_columns_and_customers(spark):
    rows = spark.createDataFrame([(1, "Ms.", "Ada", "B", "Cox", "Jr.", "a@b.invalid", "1", "Shop"), (2, None, "Bo", None, "Day", None, None, None, "Den"),
                                  (None, None, "Cy", None, "Eve", None, None, None, None)],
                                 "customer_id long, title string, first_name string, middle_name string, last_name string, suffix string, "
                                 "email_address string, phone string, company_name string")
    gone = spark.createDataFrame([(1,), (1,), (9,), (None,)], "customer_id long")
    once = upkeep.without_personal_data(rows, gone)
    assert once.schema == rows.schema
    assert {tuple(r) for r in once.collect()} == {
        (1, None, "Not Available", None, "Not Available", None, None, None, "Shop"), *map(tuple, rows.where("customer_id = 2 OR customer_id IS NULL").collect())}
    assert sorted(map(str, upkeep.without_personal_data(once, gone).collect())) == sorted(map(str, once.collect()))


def test_dimension_delta_brings_an_earlier_export_up_to_date(spark):
    schema = "surrogate_key long, id long, name string, size string"
    before = spark.createDataFrame([(1, 1, "a", None), (2, 2, "b", "M"), (3, 3, "c", None)], schema)
    after = spark.createDataFrame([(1, 1, "a", None), (2, 2, "B", None), (3, 3, "c", "L"), (4, 4, None, None)], schema)
    delta = marts.dimension_delta(before, after)
    assert sorted((r.surrogate_key, r.action, r.changed_columns) for r in delta.collect()) == [
        (2, "U", ["name", "size"]), (3, "U", ["size"]), (4, "I", None)]
    updated = before.join(delta, "surrogate_key", "left_anti").unionByName(delta.select(before.columns))
    assert sorted(map(str, updated.collect())) == sorted(map(str, after.collect()))


def test_loaded_warehouse_is_mended_without_losing_rows(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-wh-"))
    first = {spec.name: jobs.dimension_initial_load(wh, src, spec, now=NOW).output for spec in upkeep.SPECS.values()}
    loaded = jobs.fact_incremental_load(wh, src, *first.values(), now=NOW)

    rescued = upkeep.rescue_rejected_orders(wh, src, loaded.extras["rejected"], now=NOW)
    customers, products = (history_store.history_table(wh, spec) for spec in upkeep.SPECS.values())
    again = build_facts(order_header_entity(src), src.order_line, customers, products)
    hopeless = {"no_lines", "zero_sub_total"}
    assert all(hopeless & set(r.reasons) for r in again.rejected.collect())
    facts = jobs.fact_table(wh)
    assert sorted(map(str, facts.select("sales_order_detail_id", "customer_sk", "product_sk").collect())) == sorted(
        map(str, again.facts.select("sales_order_detail_id", "customer_sk", "product_sk").collect()))
    flagged = rescued.output.where("customer_inferred OR product_inferred")
    assert not flagged.isEmpty() and foreign_key_violations(facts, customers, products).isEmpty()

    unshipped = facts.agg(F.min("sales_order_id")).first()[0]
    status = F.when(F.col("sales_order_id") == unshipped, 6).otherwise(F.col("status")).cast("tinyint")
    later = src.with_tables(order_header=src.order_header.withColumn("status", status))
    reversal = upkeep.reverse_unshipped_sales(wh, later, now=NOW)
    total = facts.where(F.col("sales_order_id") == unshipped).unionByName(reversal, allowMissingColumns=True).agg(
        *[F.sum(c) for c in upkeep.NEGATED]).first()
    assert not reversal.isEmpty() and not any(total)
    assert upkeep.reverse_unshipped_sales(wh, later, now=NOW).isEmpty()

    last_key = history_store.open_part(wh, cs.CUSTOMER).numbers[history_store.LAST_KEY]
    erased = upkeep.erase_customers(wh, customers.select("customer_id")).output
    assert erased.count() == customers.count() and erased.where("email_address IS NOT NULL OR last_name <> 'Not Available'").isEmpty()
    assert history_store.open_part(wh, cs.CUSTOMER).numbers[history_store.LAST_KEY] == last_key
