"""Written source changes: corrected tables, onboarding, a category split, a trimmed change log, broken keys."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.operators import scd
from dimforge.plans import changesets as cs
from dimforge.plans import facts, jobs, reports, source_ops
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.landing import conform
from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.sources.tables import SourceTables

NOON = dt.datetime(2024, 7, 1, 16)  # UTC; 12:00 in New York


def _frame(spark, table, *rows):
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("query, table", [
    (facts.order_subtotal_repair_query, "order_header.parquet"),
    (facts.cancel_order_lines_query, "order_line.parquet"),
    (source_ops.prune_idle_customers_query, "shop_customer.parquet"),
    (source_ops.new_order_extract_query, "landing/order_lines"),
])
def test_corrections_and_extracts_are_written(spark, sf0001, query, table):
    files = query(spark, sf0001).inputFiles()
    assert files and all(table in f and sf0001 not in f for f in files)


def test_a_trimmed_log_refuses_jobs_that_missed_changes(spark, sf0001):
    src = SourceTables(spark, sf0001)
    trimmed = reports.trim_change_log(src, tempfile.mkdtemp(prefix="dimforge-log-") + "/log")
    assert 0 < trimmed.change_log.count() < src.change_log.count()
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-wh-"), src.sync_log)
    jobs.bootstrap_from_log(wh, src, cs.PRODUCT)
    with pytest.raises(jobs.LoadRefused):
        jobs.dimension_incremental_load(wh, trimmed, cs.PRODUCT)


def test_onboarding_gives_children_their_new_parents(spark):
    # Customers and addresses are made up for the test; the password fields are placeholders.
    feed = spark.createDataFrame(
        [(7, False, "Ida", "Moss", "x", "y"), (5, False, "Raj", "Birch", "x", "y")],
        "external_ref long, name_style boolean, first_name string, last_name string, password_hash string, password_salt string")
    for missing in ("title", "middle_name", "suffix", "company_name", "sales_person", "email_address", "phone"):
        feed = feed.withColumn(missing, F.lit(None).cast("string"))
    addresses = spark.createDataFrame(
        [(1, 7, "Main Office", "1 Quay"), (2, 5, "Main Office", "2 Quay"), (3, 99, "Billing", "3 Quay")],
        "address_ref long, external_ref long, address_type string, address_line1 string")
    for column in ("address_line2", "city", "state_province", "country_region", "postal_code"):
        addresses = addresses.withColumn(column, F.lit("-"))
    customers, rows, links, log = source_ops.onboard_customers(
        feed, addresses, _frame(spark, "shop_customer", dict(customer_id=40)),
        _frame(spark, "postal_address", dict(address_id=90)), _frame(spark, "change_log", dict(version=3)), NOON)
    assert {(r.customer_id, r.first_name) for r in customers.collect()} == {(41, "Raj"), (42, "Ida")}
    assert {(r.customer_id, r.address_id) for r in links.collect()} == {(42, 91), (41, 92)}
    assert {r.modified_date for r in rows.collect()} == {dt.datetime(2024, 7, 1, 12)}
    assert log.count() == 6 and {r.version for r in log.collect()} == {4}


def test_onboarding_the_feed_table_adds_every_customer_once(spark, sf0001):
    src = SourceTables(spark, sf0001)
    got = source_ops.onboard_customers_query(spark, sf0001)
    feed = src.table("customer_feed").select("feed_customer_id").distinct()
    addresses = src.table("customer_feed_address").join(feed, "feed_customer_id", "left_semi")
    assert got.count() == addresses.select("feed_address_id").distinct().count() > 0
    assert got.join(src.shop_customer, "customer_id", "left_semi").isEmpty()


def test_a_split_category_is_deleted_and_logged(spark):
    categories = _frame(spark, "product_category", dict(product_category_id=1, name="Gear"),
                        dict(product_category_id=2, parent_product_category_id=1, name="Bags"))
    products = _frame(spark, "product_catalog", dict(product_id=10, product_category_id=2, color="Red"),
                      dict(product_id=11, product_category_id=2), dict(product_id=12, product_category_id=1))
    table, updated, log = source_ops.split_category(categories, products, _frame(spark, "change_log", dict(version=7)),
                                                    commit_time=NOON)
    assert {(r.product_category_id, r.parent_product_category_id, r.name) for r in table.collect()} == {
        (1, None, "Gear"), (3, 1, "Bags Other"), (4, 1, "Bags Red")}
    assert {(r.product_id, r.product_category_id) for r in updated.collect()} == {(10, 4), (11, 3), (12, 1)}
    assert sorted((r.source_table, r.operation, r.product_category_id or r.product_id) for r in log.collect()) == [
        ("Product", "U", 10), ("Product", "U", 11), ("ProductCategory", "D", 2), ("ProductCategory", "I", 3),
        ("ProductCategory", "I", 4)]


def test_fact_rows_with_broken_keys_are_named(spark):
    rows = spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, 1, None)],
                                 "sales_order_detail_id long, customer_sk long, product_sk long")
    history = spark.createDataFrame([(1,)], "surrogate_key long")
    assert sorted(map(tuple, facts.foreign_key_violations(rows, history, history).collect())) == [
        (2, "customer_sk"), (3, "product_sk")]


def test_surrogate_keys_stay_in_order_with_a_far_off_id(spark):
    ids = [*range(1, 41), 10**15]
    rows = spark.createDataFrame([(i,) for i in reversed(ids)], "id long")
    got = scd.assign_surrogate_keys(rows, "id", 5, rows_per_bucket=10).orderBy("id").collect()
    assert [(r.id, r.surrogate_key) for r in got] == [(i, n) for n, i in enumerate(ids, 6)]


def test_landed_doubles_become_exact_decimals(spark):
    lines = _frame(spark, "order_line", dict(sales_order_detail_id=1, unit_price=Decimal("19.99"), order_qty=2))
    landed = lines.withColumn("unit_price", F.col("unit_price").cast("double"))
    assert conform(landed, SOURCE_SCHEMAS["order_line"]).first().unit_price == Decimal("19.9900")


def test_main_offices_move_in_one_commit(spark, sf0001):
    from dimforge.plans.source_changes import move_main_offices

    at = dt.datetime(2024, 1, 1)
    links = [(1, 10, "Main Office"), (1, 11, "main office "), (1, 12, "Shipping"), (2, 10, "Main Office"), (3, 13, "Billing")]
    addresses = [(i, "Old street", None, "Town", "State", "Land", None, at) for i in (10, 11, 12, 13)]
    src = SourceTables(spark, sf0001).with_tables(
        customer_address_link=spark.createDataFrame([(*r, at) for r in links], SOURCE_SCHEMAS["customer_address_link"]),
        postal_address=spark.createDataFrame(addresses, SOURCE_SCHEMAS["postal_address"]),
        order_header=SourceTables(spark, sf0001).order_header.limit(0),
        change_log=spark.createDataFrame([dict(version=7, commit_time=at, source_table="Address", operation="D", address_id=90)],
                                         SOURCE_SCHEMAS["change_log"]))
    # Made-up moves: customer 3 has no main office and stays; customer 2 shares its old office and stays too.
    moves = spark.createDataFrame([(1, 5, "New street", None, "Town", "State", "Land", "1"), (3, 4, "No street", None, "T", "S", "L", None)],
                                  "customer_id bigint, move_id bigint, address_line1 string, address_line2 string, city string, "
                                  "state_province string, country_region string, postal_code string")
    moved = move_main_offices(src, moves, dt.datetime(2025, 1, 1, 17))
    assert sorted((r.customer_id, r.old_address_id, r.new_address_id, r.version) for r in moved.replaced.collect()) == [
        (1, 10, 91, 8), (1, 11, 91, 8)]
    assert sorted((r.customer_id, r.address_id, r.address_type) for r in moved.links.collect()) == [
        (1, 12, "Shipping"), (1, 91, "Main Office"), (2, 10, "Main Office"), (3, 13, "Billing")]
    assert sorted(r.address_id for r in moved.addresses.collect()) == [10, 11, 12, 13, 91]
    assert sorted((r.source_table, r.operation, r.address_id, r.version) for r in moved.log_rows.collect()) == [
        ("Address", "I", 91, 8), ("CustomerAddress", "D", 10, 8), ("CustomerAddress", "D", 11, 8), ("CustomerAddress", "I", 91, 8)]


def test_a_category_without_its_parents_row_has_no_names(spark, sf0001):
    from dimforge.plans.entities import product_entity

    src = SourceTables(spark, sf0001)
    product = src.product_catalog.where("product_category_id IS NOT NULL").join(
        src.product_category.where("parent_product_category_id IS NOT NULL"), "product_category_id").first()
    orphaned = src.with_tables(product_category=src.product_category.where(
        f"product_category_id <> {product.parent_product_category_id}"))
    row = product_entity(orphaned).where(f"product_id = {product.product_id}").first()
    assert (row.product_subcategory, row.product_category) == (None, None)
