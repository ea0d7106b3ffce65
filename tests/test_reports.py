"""Dimension types, sales roll-ups and counts on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimforge.plans import reports
from dimforge.plans.dimensions import (
    DIM_PRODUCT_DOCUMENTED,
    dim_customer,
    dim_product,
    dimension_as_of,
    pinned_prices,
)
from dimforge.sources.schemas import CUSTOMER_ENTITY_COLUMNS, PRODUCT_ENTITY_COLUMNS

DAY = [dt.datetime(2024, m, 1) for m in range(1, 13)]
END = dt.datetime(9999, 12, 31)
PRICES = ("standard_cost", "list_price")
DATES = ("sell_start_date", "sell_end_date", "discontinued_date")


def history(spark, columns, rows):
    """Versions (key, from, to, values); text columns without a value hold their own name and the version."""
    kind = lambda c: "decimal(19,4)" if c in PRICES else "timestamp_ntz" if c in DATES else "bigint" if c == columns[0] else "string"
    data = [(i, *(key if c == columns[0] else values.get(c, None if kind(c) != "string" else f"{c} {i}") for c in columns),
             start, end, end == END) for i, (key, start, end, values) in enumerate(rows, 1)]
    types = ", ".join(f"{c} {kind(c)}" for c in columns)
    return spark.createDataFrame(data, f"surrogate_key bigint, {types}, row_effective_date timestamp_ntz, "
                                       "row_expiration_date timestamp_ntz, row_current_flag boolean")


@pytest.fixture(scope="module")
def products(spark):
    values = lambda price, **more: {"list_price": Decimal(price), "sell_start_date": DAY[int(price) % 12], **more}
    return history(spark, PRODUCT_ENTITY_COLUMNS, [
        (1, DAY[0], DAY[3], values(1, product_category="Old")), (1, DAY[3], END, values(2, product_category="New")),
        (2, DAY[1], DAY[2], values(3, product_category="Gone"))])


@pytest.fixture(scope="module")
def customers(spark):
    return history(spark, CUSTOMER_ENTITY_COLUMNS, [
        (7, DAY[0], DAY[5], {"main_office_country_region": "Peru"}), (7, DAY[5], END, {"main_office_country_region": "Chile"})])


def test_column_types_of_the_dimensions(products, customers):
    rows = {r.surrogate_key: r for r in dim_product(products).collect()}
    assert [rows[i].product_category for i in (1, 2, 3)] == ["New", "New", "Gone"]
    assert [rows[i].sell_start_date for i in (1, 2)] == [DAY[1]] * 2  # the first version's value
    assert [rows[i].list_price for i in (1, 2)] == [1, 2] and rows[1].name == "name 1"
    assert [rows[i].row_deleted_flag for i in (1, 2, 3)] == [False, False, True]
    assert {r.surrogate_key: r.name for r in dim_product(products, DIM_PRODUCT_DOCUMENTED).collect()} == {
        1: "name 2", 2: "name 2", 3: "name 3"}
    shown = {r.surrogate_key: r for r in dim_customer(customers).collect()}
    assert shown[1].first_name == "first_name 2" and shown[1].main_office_country_region == "Peru"
    assert shown[1].sales_person == "sales_person 1"


def test_versions_and_prices_at_one_time(products):
    assert [r.surrogate_key for r in dimension_as_of(dim_product(products), "product_id", DAY[8]).collect()] == [2]
    at = dimension_as_of(dim_product(products), "product_id", dt.datetime(2024, 2, 15)).collect()
    assert sorted(r.surrogate_key for r in at) == [1, 3]
    assert {r.surrogate_key: r.list_price_at_t for r in pinned_prices(products, DAY[8]).collect()} == {1: 2, 2: 2, 3: None}


def test_sales_roll_up_under_current_names_and_old_countries(spark, products, customers):
    facts = spark.createDataFrame(
        [(1, 10, 7, 1, 1, DAY[1]), (2, 10, 7, 1, 2, DAY[1]), (3, 11, 7, 2, 3, DAY[6])],
        "sales_order_detail_id bigint, sales_order_id bigint, customer_id bigint, customer_sk bigint, product_sk bigint, order_date timestamp_ntz"
    ).withColumns({c: F.lit(Decimal(2)) for c in ("line_total", "line_total_due", "allocated_tax_amt")})
    by_category = reports.sales_by_current_category(facts, dim_product(products)).collect()
    assert {r.product_category: (r.order_count, r.line_count, r.line_total_due) for r in by_category} == {"New": (1, 2, 4), "Gone": (1, 1, 2)}
    by_country = reports.sales_by_country_as_of(facts, customers).collect()
    assert {r.main_office_country_region: (r.order_year, r.customer_count, r.order_count, r.line_total) for r in by_country} == {
        "Peru": (2024, 1, 1, 4), "Chile": (2024, 1, 1, 2)}
    assert list(reports.warehouse_row_counts(customers, products, facts).first()) == [2, 3, 3]
