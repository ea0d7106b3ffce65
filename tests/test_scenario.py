"""A two-step scenario on a handful of rows built here: a model reprice, then a
category rename, each loaded by its own incremental run, then shipped orders
dated before, between and after them."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dimforge.plans import changesets as cs
from dimforge.plans import jobs
from dimforge.plans.dimensions import dim_product
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import build_facts
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.sources.tables import SourceTables

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1)


def _frame(spark, table, rows):
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _sources(spark, list_price: str, subcategory_name: str) -> SourceTables:
    d = Decimal
    # All rows are made up for the test; the password fields are placeholders, not credentials.
    tables = {
        "shop_customer": [dict(customer_id=71, name_style=False, first_name="Ann", last_name="Lee",
                               password_hash="x", password_salt="y", modified_date=T0)],
        "postal_address": [dict(address_id=61, address_line1="1 Road", city="Town", state_province="State",
                                country_region="Land", postal_code="12345", modified_date=T0)],
        "customer_address_link": [dict(customer_id=71, address_id=61, address_type="main office ",
                                       modified_date=T0)],
        "product_category": [
            dict(product_category_id=3, name="Outdoor gear", modified_date=T0),
            dict(product_category_id=12, parent_product_category_id=3, name=subcategory_name, modified_date=T0),
        ],
        "product_model": [dict(product_model_id=1, name="Trail Lamp", modified_date=T0)],
        "product_description": [dict(product_description_id=10, description="A lamp for night walks", modified_date=T0)],
        "model_description_link": [dict(product_model_id=1, product_description_id=10, culture="en    ",
                                        modified_date=T0)],
        "product_catalog": [
            dict(product_id=501, name="Head lamp", product_number="HL-7", standard_cost=d("1.0000"),
                 list_price=d(list_price), product_category_id=12, product_model_id=1,
                 sell_start_date=dt.datetime(2020, 1, 1), modified_date=T0),
            dict(product_id=502, name="Lamp mount", product_number="LM-7", standard_cost=d("2.0000"),
                 list_price=d("6.2500"), product_category_id=12, product_model_id=1,
                 sell_start_date=dt.datetime(2020, 1, 1), modified_date=T0),
        ],
        "order_header": [
            dict(sales_order_id=o, revision_number=1, order_date=od, due_date=od + dt.timedelta(days=7),
                 ship_date=od + dt.timedelta(days=2), status=5, online_order_flag=False,
                 sales_order_number=f"SO{o}", customer_id=71, ship_to_address_id=61,
                 ship_method="Ground", sub_total=d("10.0000"), tax_amt=d("0.8000"), freight=d("0.2500"),
                 modified_date=od)
            for o, od in ((1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 3, 15)), (3, dt.datetime(2024, 4, 15)))
        ],
        "order_line": [
            dict(sales_order_detail_id=100 + o, sales_order_id=o, order_qty=2, product_id=501,
                 unit_price=d("5.0000"), unit_price_discount=d("0.0000"), modified_date=T0)
            for o in (1, 2, 3)
        ],
        "sync_log": [
            dict(pipeline_name="customer_sync", pipeline_run_id="c0", sync_ct_version=100, sync_timestamp=T0),
            dict(pipeline_name="product_sync", pipeline_run_id="p0", sync_ct_version=100, sync_timestamp=T0),
        ],
        "change_log": [
            dict(version=100, commit_time=dt.datetime(2023, 12, 31, tzinfo=UTC), source_table="Customer",
                 operation="U", changed_columns=["phone"], customer_id=71),
            dict(version=101, commit_time=dt.datetime(2024, 3, 1, 12, tzinfo=UTC), source_table="Product",
                 operation="U", changed_columns=["list_price", "modified_date"], product_id=501),
            dict(version=102, commit_time=dt.datetime(2024, 4, 1, 12, tzinfo=UTC), source_table="ProductCategory",
                 operation="U", changed_columns=["name"], product_category_id=12),
        ],
    }
    frames = {name: _frame(spark, name, rows) for name, rows in tables.items()}
    return SourceTables(spark, "/nonexistent", frames)


def test_reprice_then_rename_resolve_orders_to_the_versions_of_their_dates(spark):
    before = _sources(spark, "18.5000", "Lamps and Mounts")
    repriced = _sources(spark, "19.9000", "Lamps and Mounts")
    renamed = _sources(spark, "19.9000", "Lamps")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-scenario-"), before.sync_log)
    for spec in (cs.CUSTOMER, cs.PRODUCT):
        jobs.bootstrap_from_log(wh, before, spec, run_id=f"boot-{spec.name}")
    jobs.dimension_incremental_load(wh, repriced, cs.PRODUCT, run_id="day1", upto=101)
    jobs.dimension_incremental_load(wh, renamed, cs.PRODUCT, run_id="day2", upto=102)
    prod = jobs.history_table(wh, cs.PRODUCT)
    cust = jobs.history_table(wh, cs.CUSTOMER)

    versions = {r["surrogate_key"]: r for r in prod.collect()}
    # Bootstrap keys 1 (501) and 2 (502); the reprice adds 3; the rename reaches both products: 4 and 5.
    assert sorted(versions) == [1, 2, 3, 4, 5]
    assert versions[1]["list_price"] == Decimal("18.5000")
    # 12:00 UTC is 07:00 in New York in March (EST) and 08:00 in April (EDT).
    assert versions[1]["row_expiration_date"] == dt.datetime(2024, 3, 1, 7)
    assert versions[3]["list_price"] == Decimal("19.9000") and versions[3]["product_subcategory"] == "Lamps and Mounts"
    assert versions[3]["row_expiration_date"] == dt.datetime(2024, 4, 1, 8)
    assert {versions[4]["product_id"], versions[5]["product_id"]} == {501, 502}
    assert all(versions[k]["product_subcategory"] == "Lamps" for k in (4, 5))

    build = build_facts(order_header_entity(renamed), renamed.order_line, cust, prod)
    got = {r["sales_order_id"]: r["product_sk"] for r in build.facts.collect()}
    new_501 = 4 if versions[4]["product_id"] == 501 else 5
    assert got == {1: 1, 2: 3, 3: new_501}
    assert build.rejected.isEmpty()

    # Type 1 names show today's category on every version; type 2 prices stay per version.
    dim = {r["surrogate_key"]: r for r in dim_product(prod).collect()}
    assert dim[1]["product_subcategory"] == "Lamps" and dim[1]["list_price"] == Decimal("18.5000")
    assert not any(r["row_deleted_flag"] for r in dim.values())
    open_rows = prod.where(F.col("row_current_flag")).groupBy("product_id").count().collect()
    assert all(r["count"] == 1 for r in open_rows)
