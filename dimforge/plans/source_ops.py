"""Source-side preparation and work lists: idle customers, orphan references,
orders still to load, drift of loaded orders, and set-based source changes
that also commit change-log rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import mutations as mut
from dimforge.operators.quality import orphan_references, union_all
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import SHIPPED, distinct_lines
from dimforge.plans.warehouse import Warehouse, new_run_id
from dimforge.functions.timefn import add_days, local_wall_clock, ntz_lit
from dimforge.session import new_run_dir, store
from dimforge.sources.schemas import ORDER_HEADER_ENTITY_COLUMNS, ORDER_LINE_COLUMNS
from dimforge.sources.tables import SourceTables

ORDER_PIPELINE = "sales_orders_sync"
IN_PROCESS = 1


def customers_without_orders(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Customer ids on no order, whatever the order's status."""
    return customers.select("customer_id").distinct().join(
        headers.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def prune_idle_customers(customers: DataFrame, links: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers with an order, links of those customers); addresses are not touched."""
    ordering = headers.select("customer_id").distinct()
    idle = customers_without_orders(customers, headers)
    return customers.join(ordering, "customer_id", "left_semi"), links.join(idle, "customer_id", "left_anti")


def orphan_report(src: SourceTables) -> DataFrame:
    """Every source reference that points at no row (NULL references are fine)."""
    h, l, a, c = src.order_header, src.order_line, src.postal_address, src.shop_customer
    k, p, m = src.customer_address_link, src.product_catalog, src.product_model
    md, d, cat = src.model_description_link, src.product_description, src.product_category
    return union_all([
        orphan_references(h, "customer_id", c, "customer_id", "sales_order_id", "order_header.customer_id"),
        orphan_references(h, "ship_to_address_id", a, "address_id", "sales_order_id", "order_header.ship_to_address_id"),
        orphan_references(h, "bill_to_address_id", a, "address_id", "sales_order_id", "order_header.bill_to_address_id"),
        orphan_references(l, "sales_order_id", h, "sales_order_id", "sales_order_detail_id", "order_line.sales_order_id"),
        orphan_references(l, "product_id", p, "product_id", "sales_order_detail_id", "order_line.product_id"),
        orphan_references(k, "customer_id", c, "customer_id", "customer_id", "customer_address_link.customer_id"),
        orphan_references(k, "address_id", a, "address_id", "customer_id", "customer_address_link.address_id"),
        orphan_references(p, "product_category_id", cat, "product_category_id", "product_id",
                          "product_catalog.product_category_id"),
        orphan_references(p, "product_model_id", m, "product_model_id", "product_id", "product_catalog.product_model_id"),
        orphan_references(md, "product_description_id", d, "product_description_id", "product_model_id",
                          "model_description_link.product_description_id"),
    ])


def last_order_sync_time(sync_log: DataFrame):
    """Time of the latest order load run (latest by time, then run id), or None."""
    rows = (
        sync_log.where(F.col("pipeline_name") == ORDER_PIPELINE)
        .orderBy(F.col("sync_timestamp").desc_nulls_last(), F.col("pipeline_run_id").desc_nulls_last())
        .select("sync_timestamp").limit(1).collect()
    )
    return rows[0][0] if rows else None


def loaded_orders(headers: DataFrame, synced_until) -> DataFrame:
    """Orders counted as already in the fact: shipped no later than the last order sync."""
    if synced_until is None:
        return headers.select("sales_order_id").limit(0)
    return headers.where(
        F.col("ship_date").isNotNull() & (F.col("ship_date") <= ntz_lit(synced_until))
    ).select("sales_order_id")


def orders_to_extract(headers: DataFrame, loaded: DataFrame) -> DataFrame:
    """Shipped orders not loaded yet: the next fact load's work list."""
    return headers.where(F.col("status") == SHIPPED).select("sales_order_id").join(loaded, "sales_order_id", "left_anti")


def loaded_order_drift(headers: DataFrame, loaded: DataFrame) -> DataFrame:
    """Loaded orders whose status has since left shipped; never re-extracted."""
    return headers.join(loaded, "sales_order_id", "left_semi").where(F.col("status") != SHIPPED).select(
        "sales_order_id", "status", "modified_date"
    )


def ship_orders(headers: DataFrame, ship_time: dt.datetime) -> DataFrame:
    """Headers with every order in process shipped at ``ship_time`` and due seven days later."""
    at = ntz_lit(ship_time)
    return mut.update_where(headers, F.col("status") == IN_PROCESS,
                            {"status": F.lit(SHIPPED), "ship_date": at, "due_date": add_days(at, 7)})


def extract_orders(src: SourceTables, work_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(header-entity rows, distinct lines) of the orders on the work list (semi joins)."""
    heads = order_header_entity(src).join(work_list, "sales_order_id", "left_semi")
    lines = distinct_lines(src.order_line).join(work_list, "sales_order_id", "left_semi")
    return heads.select(*ORDER_HEADER_ENTITY_COLUMNS), lines.select(*ORDER_LINE_COLUMNS)


def reprice_model(products: DataFrame, change_log: DataFrame, model_id: int = 1, factor: str = "1.05",
                  commit_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raise list prices of one model's products by ``factor`` (half up to four places).

    Returns (changed rows with old and new price and version, updated product
    table, change-log rows of the commit under one new version).
    """
    version = (change_log.agg(F.max("version")).collect()[0][0] or 0) + 1
    commit_time = commit_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    hit = F.col("product_model_id") == F.lit(model_id)
    new_price = F.round(F.col("list_price") * F.lit(factor).cast("decimal(10,6)"), 4).cast("decimal(19,4)")
    changed = products.where(hit).select(
        "product_id", F.col("list_price").alias("old_list_price"), new_price.alias("new_list_price"),
        F.lit(version).cast("bigint").alias("version"),
    )
    updated = mut.update_where(products, hit, {"list_price": new_price, "modified_date": ntz_lit(local_wall_clock(commit_time))})
    log_rows = mut.change_rows(changed.select("product_id"), "Product", "U", version, commit_time,
                               ["list_price", "modified_date"])
    return changed, updated, log_rows


def split_category(categories: DataFrame, products: DataFrame, change_log: DataFrame, category_id: int | None = None,
                   commit_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split one subcategory into one new subcategory per product colour.

    New subcategories get ids after the highest existing one (in colour order)
    under the old one's parent and are named '<old name> <colour>'; its products
    move to them and the old subcategory is deleted. The default is the subcategory with most products. Returns
    (new category table, updated product table, change-log rows of the commit).
    """
    if category_id is None:
        row = (
            products.where(F.col("product_category_id").isNotNull())
            .join(categories.where(F.col("parent_product_category_id").isNotNull())
                  .select(F.col("product_category_id")), "product_category_id", "left_semi")
            .groupBy("product_category_id").count()
            .orderBy(F.col("count").desc(), F.col("product_category_id")).limit(1).collect()
        )
        if not row:
            return categories, products, mut.change_rows(categories.limit(0).select("product_category_id"),
                                                         "ProductCategory", "I", 0, dt.datetime(1970, 1, 1))
        category_id = row[0][0]
    version = (change_log.agg(F.max("version")).collect()[0][0] or 0) + 1
    commit_time = commit_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    old = categories.where(F.col("product_category_id") == F.lit(category_id)).select(
        "parent_product_category_id", "name").limit(1).collect()
    parent, old_name = (old[0][0], old[0][1]) if old else (None, "")
    colours = products.where(F.col("product_category_id") == F.lit(category_id)).select(
        F.coalesce(F.col("color"), F.lit("Other")).alias("_colour")).distinct()
    # One row per colour of one category: a handful of rows, ranked in one window.
    colours = colours.withColumn("_rank", F.dense_rank().over(Window.orderBy("_colour")))
    new_cats = mut.next_ids(colours, categories, "product_category_id", "_rank", "product_category_id")
    new_cats = new_cats.select(
        "product_category_id", F.lit(parent).cast("bigint").alias("parent_product_category_id"),
        F.concat_ws(" ", F.lit(old_name), F.col("_colour")).alias("name"),
        ntz_lit(local_wall_clock(commit_time)).alias("modified_date"), "_colour",
    )
    mapping = products.where(F.col("product_category_id") == F.lit(category_id)).select(
        "product_id", F.coalesce(F.col("color"), F.lit("Other")).alias("_colour")
    ).join(new_cats.select(F.col("product_category_id").alias("_new_cat"), "_colour"), "_colour")
    moved = products.join(mapping.select("product_id", "_new_cat"), "product_id", "left")
    updated = moved.select(*[
        F.coalesce(F.col("_new_cat"), F.col("product_category_id")).alias("product_category_id")
        if c == "product_category_id" else
        F.when(F.col("_new_cat").isNotNull(), ntz_lit(local_wall_clock(commit_time))).otherwise(F.col(c)).alias(c)
        if c == "modified_date" else F.col(c)
        for c in products.columns
    ])
    retired = F.col("product_category_id") == F.lit(category_id)
    new_table = categories.where(~retired).unionByName(new_cats.drop("_colour"))
    log_rows = mut.change_rows(new_cats.select("product_category_id"), "ProductCategory", "I", version, commit_time) \
        .unionByName(mut.change_rows(mapping.select("product_id"), "Product", "U", version, commit_time,
                                     ["product_category_id", "modified_date"])) \
        .unionByName(mut.change_rows(categories.where(retired).select("product_category_id"), "ProductCategory", "D",
                                     version, commit_time))
    return new_table, updated, log_rows


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def customers_without_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return customers_without_orders(src.shop_customer, src.order_header)


def prune_idle_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers with orders, written with their address links."""
    src = SourceTables(spark, source_dir)
    customers, links = prune_idle_customers(src.shop_customer, src.customer_address_link, src.order_header)
    out = new_run_dir(spark, "pruned-customers")
    store(links, f"{out}/customer_address_link.parquet")
    return store(customers, f"{out}/shop_customer.parquet")


def source_orphan_references_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_report(SourceTables(spark, source_dir))


def _loaded(src: SourceTables) -> DataFrame:
    return loaded_orders(src.order_header, last_order_sync_time(src.sync_log))


def orders_to_extract_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return orders_to_extract(src.order_header, _loaded(src))


def loaded_order_drift_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return loaded_order_drift(src.order_header, _loaded(src))


def new_order_extract_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land headers and lines of the orders to load under one run id; returns the landed lines."""
    src = SourceTables(spark, source_dir)
    heads, lines = extract_orders(src, orders_to_extract(src.order_header, _loaded(src)))
    wh, run_id = Warehouse(spark, new_run_dir(spark, "order-extract")), new_run_id()
    wh.land(heads, "order_headers", run_id)
    return wh.read_table(wh.land(lines, "order_lines", run_id), lines.schema)


def onboard_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert the customer feed: writes the four grown tables and returns the new links with their customers.

    Repeated feed rows count once.
    """
    src = SourceTables(spark, source_dir)
    feed = src.table("customer_feed").dropDuplicates(["feed_customer_id"])
    feed_addresses = src.table("customer_feed_address").dropDuplicates(["feed_address_id"])
    customers, addresses, links, log_rows = onboard_customers(
        feed.withColumnRenamed("feed_customer_id", "external_ref"),
        feed_addresses.withColumnsRenamed({"feed_customer_id": "external_ref", "feed_address_id": "address_ref"}),
        src.shop_customer, src.postal_address, src.change_log)
    out = new_run_dir(spark, "onboarding")
    written = store(src.shop_customer.unionByName(customers), f"{out}/shop_customer.parquet")
    store(src.postal_address.unionByName(addresses), f"{out}/postal_address.parquet")
    store(src.change_log.unionByName(log_rows), f"{out}/change_log.parquet")
    all_links = store(src.customer_address_link.unionByName(links), f"{out}/customer_address_link.parquet")
    known = src.shop_customer.agg(F.max("customer_id")).collect()[0][0] or 0
    return all_links.join(written.where(F.col("customer_id") > known), "customer_id").select(
        "customer_id", "address_id", "address_type", "company_name", "sales_person")


# Reference SQL (DuckDB) for the source-side queries.
CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id FROM shop_customer EXCEPT SELECT customer_id FROM order_header
"""

PRUNE_IDLE_CUSTOMERS_SQL = """
SELECT * FROM shop_customer WHERE customer_id IN (SELECT customer_id FROM order_header)
"""

_LOADED_SQL = """
SELECT sales_order_id FROM order_header
WHERE ship_date IS NOT NULL AND ship_date <= (
  SELECT arg_max(sync_timestamp, (sync_timestamp, pipeline_run_id)) FROM sync_log
  WHERE pipeline_name = 'sales_orders_sync')
"""

ORDERS_TO_EXTRACT_SQL = """
SELECT sales_order_id FROM order_header WHERE status = 5
EXCEPT SELECT sales_order_id FROM (""" + _LOADED_SQL + """)
"""

LOADED_ORDER_DRIFT_SQL = """
SELECT sales_order_id, status, modified_date FROM order_header
WHERE status <> 5 AND sales_order_id IN (""" + _LOADED_SQL + """)
"""

NEW_ORDER_EXTRACT_SQL = """
SELECT DISTINCT ON (sales_order_detail_id) sales_order_detail_id, sales_order_id, order_qty, product_id,
       unit_price, unit_price_discount, modified_date
FROM order_line WHERE sales_order_id IN (""" + ORDERS_TO_EXTRACT_SQL + """)
"""

SOURCE_ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'order_header.customer_id' AS relation, sales_order_id AS row_id, customer_id AS missing_id FROM order_header
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customer)
  UNION ALL SELECT 'order_header.ship_to_address_id', sales_order_id, ship_to_address_id FROM order_header
  WHERE ship_to_address_id IS NOT NULL AND ship_to_address_id NOT IN (SELECT address_id FROM postal_address)
  UNION ALL SELECT 'order_header.bill_to_address_id', sales_order_id, bill_to_address_id FROM order_header
  WHERE bill_to_address_id IS NOT NULL AND bill_to_address_id NOT IN (SELECT address_id FROM postal_address)
  UNION ALL SELECT 'order_line.sales_order_id', sales_order_detail_id, sales_order_id FROM order_line
  WHERE sales_order_id IS NOT NULL AND sales_order_id NOT IN (SELECT sales_order_id FROM order_header)
  UNION ALL SELECT 'order_line.product_id', sales_order_detail_id, product_id FROM order_line
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
  UNION ALL SELECT 'customer_address_link.customer_id', customer_id, customer_id FROM customer_address_link
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customer)
  UNION ALL SELECT 'customer_address_link.address_id', customer_id, address_id FROM customer_address_link
  WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM postal_address)
  UNION ALL SELECT 'product_catalog.product_category_id', product_id, product_category_id FROM product_catalog
  WHERE product_category_id IS NOT NULL AND product_category_id NOT IN (SELECT product_category_id FROM product_category)
  UNION ALL SELECT 'product_catalog.product_model_id', product_id, product_model_id FROM product_catalog
  WHERE product_model_id IS NOT NULL AND product_model_id NOT IN (SELECT product_model_id FROM product_model)
  UNION ALL SELECT 'model_description_link.product_description_id', product_model_id, product_description_id
  FROM model_description_link
  WHERE product_description_id IS NOT NULL
    AND product_description_id NOT IN (SELECT product_description_id FROM product_description)
)
"""

REPRICE_MODEL_PRODUCTS_SQL = """
SELECT product_id, list_price AS old_list_price,
       CAST(round(list_price * 1.05, 4) AS DECIMAL(19,4)) AS new_list_price,
       (SELECT max(version) + 1 FROM change_log) AS version
FROM product_catalog WHERE product_model_id = 1
"""


def onboard_customers(feed_customers: DataFrame, feed_addresses: DataFrame, customers: DataFrame,
                      addresses: DataFrame, change_log: DataFrame, commit_time: dt.datetime | None = None
                      ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Insert new customers, their addresses and links in one commit with generated keys.

    ``feed_customers`` holds the customer columns keyed by ``external_ref``;
    ``feed_addresses`` holds ``address_ref`` (unique), ``external_ref``,
    ``address_type`` and the address columns; addresses of customers that are
    not in the feed are left out. Customer and address ids
    continue after the highest existing ones, in reference order; links join
    the new parents through the references. Returns (customer rows, address
    rows, link rows, change-log rows of the commit, all under one new version).
    """
    version = (change_log.agg(F.max("version")).collect()[0][0] or 0) + 1
    commit_time = commit_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = ntz_lit(local_wall_clock(commit_time))
    new_cust = mut.next_ids(feed_customers, customers, "customer_id", "external_ref", "customer_id")
    feed_addresses = feed_addresses.join(feed_customers, "external_ref", "left_semi")
    new_addr = mut.next_ids(feed_addresses, addresses, "address_id", "address_ref", "address_id")
    cust_rows = new_cust.select(*[F.col(c) if c != "modified_date" else stamp.alias(c) for c in customers.columns])
    addr_rows = new_addr.select(*[F.col(c) if c != "modified_date" else stamp.alias(c) for c in addresses.columns])
    links = new_addr.join(new_cust.select("external_ref", "customer_id"), "external_ref", "inner").select(
        "customer_id", "address_id", "address_type", stamp.alias("modified_date")
    )
    log_rows = (
        mut.change_rows(cust_rows.select("customer_id"), "Customer", "I", version, commit_time)
        .unionByName(mut.change_rows(addr_rows.select("address_id"), "Address", "I", version, commit_time))
        .unionByName(mut.change_rows(links.select("customer_id", "address_id"), "CustomerAddress", "I", version,
                                     commit_time))
    )
    return cust_rows, addr_rows, links, log_rows
