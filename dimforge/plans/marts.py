"""What other teams read: the wide sales table, the monthly snapshot per customer, the dimension
rows that the last loads changed, and the monthly reconciliation with the source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.asof import point_in_time_key
from dimforge.operators.scd import SK
from dimforge.plans import jobs
from dimforge.plans.changesets import CUSTOMER, PRODUCT
from dimforge.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, dim_customer, dim_product
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import SALES_FACT_BUILD_SQL, build_facts, fact_build_from_snapshot, initial_histories, shipped_headers
from dimforge.plans.history import replayed_history
from dimforge.plans.history_store import stored_dimension
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize, new_run_dir, store
from dimforge.sources.tables import SourceTables

CUSTOMER_ATTRIBUTES = ["company_name", "sales_person", "main_office_city", "main_office_state_province",
                       "main_office_country_region"]
PRODUCT_ATTRIBUTES = ["product_name", "color", "standard_cost", "list_price", "product_model", "product_subcategory",
                      "product_category"]


def sales_mart(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with the attributes of the customer and product versions that it points at.

    ``customers`` and ``products`` are dimension rows, so each attribute shows the
    latest value or the one valid at order time, as its dimension defines. The
    margin is exact and may be negative.
    """
    customers = customers.select(F.col(SK).alias("customer_sk"), *CUSTOMER_ATTRIBUTES)
    products = products.withColumnRenamed("name", "product_name").select(F.col(SK).alias("product_sk"), *PRODUCT_ATTRIBUTES)
    cost = F.col("standard_cost") * F.col("order_qty").cast("decimal(5,0)")
    return facts.join(customers, "customer_sk").join(products, "product_sk").select(
        "sales_order_detail_id", "sales_order_id", "order_date", "ship_date", "online_order_flag",
        "customer_sk", "customer_id", *CUSTOMER_ATTRIBUTES, "product_sk", "product_id", *PRODUCT_ATTRIBUTES,
        "order_qty", "unit_price", "unit_price_discount", "line_total", "allocated_tax_amt", "allocated_freight",
        "line_total_due", (F.col("line_total") - cost).cast("decimal(38,6)").alias("line_margin"),
    )


def source_reconciliation(headers: DataFrame, facts: DataFrame) -> DataFrame:
    """Shipped, loaded and rejected orders per order month, with header amounts against the fact's.

    The fact is reduced to one row per order before it meets the headers, so each
    header counts once. Differences are reported, not corrected.
    """
    loaded = facts.groupBy("sales_order_id").agg(
        F.count("*").alias("fact_lines"), F.sum("line_total").alias("fact_line_total"),
        F.sum("allocated_tax_amt").alias("fact_tax_amt"), F.sum("allocated_freight").alias("fact_freight"))
    orders = shipped_headers(headers).select(
        F.trunc("order_date", "month").alias("order_month"), "sales_order_id", "sub_total", "tax_amt", "freight")
    is_loaded = F.col("fact_lines").isNotNull()

    def total(column: str, kind: str, where=is_loaded):
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast(kind)

    money = "decimal(29,4)"
    return orders.join(loaded, "sales_order_id", "left").groupBy("order_month").agg(
        F.count("*").alias("shipped_orders"),
        F.count_if(is_loaded).alias("loaded_orders"),
        F.count_if(~is_loaded).alias("rejected_orders"),
        total("sub_total", money, ~is_loaded).alias("rejected_sub_total"),
        total("sub_total", money).alias("header_sub_total"),
        total("tax_amt", money).alias("header_tax_amt"),
        total("freight", money).alias("header_freight"),
        total("fact_lines", "bigint").alias("fact_lines"),
        total("fact_line_total", "decimal(38,6)").alias("fact_line_total"),
        total("fact_tax_amt", money).alias("fact_tax_amt"),
        total("fact_freight", money).alias("fact_freight"),
    )


def with_quiet_months(active: DataFrame, last: dt.date | None) -> DataFrame:
    """One row per customer and month up to ``last`` from ``active``: customer_id, month, order_count and due of months with orders.

    Only those months are sorted; each then gives its own row and those of the quiet months that follow.
    """
    in_order = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.lit(last).cast("date"))
    spans = active.select(
        "customer_id", F.col("month").alias("_ordered"), "order_count", "due",
        F.sum("due").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,6)").alias("total_to_date"),
        F.sequence("month", until, F.expr("INTERVAL 1 MONTH")).alias("_months"))
    is_ordered = F.col("month") == F.col("_ordered")
    return spans.withColumn("month", F.explode("_months")).select(
        "customer_id", "month", F.when(is_ordered, F.col("order_count")).otherwise(0).cast("bigint").alias("order_count"),
        F.coalesce(F.when(is_ordered, F.col("due")), F.lit(0)).cast("decimal(38,6)").alias("line_total_due"),
        "total_to_date", F.months_between("month", "_ordered").cast("int").alias("months_since_order"))


def customer_month_snapshot(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer and month, from the customer's first order to the last month in the fact.

    Months without orders are there too, with 0 sales. ``customer_sk`` is the version
    in ``customers`` (a history) valid when the month's last day begins. The fact is
    reduced to one row per order, then per month, before anything is ordered, so a
    customer with very many lines costs one row per month.
    """
    month = F.trunc("order_date", "month").alias("month")
    orders = facts.groupBy("customer_id", month, "sales_order_id").agg(F.sum("line_total_due").alias("due"))
    active = materialize(orders.groupBy("customer_id", "month").agg(F.count("*").alias("order_count"), F.sum("due").alias("due")))
    # Stored, so that the lookup deals its tasks by the number of all months, not of those with orders.
    rows = materialize(with_quiet_months(active, active.agg(F.max("month")).first()[0]).withColumn(
        "_at", F.last_day("month").cast("timestamp_ntz")))
    return point_in_time_key(rows, customers, "customer_id", "_at", "customer_sk").select(
        "customer_id", "month", "customer_sk", "order_count", "line_total_due", "total_to_date", "months_since_order")


def dimension_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from the row of ``before`` with their surrogate key.

    Adds action (I or U) and, for U, changed_columns in ascending order. NULL equals
    NULL and texts are compared exactly. Put into ``before`` by surrogate key, the
    rows give ``after``.
    """
    columns = [c for c in after.columns if c != SK]
    old = before.select(SK, F.struct(*columns).alias("old"))
    rows = after.select(SK, F.struct(*columns).alias("new")).join(old, SK, "left").where(~F.col("new").eqNullSafe(F.col("old")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    known = F.col("old").isNotNull()
    return rows.select(SK, "new.*", F.when(known, "U").otherwise("I").alias("action"), F.when(known, differing).alias("changed_columns"))


def dimension_delta_export_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the next load of each history and write the dimension rows that it changed, with all their columns.

    Only rows of entities in the load's change set are compared.
    """
    src, out, found = SourceTables(spark, source_dir), new_run_dir(spark, "dimension-delta"), []
    wh = Warehouse(spark, f"{out}/warehouse", src.sync_log)
    for spec, types in ((CUSTOMER, DIM_CUSTOMER), (PRODUCT, DIM_PRODUCT)):
        jobs.bootstrap_from_log(wh, src, spec)
        before = stored_dimension(wh, spec, types)
        changes = jobs.dimension_incremental_load(wh, src, spec).extras.get("changes")
        after = stored_dimension(wh, spec, types)
        if changes is None:
            before, after = before.limit(0), after.limit(0)
        else:
            keys = changes.select(F.col("ct_key").alias(spec.key)).distinct()
            before, after = (d.join(keys, spec.key, "left_semi").select(d.columns) for d in (before, after))
        rows = store(dimension_delta(before, after), f"{out}/{spec.name}.parquet")
        found.append(rows.select(F.lit(spec.name).alias("dimension"), SK, F.col(spec.key).cast("bigint").alias("business_id"),
                                 "action", "changed_columns"))
    return found[0].unionByName(found[1])


def customer_month_snapshot_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly snapshot of the fact on the first histories, written as a table."""
    src = SourceTables(spark, source_dir)
    customers, products = initial_histories(src)
    facts = build_facts(order_header_entity(src), src.order_line, customers, products).facts
    return store(customer_month_snapshot(facts, customers), f"{new_run_dir(spark, 'customer-months')}/snapshot.parquet")


def sales_mart_export_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact on the loaded histories as one wide table, written as Parquet files."""
    src = SourceTables(spark, source_dir)
    customers, products = replayed_history(src, CUSTOMER), replayed_history(src, PRODUCT)
    facts = build_facts(order_header_entity(src), src.order_line, customers, products).facts
    mart = sales_mart(facts, dim_customer(customers), dim_product(products))
    return store(mart, f"{new_run_dir(spark, 'sales-mart')}/sales.parquet")


def fact_source_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly reconciliation of the snapshot's fact with its order headers."""
    src = SourceTables(spark, source_dir)
    return source_reconciliation(src.order_header, fact_build_from_snapshot(src).facts)


# Reference SQL (DuckDB) for the monthly reconciliation.
FACT_SOURCE_RECONCILIATION_SQL = """
WITH f AS (
  SELECT sales_order_id, count(*) AS n, sum(line_total) AS lt, sum(allocated_tax_amt) AS tax, sum(allocated_freight) AS fr
  FROM (""" + SALES_FACT_BUILD_SQL + """) GROUP BY sales_order_id
)
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS order_month,
       count(*) AS shipped_orders, count(f.n) AS loaded_orders, count(*) - count(f.n) AS rejected_orders,
       coalesce(sum(h.sub_total) FILTER (f.n IS NULL), 0) AS rejected_sub_total,
       coalesce(sum(h.sub_total) FILTER (f.n IS NOT NULL), 0) AS header_sub_total,
       coalesce(sum(h.tax_amt) FILTER (f.n IS NOT NULL), 0) AS header_tax_amt,
       coalesce(sum(h.freight) FILTER (f.n IS NOT NULL), 0) AS header_freight,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS fact_lines, coalesce(sum(f.lt), 0) AS fact_line_total,
       coalesce(sum(f.tax), 0) AS fact_tax_amt, coalesce(sum(f.fr), 0) AS fact_freight
FROM order_header h LEFT JOIN f ON f.sales_order_id = h.sales_order_id
WHERE h.status = 5 GROUP BY 1
"""

# Reference SQL (DuckDB) for the monthly snapshot; a first history has one version per customer, valid at all times.
CUSTOMER_MONTH_SNAPSHOT_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM (""" + SALES_FACT_BUILD_SQL + """)),
c AS (SELECT customer_id, any_value(customer_sk) AS customer_sk, min(month) AS lo FROM f GROUP BY customer_id),
g AS (SELECT customer_id, customer_sk, CAST(unnest(generate_series(lo, (SELECT max(month) FROM f), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
m AS (SELECT customer_id, month, count(DISTINCT sales_order_id) AS n, sum(line_total_due) AS due FROM f GROUP BY ALL)
SELECT g.customer_id, g.month, g.customer_sk, coalesce(m.n, 0) AS order_count, coalesce(m.due, 0) AS line_total_due,
       sum(m.due) OVER w AS total_to_date,
       date_diff('month', max(CASE WHEN m.n > 0 THEN g.month END) OVER w, g.month) AS months_since_order
FROM g LEFT JOIN m ON m.customer_id = g.customer_id AND m.month = g.month
WINDOW w AS (PARTITION BY g.customer_id ORDER BY g.month)
"""
