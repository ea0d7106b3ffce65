"""The line-grain sales fact: shipped orders with point-in-time surrogate keys and
header tax and freight allocated to lines.

Orders are accepted or rejected whole, so a rejected order's missing lines are
retried together on the next run instead of leaving a partial order behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.money import allocate, line_total
from dimforge.operators.asof import point_in_time_key
from dimforge.plans.changesets import CUSTOMER, PRODUCT
from dimforge.plans.entities import order_header_entity
from dimforge.plans.history import initial_history, replayed_history
from dimforge.operators.quality import staging_violations
from dimforge.sources.schemas import FACT_COLUMNS, ORDER_HEADER_STAGING_RULES, ORDER_LINE_COLUMNS
from dimforge.plans.warehouse import Warehouse, new_run_id
from dimforge.session import materialize, new_run_dir, store
from dimforge.sources.tables import SourceTables

SHIPPED = 5
CANCELLED = 6


def distinct_lines(order_line: DataFrame) -> DataFrame:
    """Order lines with repeated identical copies once (copies share their line id)."""
    return order_line.dropDuplicates(["sales_order_detail_id"]).select(*ORDER_LINE_COLUMNS)


def shipped_headers(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("status") == SHIPPED)


@dataclass
class FactBuild:
    facts: DataFrame
    rejected: DataFrame


def build_facts(headers: DataFrame, lines: DataFrame, customer_history: DataFrame,
                product_history: DataFrame) -> FactBuild:
    """Build fact rows for shipped ``headers`` (header-entity rows) and their ``lines``.

    Keys are resolved on narrow rows: the customer key once per order, the
    product key once per distinct (product, order date). The wide header columns
    join the accepted lines once, at the end, so a report on a few fact columns
    neither reads nor stores the others. Rejected orders (usually few) are removed
    with an anti join that adaptive execution can broadcast. An order is rejected
    whole when it has no line, a zero subtotal, or any unresolved key.
    """
    shipped = shipped_headers(headers)
    orders = shipped.select("sales_order_id", "customer_id", "order_date", "sub_total").distinct()
    # Both are stored once: the order-level checks and the fact rows read them. So are the rejected orders.
    orders = materialize(point_in_time_key(orders, customer_history, "customer_id", "order_date", "customer_sk"))
    joined = distinct_lines(lines).drop("modified_date").join(
        orders.select("sales_order_id", "order_date", "customer_sk"), "sales_order_id")
    resolved = materialize(
        point_in_time_key(joined, product_history, "product_id", "order_date", "product_sk").drop("order_date"))

    line_flags = resolved.groupBy("sales_order_id").agg(
        F.bool_or(F.col("product_sk").isNull()).alias("_bad_product")
    )
    flagged = orders.select("sales_order_id", "customer_sk", "sub_total").join(line_flags, "sales_order_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_bad_product").isNull(), F.lit("no_lines")),
        F.when(F.col("_bad_product"), F.lit("unresolved_product")),
        F.when(F.col("customer_sk").isNull(), F.lit("unresolved_customer")),
        F.when(F.col("sub_total") == 0, F.lit("zero_sub_total")),
    ))
    rejected = materialize(flagged.select("sales_order_id", F.array_sort(reasons).alias("reasons")).where(F.size("reasons") > 0))

    facts = resolved.join(rejected.select("sales_order_id"), "sales_order_id", "left_anti").join(shipped, "sales_order_id")
    lt = line_total(F.col("unit_price"), F.col("unit_price_discount"), F.col("order_qty"))
    facts = facts.withColumn("line_total", lt).withColumns({
        "allocated_tax_amt": allocate(F.col("line_total"), F.col("sub_total"), F.col("tax_amt")),
        "allocated_freight": allocate(F.col("line_total"), F.col("sub_total"), F.col("freight")),
    })
    facts = facts.withColumn(
        "line_total_due",
        (F.col("line_total") + F.coalesce(F.col("allocated_tax_amt"), F.lit(0))
         + F.coalesce(F.col("allocated_freight"), F.lit(0))).cast("decimal(38,6)"),
    )
    return FactBuild(facts.select(*FACT_COLUMNS), rejected)


def order_charge_allocation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Tax and freight shares of every line of a shipped order, by the stored subtotal."""
    orders = shipped_headers(headers).select("sales_order_id", "sub_total", "tax_amt", "freight")
    joined = distinct_lines(lines).join(orders, "sales_order_id", "inner")
    lt = line_total(F.col("unit_price"), F.col("unit_price_discount"), F.col("order_qty"))
    return joined.withColumn("line_total", lt).select(
        "sales_order_detail_id", "sales_order_id", "line_total",
        allocate(F.col("line_total"), F.col("sub_total"), F.col("tax_amt")).alias("allocated_tax_amt"),
        allocate(F.col("line_total"), F.col("sub_total"), F.col("freight")).alias("allocated_freight"),
    )


def point_in_time_keys(headers: DataFrame, lines: DataFrame, customer_history: DataFrame,
                       product_history: DataFrame) -> DataFrame:
    """Customer and product versions valid at the order date for every shipped line."""
    orders = shipped_headers(headers).select("sales_order_id", "order_date", "customer_id")
    orders = point_in_time_key(orders, customer_history, "customer_id", "order_date", "customer_sk")
    joined = distinct_lines(lines).join(orders, "sales_order_id", "inner")
    resolved = point_in_time_key(joined, product_history, "product_id", "order_date", "product_sk")
    return resolved.select(
        "sales_order_detail_id", "sales_order_id", "order_date", "customer_id", "customer_sk",
        "product_id", "product_sk",
    )


def initial_histories(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    return initial_history(src, CUSTOMER), initial_history(src, PRODUCT)


def fact_build_from_snapshot(src: SourceTables) -> FactBuild:
    """Fact build against first-load histories of the current snapshot."""
    cust, prod = initial_histories(src)
    return build_facts(order_header_entity(src), src.order_line, cust, prod)


# ---------------------------------------------------------------------------
# Order subtotals and set-based order corrections
# ---------------------------------------------------------------------------


def order_subtotals(order_line: DataFrame) -> DataFrame:
    """Exact sum of line totals and line count per order (distinct lines)."""
    lines = distinct_lines(order_line)
    lt = line_total(F.col("unit_price"), F.col("unit_price_discount"), F.col("order_qty"))
    return lines.groupBy("sales_order_id").agg(
        F.sum(lt).cast("decimal(38,6)").alias("line_subtotal"),
        F.count(F.lit(1)).alias("line_count"),
    )


def repair_subtotals(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Every header's sub_total replaced by the sum of its lines (NULL without lines)."""
    sums = order_subtotals(order_line).select(
        "sales_order_id", F.round(F.col("line_subtotal"), 4).cast("decimal(19,4)").alias("_repaired")
    )
    cols = [F.col("_repaired").alias("sub_total") if c == "sub_total" else F.col(c) for c in order_header.columns]
    return order_header.join(sums, "sales_order_id", "left").select(*cols)


def subtotal_mismatches(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Orders whose stored subtotal differs from the rounded sum of their lines."""
    sums = order_subtotals(order_line).select(
        "sales_order_id", F.round(F.col("line_subtotal"), 4).cast("decimal(19,4)").alias("line_sub_total")
    )
    return (
        order_header.select("sales_order_id", F.col("sub_total").alias("stored_sub_total"))
        .join(sums, "sales_order_id", "inner")
        .where(~F.col("stored_sub_total").eqNullSafe(F.col("line_sub_total")))
        .select(
            "sales_order_id", "stored_sub_total", "line_sub_total",
            (F.col("stored_sub_total") - F.col("line_sub_total")).cast("decimal(19,4)").alias("difference"),
        )
    )


def cancel_order_lines(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Lines (distinct) without those of cancelled orders; orphan lines stay."""
    cancelled = order_header.where(F.col("status") == CANCELLED).select("sales_order_id")
    return distinct_lines(order_line).join(cancelled, "sales_order_id", "left_anti").select(*ORDER_LINE_COLUMNS)


def duplicate_order_lines(order_line: DataFrame) -> DataFrame:
    """Line ids on more than one row: copies and number of distinct versions among them."""
    per_version = order_line.groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("sales_order_detail_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .select("sales_order_detail_id", "copies", "distinct_versions",
                (F.col("distinct_versions") > 1).alias("conflicting"))
    )


def foreign_key_violations(facts: DataFrame, customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    """Fact rows whose customer or product surrogate key is NULL or absent from its history."""
    out = []
    for col, hist in (("customer_sk", customer_history), ("product_sk", product_history)):
        keys = hist.select(F.col("surrogate_key").alias(col)).distinct()
        rows = facts.select("sales_order_detail_id", col)
        missing = rows.where(F.col(col).isNull()).unionByName(
            rows.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        )
        out.append(missing.select("sales_order_detail_id", F.lit(col).alias("failed_key")))
    return out[0].unionByName(out[1])


def shipped_order_violations(headers: DataFrame) -> DataFrame:
    """Shipped orders whose staged header breaks the header staging rules."""
    return staging_violations(shipped_headers(headers), ORDER_HEADER_STAGING_RULES, "sales_order_id")


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def sales_fact_build_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of the snapshot, written as one run's folder; rejected orders are written with their reasons."""
    built = fact_build_from_snapshot(SourceTables(spark, source_dir))
    wh, run_id = Warehouse(spark, new_run_dir(spark, "sales-fact")), new_run_id()
    wh.write_table(built.rejected, "rejects", "sales_orders", run_id)
    return wh.read_table(wh.write_table(built.facts, "fact", f"run_id={run_id}"), built.facts.schema)


def fact_rejected_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_build_from_snapshot(SourceTables(spark, source_dir)).rejected


def fact_foreign_key_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    cust, prod = initial_histories(src)
    built = build_facts(order_header_entity(src), src.order_line, cust, prod)
    return foreign_key_violations(built.facts, cust, prod)


def order_stage_violations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipped_order_violations(order_header_entity(SourceTables(spark, source_dir)))


def sales_fact_on_loaded_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows resolved against the histories after the last sync window is loaded,
    so lines dated after a change land on the newer versions."""
    src = SourceTables(spark, source_dir)
    cust, prod = replayed_history(src, CUSTOMER), replayed_history(src, PRODUCT)
    return build_facts(order_header_entity(src), src.order_line, cust, prod).facts


def order_charge_allocation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return order_charge_allocation(src.order_header, src.order_line)


def order_point_in_time_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return point_in_time_keys(
        src.order_header, src.order_line, replayed_history(src, CUSTOMER), replayed_history(src, PRODUCT)
    )


def order_subtotals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_subtotals(SourceTables(spark, source_dir).order_line)


def order_subtotal_repair_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    repaired = repair_subtotals(src.order_header, src.order_line)
    return store(repaired, f"{new_run_dir(spark, 'subtotal-repair')}/order_header.parquet")


def subtotal_mismatches_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return subtotal_mismatches(src.order_header, src.order_line)


def cancel_order_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    left = cancel_order_lines(src.order_header, src.order_line)
    return store(left, f"{new_run_dir(spark, 'cancelled-orders')}/order_line.parquet")


def duplicate_order_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_order_lines(SourceTables(spark, source_dir).order_line)


# Reference SQL (DuckDB). DuckDB divides decimals as doubles, so the allocation
# is stated in exact integer arithmetic: lt = line_total * 10^6, st = sub_total
# * 10^4, amt = charge * 10^4, each step rounded half up.
_LINES_SQL = """
SELECT DISTINCT ON (sales_order_detail_id) * FROM order_line
"""

ORDER_SUBTOTALS_SQL = """
WITH l AS (""" + _LINES_SQL + """)
SELECT sales_order_id,
       CAST(sum(CAST(unit_price * (1 - unit_price_discount) * order_qty AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS line_subtotal,
       count(*) AS line_count
FROM l GROUP BY sales_order_id
"""

ORDER_CHARGE_ALLOCATION_SQL = """
WITH l AS (""" + _LINES_SQL + """),
j AS (
  SELECT l.sales_order_detail_id, l.sales_order_id,
         CAST(l.unit_price * (1 - l.unit_price_discount) * l.order_qty AS DECIMAL(38,6)) AS line_total,
         CAST(h.sub_total * 10000 AS HUGEINT) AS st,
         CAST(h.tax_amt * 10000 AS HUGEINT) AS tax,
         CAST(h.freight * 10000 AS HUGEINT) AS fr
  FROM l JOIN order_header h ON h.sales_order_id = l.sales_order_id
  WHERE h.status = 5
), r AS (
  SELECT *, CAST(line_total * 1000000 AS HUGEINT) AS lt FROM j
), q AS (
  SELECT *, CASE WHEN st <> 0 THEN (2 * lt * 10000 + st) // (2 * st) END AS ratio FROM r
)
SELECT sales_order_detail_id, sales_order_id, line_total,
       CAST(((ratio * tax + 5000) // 10000 + 50) // 100 AS DECIMAL(19,0)) * 0.0001::DECIMAL(5,4) AS allocated_tax_amt,
       CAST(((ratio * fr + 5000) // 10000 + 50) // 100 AS DECIMAL(19,0)) * 0.0001::DECIMAL(5,4) AS allocated_freight
FROM q
"""

SUBTOTAL_MISMATCHES_SQL = """
WITH s AS (""" + ORDER_SUBTOTALS_SQL + """)
SELECT h.sales_order_id, h.sub_total AS stored_sub_total,
       CAST(round(s.line_subtotal, 4) AS DECIMAL(19,4)) AS line_sub_total,
       CAST(h.sub_total - CAST(round(s.line_subtotal, 4) AS DECIMAL(19,4)) AS DECIMAL(19,4)) AS difference
FROM order_header h JOIN s ON s.sales_order_id = h.sales_order_id
WHERE h.sub_total IS DISTINCT FROM CAST(round(s.line_subtotal, 4) AS DECIMAL(19,4))
"""

CANCEL_ORDER_LINES_SQL = """
WITH l AS (""" + _LINES_SQL + """)
SELECT sales_order_detail_id, sales_order_id, order_qty, product_id, unit_price, unit_price_discount, modified_date
FROM l WHERE sales_order_id NOT IN (SELECT sales_order_id FROM order_header WHERE status = 6)
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT sales_order_detail_id, count(*) AS copies,
       count(DISTINCT (sales_order_id, order_qty, product_id, unit_price, unit_price_discount, modified_date)) AS distinct_versions,
       count(DISTINCT (sales_order_id, order_qty, product_id, unit_price, unit_price_discount, modified_date)) > 1 AS conflicting
FROM order_line GROUP BY sales_order_detail_id HAVING count(*) > 1
"""

ORDER_SUBTOTAL_REPAIR_SQL = """
WITH s AS (""" + ORDER_SUBTOTALS_SQL + """)
SELECT h.sales_order_id, h.revision_number, h.order_date, h.due_date, h.ship_date, h.status, h.online_order_flag,
       h.sales_order_number, h.purchase_order_number, h.account_number, h.customer_id, h.ship_to_address_id,
       h.bill_to_address_id, h.ship_method, h.credit_card_approval_code,
       CAST(round(s.line_subtotal, 4) AS DECIMAL(19,4)) AS sub_total, h.tax_amt, h.freight, h.comment, h.modified_date
FROM order_header h LEFT JOIN s ON s.sales_order_id = h.sales_order_id
"""


def _fact_sql(select_rejected: bool) -> str:
    from dimforge.plans.entities import ORDER_HEADER_ENTITY_SQL
    from dimforge.plans.history import CUSTOMER_STAGE_VIOLATIONS_SQL, PRODUCT_STAGE_VIOLATIONS_SQL

    body = """
WITH cv AS (""" + CUSTOMER_STAGE_VIOLATIONS_SQL + """),
pv AS (""" + PRODUCT_STAGE_VIOLATIONS_SQL + """),
ch AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS sk
       FROM shop_customer WHERE customer_id NOT IN (SELECT customer_id FROM cv)),
ph AS (SELECT product_id, sell_start_date, row_number() OVER (ORDER BY product_id) AS sk
       FROM product_catalog WHERE product_id NOT IN (SELECT product_id FROM pv)),
h AS (SELECT * FROM (""" + ORDER_HEADER_ENTITY_SQL + """) WHERE status = 5),
l AS (SELECT DISTINCT ON (sales_order_detail_id) * FROM order_line),
hl AS (
  SELECT l.*, h.order_date, ch.sk AS customer_sk, ph.sk AS product_sk
  FROM l JOIN h ON h.sales_order_id = l.sales_order_id
  LEFT JOIN ch ON ch.customer_id = h.customer_id
  LEFT JOIN ph ON ph.product_id = l.product_id AND ph.sell_start_date <= h.order_date
),
reasons AS (
  SELECT h.sales_order_id, list_sort(list_filter([
    CASE WHEN NOT EXISTS (SELECT 1 FROM hl WHERE hl.sales_order_id = h.sales_order_id) THEN 'no_lines' END,
    CASE WHEN EXISTS (SELECT 1 FROM hl WHERE hl.sales_order_id = h.sales_order_id AND hl.product_sk IS NULL)
         THEN 'unresolved_product' END,
    CASE WHEN (SELECT sk FROM ch WHERE ch.customer_id = h.customer_id) IS NULL THEN 'unresolved_customer' END,
    CASE WHEN h.sub_total = 0 THEN 'zero_sub_total' END], lambda x: x IS NOT NULL)) AS reasons
  FROM h
)"""
    if select_rejected:
        return body + "\nSELECT sales_order_id, reasons FROM reasons WHERE len(reasons) > 0\n"
    return body + """,
acc AS (SELECT sales_order_id FROM reasons WHERE len(reasons) = 0),
j AS (
  SELECT hl.*, h.due_date, h.ship_date, h.customer_id, h.status, h.online_order_flag, h.sales_order_number,
         h.purchase_order_number, h.account_number, h.ship_method, h.credit_card_approval_code, h.comment,
         h.shipping_address_line1, h.shipping_address_line2, h.shipping_city, h.shipping_state_province,
         h.shipping_country_region, h.shipping_postal_code,
         CAST(hl.unit_price * (1 - hl.unit_price_discount) * hl.order_qty AS DECIMAL(38,6)) AS line_total,
         CAST(h.sub_total * 10000 AS HUGEINT) AS st, CAST(h.tax_amt * 10000 AS HUGEINT) AS tax,
         CAST(h.freight * 10000 AS HUGEINT) AS fr
  FROM hl JOIN h ON h.sales_order_id = hl.sales_order_id
  WHERE hl.sales_order_id IN (SELECT sales_order_id FROM acc)
), q AS (
  SELECT *, (2 * CAST(line_total * 1000000 AS HUGEINT) * 10000 + st) // (2 * st) AS ratio FROM j
), a AS (
  SELECT *,
    CAST(((ratio * tax + 5000) // 10000 + 50) // 100 AS DECIMAL(19,0)) * 0.0001::DECIMAL(5,4) AS allocated_tax_amt,
    CAST(((ratio * fr + 5000) // 10000 + 50) // 100 AS DECIMAL(19,0)) * 0.0001::DECIMAL(5,4) AS allocated_freight
  FROM q
)
SELECT sales_order_detail_id, sales_order_id, customer_sk, product_sk, order_date, due_date, ship_date,
       customer_id, status, online_order_flag, sales_order_number, purchase_order_number, account_number,
       ship_method, credit_card_approval_code, allocated_tax_amt, allocated_freight, comment,
       shipping_address_line1, shipping_address_line2, shipping_city, shipping_state_province,
       shipping_country_region, shipping_postal_code, product_id, order_qty, unit_price, unit_price_discount,
       line_total, CAST(line_total + allocated_tax_amt + allocated_freight AS DECIMAL(38,6)) AS line_total_due
FROM a
"""


# Reference SQL (DuckDB) of the fact build against first-load histories: one
# version per entity, keyed 1, 2, ... by business key among entities passing
# the staging checks; customers valid from 1900, products from sell start.
SALES_FACT_BUILD_SQL = _fact_sql(False)
FACT_REJECTED_ORDERS_SQL = _fact_sql(True)
