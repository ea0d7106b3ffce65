"""Load jobs: first and incremental history loads, the incremental fact load and
the daily chain. Each job extracts, lands the extract, validates it,
quarantines failures, writes a new table version and commits by appending its
job-log row. A job that fails before the log row leaves the warehouse as it
was; a rerun with a logged run id does nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import loose
from dimforge.functions.timefn import local_wall_clock
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.operators.bitmaps import BITMAPS, id_bitmaps, merge_bitmaps, where_in
from dimforge.operators.quality import staging_violations
from dimforge.plans import changesets as cs
from dimforge.plans import history as hist
from dimforge.plans.dimensions import DIM_PRODUCT
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import (
    SALES_FACT_BUILD_SQL,
    build_facts,
    distinct_lines,
    foreign_key_violations,
    repair_subtotals,
)
from dimforge.plans.history_store import (
    current_path,
    dimension_lookup,
    history_table,
    write_changes,
    write_first_history,
)
from dimforge.plans.source_ops import (
    IN_PROCESS,
    ORDER_PIPELINE,
    ORDERS_TO_EXTRACT_SQL,
    loaded_order_drift,
    loaded_orders,
    orders_to_extract,
    prune_idle_customers,
    ship_orders,
)
from dimforge.plans.warehouse import Warehouse, new_run_id
from dimforge.session import new_run_dir
from dimforge.sources.landing import conform, scan_landed
from dimforge.sources.schemas import (
    FACT_COLUMNS,
    ORDER_HEADER_STAGING_RULES,
    ORDER_LINE_STAGING_RULES,
    SOURCE_SCHEMAS,
)
from dimforge.sources.tables import SourceTables


#: Merges of fact folders are logged under a name of their own.
MERGE_PIPELINE = "sales_orders_merge"


class LoadRefused(RuntimeError):
    """A load that must not run: non-empty target, stale sync position, failed check."""


@dataclass
class LoadResult:
    pipeline: str
    run_id: str
    output: DataFrame | None
    version: int | None = None
    skipped: bool = False
    rows_changed: int = 0
    extras: dict = field(default_factory=dict)


def dimension_initial_load(wh: Warehouse, src: SourceTables, spec: ch.EntitySpec, run_id: str | None = None,
                           now: dt.datetime | None = None) -> LoadResult:
    """First history from the snapshot; refuses when the history already holds rows."""
    run_id = run_id or new_run_id()
    if wh.is_logged(spec.pipeline, run_id):
        return LoadResult(spec.pipeline, run_id, history_table(wh, spec), skipped=True)
    current = history_table(wh, spec)
    if current is not None and not current.isEmpty():
        raise LoadRefused(f"{spec.name} history is not empty; an initial load would duplicate open rows")
    upto = cs.current_version(src.change_log)
    local_now = local_wall_clock(now)
    extract = cs.initial_change_set(src, spec, now, upto=upto)
    landed_path = wh.land(extract, f"{spec.name}_initial", run_id)
    landed = wh.read_table(landed_path, extract.schema)
    accepted, bad = hist.quarantine_split(landed, "ct_key", spec)
    wh.write_table(bad, "quarantine", spec.name, run_id)
    rows = scd.history_from_inserts(accepted, cs.entity_columns(spec)).select(*hist.history_columns(spec))
    out = write_first_history(wh, spec, run_id, rows)
    wh.log_run(spec.pipeline, run_id, upto, local_now, out)
    return LoadResult(spec.pipeline, run_id, history_table(wh, spec), upto)


def bootstrap_from_log(wh: Warehouse, src: SourceTables, spec: ch.EntitySpec, run_id: str | None = None,
                       now: dt.datetime | None = None) -> LoadResult:
    """Adopt an existing job log: store a history consistent with its last sync position.

    The snapshot's entities, less those created after that position (the next
    incremental run inserts them), become the history the next run continues;
    the log row repeats the position, so no change window moves.
    """
    run_id = run_id or new_run_id()
    last = wh.last_run(spec.pipeline)
    since = None if last is None else last["sync_ct_version"]
    upto = cs.current_version(src.change_log)
    rows = hist.bootstrap_history(src, spec, since, upto, now)
    out = write_first_history(wh, spec, run_id, rows)
    stamp = last["sync_timestamp"] if last is not None else local_wall_clock(now)
    wh.log_run(spec.pipeline, run_id, since, stamp, out)
    return LoadResult(spec.pipeline, run_id, history_table(wh, spec), since)


def dimension_incremental_load(wh: Warehouse, src: SourceTables, spec: ch.EntitySpec, run_id: str | None = None,
                               now: dt.datetime | None = None, trimmed_through: int | None = None,
                               upto: int | None = None, after: int | None = None) -> LoadResult:
    """Apply changes since the last sync of ``spec.pipeline`` to its history.

    ``after`` loads all changes of ``src`` above that version instead, also those
    that arrive after a newer one was loaded; the logged position never goes back.

    ``trimmed_through`` is the highest version removed from the change log by
    retention, by default the one stored beside the log; the run fails if its
    sync position is older, since changes would be lost silently.
    """
    run_id = run_id or new_run_id()
    if wh.is_logged(spec.pipeline, run_id):
        return LoadResult(spec.pipeline, run_id, history_table(wh, spec), skipped=True)
    last = wh.last_run(spec.pipeline)
    since = None if last is None else last["sync_ct_version"]
    if trimmed_through is None:
        trimmed_through = src.trimmed_through()
    if trimmed_through is not None and (since is None or since < trimmed_through):
        raise LoadRefused(f"{spec.pipeline} position {since} predates the retained change log ({trimmed_through})")
    if upto is None:
        upto = cs.current_version(src.change_log)
    if after is not None:
        since, upto = after, max(upto, since or upto)
    local_now = local_wall_clock(now)
    if current_path(wh, spec) is None:
        raise LoadRefused(f"{spec.name} has no history yet; run the initial load or bootstrap first")
    extract = cs.change_set(src, spec, since, upto, local_now)
    landed_path, changed = wh.land_counted(extract, f"{spec.name}_changes", run_id)
    if not changed:
        wh.log_run(spec.pipeline, run_id, upto, local_now, current_path(wh, spec))
        return LoadResult(spec.pipeline, run_id, history_table(wh, spec), upto, skipped=True)
    landed = wh.read_table(landed_path, extract.schema)
    accepted, bad = hist.quarantine_split(landed, "ct_key", spec, only_ops=("I", "U"))
    wh.write_table(bad, "quarantine", spec.name, run_id)
    out = write_changes(wh, spec, run_id, accepted)
    wh.log_run(spec.pipeline, run_id, upto, local_now, out)
    return LoadResult(spec.pipeline, run_id, history_table(wh, spec), upto, extras={"changes": accepted})


# ---------------------------------------------------------------------------
# Fact load
# ---------------------------------------------------------------------------


def order_bitmaps_path(fact_path: str) -> str:
    """Where a run keeps the bitmaps of the orders in its fact folder."""
    folder, run = fact_path.rsplit("/fact/", 1)
    return f"{folder}/fact_orders/{run}"


def write_fact(wh: Warehouse, facts: DataFrame, name: str) -> str:
    """Store fact rows with the bitmaps of their order ids; returns the fact folder."""
    out = wh.write_table(facts, "fact", name)
    ids = id_bitmaps(wh.read_table(out, facts.schema), "sales_order_id")
    ids.write.mode("errorifexists").parquet(order_bitmaps_path(out))
    return out


def loaded_order_ids(wh: Warehouse, src: SourceTables) -> DataFrame:
    """Orders of the source that the fact holds: those in the bitmaps of committed
    runs, plus those shipped by the last order sync of runs that predate this
    warehouse. The fact itself is not read."""
    legacy = [r for r in wh.inherited_runs(ORDER_PIPELINE) if r["sync_timestamp"] is not None]
    last = max(legacy, key=lambda r: (r["sync_timestamp"], r["pipeline_run_id"] or "")) if legacy else None
    earlier = loaded_orders(src.order_header, last["sync_timestamp"] if last is not None else None)
    runs = [order_bitmaps_path(p) for p in fact_folders(wh)]
    if not runs:
        return earlier.distinct()
    known = merge_bitmaps(wh.spark.read.schema(BITMAPS).parquet(*runs))
    return where_in(src.order_header.select("sales_order_id"), "sales_order_id", known).unionByName(earlier).distinct()


def fact_incremental_load(wh: Warehouse, src: SourceTables, customer_history: DataFrame,
                          product_history: DataFrame, run_id: str | None = None,
                          now: dt.datetime | None = None, strict_staging: bool = False,
                          loaded: DataFrame | None = None) -> LoadResult:
    """Load shipped orders not yet in the fact; a rerun adds nothing.

    ``loaded`` names the orders already in the fact, by default those that the
    warehouse and its job log tell of.

    Headers and lines of the work list are extracted with semi joins, landed,
    read back with the staging types and checked. Staging-rule violations are
    written as a report; with ``strict_staging`` they also reject their orders.
    Orders breaking a fact rule (no line, zero subtotal, unresolved key) are
    rejected whole with their reasons and stay on the work list. Loaded orders
    that are no longer shipped are written as a drift report.
    """
    run_id = run_id or new_run_id()
    local_now = local_wall_clock(now)
    if wh.is_logged(ORDER_PIPELINE, run_id):
        return LoadResult(ORDER_PIPELINE, run_id, None, skipped=True)
    loaded = loaded_order_ids(wh, src) if loaded is None else loaded
    work = orders_to_extract(src.order_header, loaded)
    drift = loaded_order_drift(src.order_header, loaded)
    drift = wh.read_table(wh.write_table(drift, "drift", "sales_orders", run_id), drift.schema)
    heads = order_header_entity(src).join(work, "sales_order_id", "left_semi")
    lines = distinct_lines(src.order_line).join(work, "sales_order_id", "left_semi")
    head_path, orders = wh.land_counted(heads, "order_headers", run_id)
    line_path = wh.land(lines, "order_lines", run_id)
    heads = wh.read_table(head_path, heads.schema)
    lines = conform(scan_landed(wh.spark, line_path), SOURCE_SCHEMAS["order_line"])
    if not orders:
        wh.log_run(ORDER_PIPELINE, run_id, None, local_now, None)
        return LoadResult(ORDER_PIPELINE, run_id, None, skipped=True, extras={"drift": drift})
    bad_heads = staging_violations(heads, ORDER_HEADER_STAGING_RULES, "sales_order_id")
    bad_lines = staging_violations(lines, ORDER_LINE_STAGING_RULES, "sales_order_detail_id")
    staged = (
        bad_heads.select("sales_order_id", F.col("violations").alias("reasons"))
        .unionByName(
            lines.join(bad_lines, "sales_order_detail_id", "left_semi")
            .select("sales_order_id", F.array(F.lit("invalid_line")).alias("reasons"))
        )
    )
    wh.write_table(staged, "quarantine", "sales_orders", run_id)
    build = build_facts(heads, lines, customer_history, product_history)
    rejected = build.rejected.unionByName(staged) if strict_staging else build.rejected
    rejected = rejected.groupBy("sales_order_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons")
    )
    facts = build.facts
    if strict_staging:
        facts = facts.join(rejected.select("sales_order_id"), "sales_order_id", "left_anti")
    facts = facts.select(*FACT_COLUMNS)
    rejected = wh.read_table(wh.write_table(rejected, "rejects", "sales_orders", run_id), rejected.schema)
    # The stored rows are checked, so that they are built once; readers see them only when the run is logged.
    out = write_fact(wh, facts, f"run_id={run_id}")
    if not foreign_key_violations(wh.read_table(out, facts.schema), customer_history, product_history).isEmpty():
        raise LoadRefused("fact rows would reference surrogate keys missing from the histories")
    wh.log_run(ORDER_PIPELINE, run_id, None, local_now, out)
    return LoadResult(ORDER_PIPELINE, run_id, wh.read_table(out),
                      extras={"drift": drift, "rejected": rejected, "staging_violations": staged})


def fact_folders(wh: Warehouse) -> list[str]:
    """The folders that make up the fact: those of committed loads and merges, less what a merge replaced."""
    merges = wh.committed_outputs(MERGE_PIPELINE)
    folders = {*wh.committed_outputs(ORDER_PIPELINE), *merges}
    if merges:
        replaced = wh.spark.read.schema("folder string").parquet(*(f"{p}-replaces" for p in merges))
        folders -= {r[0] for r in replaced.collect()}  # a row per load
    return sorted(folders)


def fact_table(wh: Warehouse) -> DataFrame | None:
    paths = fact_folders(wh)
    if not paths:
        return None
    return wh.spark.read.parquet(*paths)


def write_replacement(wh: Warehouse, facts: DataFrame, folders: list[str], name: str) -> str:
    """Store fact rows, sorted by order date, that replace those of some fact folders with the same orders.

    Readers turn to them once the folder returned is logged as an output of ``MERGE_PIPELINE``.
    """
    keys = ["order_date", "sales_order_detail_id"]
    out = wh.write_table(facts.repartitionByRange(*keys).sortWithinPartitions(*keys), "fact", name)
    known = wh.spark.read.schema(BITMAPS).parquet(*map(order_bitmaps_path, folders))
    merge_bitmaps(known).write.mode("errorifexists").parquet(order_bitmaps_path(out))
    wh.spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.parquet(f"{out}-replaces")
    return out


def merge_fact_runs(wh: Warehouse, run_id: str | None = None, now: dt.datetime | None = None) -> LoadResult:
    """Merge the folders of all fact loads into one, sorted by order date, so that reads open few files.

    The job-log row of the merge makes readers turn from the old folders to the
    new one at once. The old ones stay for readers that have opened them. The merge
    has a pipeline name of its own, so the order load's position does not move,
    and takes over the bitmaps that tell which orders are loaded. With fewer than
    two folders there is nothing to merge. ``extras["replaced"]`` lists the folders merged.
    """
    run_id, folders = run_id or new_run_id(), fact_folders(wh)
    if wh.is_logged(MERGE_PIPELINE, run_id) or len(folders) < 2:
        return LoadResult(MERGE_PIPELINE, run_id, fact_table(wh), skipped=True, extras={"replaced": []})
    facts = wh.spark.read.parquet(*folders)
    out = write_replacement(wh, facts, folders, f"merged-{run_id}")
    wh.log_run(MERGE_PIPELINE, run_id, None, local_wall_clock(now), out)
    return LoadResult(MERGE_PIPELINE, run_id, wh.read_table(out, facts.schema), extras={"replaced": folders})


def merged_months(wh: Warehouse, merge: LoadResult) -> DataFrame:
    """Per order month: how many loads were merged, and the merged fact's rows and total."""
    month = F.trunc("order_date", "month").alias("order_month")
    old = wh.spark.read.parquet(*merge.extras["replaced"]).select(
        month, F.regexp_extract(F.input_file_name(), "/fact/([^/]+)/", 1).alias("run")).distinct()
    new = merge.output.groupBy(month).agg(F.count("*").alias("fact_rows"),
                                          F.sum("line_total_due").cast("decimal(38,6)").alias("line_total_due"))
    return old.groupBy("order_month").agg(F.count("*").alias("merged_runs")).join(new, "order_month")


# ---------------------------------------------------------------------------
# Chains and source preparation
# ---------------------------------------------------------------------------


def daily_run(wh: Warehouse, src: SourceTables, now: dt.datetime | None = None) -> list[LoadResult]:
    """Customer load, product load, then fact load; the first failure stops the chain."""
    results = []
    for spec in (cs.CUSTOMER, cs.PRODUCT):
        if current_path(wh, spec) is None:
            results.append(bootstrap_from_log(wh, src, spec, now=now))
        results.append(dimension_incremental_load(wh, src, spec, now=now))
    cust = history_table(wh, cs.CUSTOMER)
    prod = history_table(wh, cs.PRODUCT)
    results.append(fact_incremental_load(wh, src, cust, prod, now=now))
    return results


def ship_and_load_orders(wh: Warehouse, src: SourceTables, customer_history: DataFrame, product_history: DataFrame,
                         ship_time: dt.datetime, now: dt.datetime | None = None) -> DataFrame:
    """Ship all orders in process at ``ship_time`` and run the next fact load on the changed headers.

    Which orders count as loaded is judged before the change: a ship time earlier
    than the last load must not hide the orders shipped here. Returns a row for
    each of them with its number of fact rows and their total, 0 if rejected.
    """
    in_process = src.order_header.where(F.col("status") == IN_PROCESS).select("sales_order_id")
    loaded = loaded_order_ids(wh, src).join(in_process, "sales_order_id", "left_anti")
    headers = ship_orders(src.order_header, ship_time)
    headers = wh.read_table(wh.write_table(headers, "source", "order_header"), headers.schema)
    result = fact_incremental_load(wh, src.with_tables(order_header=headers), customer_history, product_history,
                                   now=now, loaded=loaded)
    zero = F.lit(0)
    if result.output is None:
        return in_process.select("sales_order_id", F.lit(False).alias("loaded"), zero.cast("bigint").alias("line_count"),
                                 zero.cast("decimal(38,6)").alias("line_total_due"))
    lines = result.output.groupBy("sales_order_id").agg(F.count("*").alias("n"), F.sum("line_total_due").alias("due"))
    return in_process.join(lines, "sales_order_id", "left").select(
        "sales_order_id", F.col("n").isNotNull().alias("loaded"), F.coalesce("n", zero).cast("bigint").alias("line_count"),
        F.coalesce("due", zero).cast("decimal(38,6)").alias("line_total_due"))


def source_data_setup(spark: SparkSession, src: SourceTables, out_root: str) -> DataFrame:
    """Repair order subtotals from lines, prune customers without orders and their links.

    Writes the three rewritten tables under ``out_root`` and returns one row of
    counts: headers whose subtotal changed, customers and links removed.
    """
    repaired = repair_subtotals(src.order_header, src.order_line)
    customers, links = prune_idle_customers(src.shop_customer, src.customer_address_link, src.order_header)
    repaired.write.mode("errorifexists").parquet(f"{out_root}/order_header.parquet")
    customers.write.mode("errorifexists").parquet(f"{out_root}/shop_customer.parquet")
    links.write.mode("errorifexists").parquet(f"{out_root}/customer_address_link.parquet")
    new_heads = spark.read.parquet(f"{out_root}/order_header.parquet").select("sales_order_id", F.col("sub_total").alias("_new"))
    changed = src.order_header.join(new_heads, "sales_order_id").where(~F.col("sub_total").eqNullSafe(F.col("_new")))
    counts = (
        changed.select(F.lit("repaired_orders").alias("_t"))
        .unionByName(src.shop_customer.join(customers, "customer_id", "left_anti").select(F.lit("pruned_customers").alias("_t")))
        .unionByName(src.customer_address_link.join(
            spark.read.parquet(f"{out_root}/customer_address_link.parquet"), ["customer_id", "address_id"], "left_anti"
        ).select(F.lit("pruned_links").alias("_t")))
    )
    names = ["repaired_orders", "pruned_customers", "pruned_links"]
    return counts.agg(*[F.count_if(F.col("_t") == n).cast("bigint").alias(n) for n in names])


# ---------------------------------------------------------------------------
# Queries over a source folder: each runs its job in a fresh warehouse folder
# under the session's shared folder and returns what the job wrote.
# ---------------------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession, src: SourceTables, continue_log: bool) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"), src.sync_log if continue_log else None)


def customer_history_initial_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return dimension_initial_load(_fresh_warehouse(spark, src, False), src, cs.CUSTOMER).output


def product_history_initial_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return dimension_initial_load(_fresh_warehouse(spark, src, False), src, cs.PRODUCT).output


def _incremental(spark: SparkSession, source_dir: str, spec: ch.EntitySpec) -> DataFrame:
    src = SourceTables(spark, source_dir)
    wh = _fresh_warehouse(spark, src, True)
    bootstrap_from_log(wh, src, spec)
    return dimension_incremental_load(wh, src, spec).output


def customer_history_incremental_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir, cs.CUSTOMER)


def product_history_incremental_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _incremental(spark, source_dir, cs.PRODUCT)


def dimension_lookup_query(spark: SparkSession, source_dir: str, product_ids: Iterable[int] = range(700, 710),
                           model_ids: Iterable[int] = range(1, 21)) -> DataFrame:
    """All versions of some products, named by their ids or by their models, as the product dimension shows them."""
    src = SourceTables(spark, source_dir)
    wh = _fresh_warehouse(spark, src, True)
    bootstrap_from_log(wh, src, cs.PRODUCT)
    dimension_incremental_load(wh, src, cs.PRODUCT)
    models = src.product_model.where(F.col("product_model_id").isin(*model_ids)).select(loose("name")).collect()
    found = dimension_lookup(wh, cs.PRODUCT, DIM_PRODUCT, list(product_ids), loose("last.product_model").isin(*(r[0] for r in models)))
    return found.select("surrogate_key", "product_id", "name", "product_model", "list_price", scd.EFF, scd.EXP, scd.CUR, scd.DELETED)


def sales_fact_incremental_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    wh = _fresh_warehouse(spark, src, True)
    cust = hist.initial_history(src, cs.CUSTOMER)
    prod = hist.initial_history(src, cs.PRODUCT)
    result = fact_incremental_load(wh, src, cust, prod)
    if result.output is None:
        return spark.createDataFrame([], build_facts(order_header_entity(src), src.order_line, cust, prod).facts.schema)
    return result.output


def ship_and_load_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship the orders in process at the end of 2024 and load them; returns what became of each."""
    src = SourceTables(spark, source_dir)
    wh = _fresh_warehouse(spark, src, True)
    return ship_and_load_orders(wh, src, hist.initial_history(src, cs.CUSTOMER), hist.initial_history(src, cs.PRODUCT),
                                dt.datetime(2024, 12, 31, 18))


def warehouse_daily_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily chain in a fresh warehouse continuing the given job log; returns the log rows it appended."""
    src = SourceTables(spark, source_dir)
    wh = _fresh_warehouse(spark, src, True)
    results = daily_run(wh, src)
    ids = [r.run_id for r in results]
    return wh.job_log().where(F.col("pipeline_run_id").isin(ids))


def source_data_setup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return source_data_setup(spark, src, new_run_dir(spark, "source-setup"))


# Reference SQL (DuckDB): fact rows of the orders not loaded yet, against first-load histories.
SALES_FACT_INCREMENTAL_LOAD_SQL = "SELECT * FROM (" + SALES_FACT_BUILD_SQL + ") WHERE sales_order_id IN (" + ORDERS_TO_EXTRACT_SQL + ")"

# Reference SQL (DuckDB) for the orders shipped at the end of 2024 and what the fact load made of them.
SHIP_AND_LOAD_ORDERS_SQL = """
WITH order_header AS (
  SELECT * REPLACE (
    CASE WHEN status = 1 THEN 5 ELSE status END AS status,
    CASE WHEN status = 1 THEN TIMESTAMP '2024-12-31 18:00:00' ELSE ship_date END AS ship_date,
    CASE WHEN status = 1 THEN TIMESTAMP '2025-01-07 18:00:00' ELSE due_date END AS due_date)
  FROM main.order_header
), f AS (SELECT * FROM (""" + SALES_FACT_BUILD_SQL + """))
SELECT h.sales_order_id, count(f.sales_order_id) > 0 AS loaded, count(f.sales_order_id) AS line_count,
       coalesce(sum(f.line_total_due), 0) AS line_total_due
FROM main.order_header h LEFT JOIN f ON f.sales_order_id = h.sales_order_id
WHERE h.status = 1 GROUP BY h.sales_order_id
"""
