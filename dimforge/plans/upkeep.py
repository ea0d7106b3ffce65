"""Upkeep of a loaded warehouse: merging versions that do not differ, erasing personal
data, loading orders that lack a dimension row, and taking back sales that were unshipped.

Stored files never change. Each job writes what replaces or completes them and
commits all of it with job-log rows written at once, so readers see all or nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.timefn import local_wall_clock
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.plans import changesets as cs
from dimforge.plans import history_store, jobs
from dimforge.plans.entities import order_header_entity
from dimforge.plans.facts import SHIPPED, build_facts, distinct_lines, foreign_key_violations, point_in_time_keys
from dimforge.plans.history import history_columns, staging_rules
from dimforge.plans.source_ops import ORDER_PIPELINE, customers_without_orders
from dimforge.plans.warehouse import Warehouse, new_run_id
from dimforge.session import materialize, new_run_dir
from dimforge.sources.tables import SourceTables

SPECS = {"customer": cs.CUSTOMER, "product": cs.PRODUCT}
#: Reversal rows are stored beside the fact and logged under a name of their own.
REVERSAL_PIPELINE = "sales_reversals"
#: What a required text of an erased or unknown entity says.
UNKNOWN = "Not Available"
#: Columns of a customer that are personal data; the history requires those with a value here.
PERSONAL = {"title": None, "first_name": UNKNOWN, "middle_name": None, "last_name": UNKNOWN, "suffix": None,
            "email_address": None, "phone": None}
NEGATED = {"order_qty": "int", "line_total": "decimal(38,6)", "allocated_tax_amt": "decimal(19,4)",
           "allocated_freight": "decimal(19,4)", "line_total_due": "decimal(38,6)"}


def _same_position(wh: Warehouse, spec: ch.EntitySpec, run_id: str, path: str) -> tuple:
    """A job-log row for a new history folder that leaves the sync position where it is."""
    last = wh.last_run(spec.pipeline)
    return spec.pipeline, run_id, last["sync_ct_version"], last["sync_timestamp"], path


# ---------------------------------------------------------------------------
# Versions that do not differ
# ---------------------------------------------------------------------------


def unchanged_versions(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Versions that only continue the one before: business_id, removed_key, kept_key and the span's new end and flag.

    A version continues the one before it, by effective date and surrogate key, if
    it starts when that one ends and no column differs (NULL equals NULL). The
    first version of such a chain is kept and takes the end of the last one.
    An entity has at most one version per load, which bounds the rows of a window.
    """
    order = Window.partitionBy(key).orderBy(scd.EFF, scd.SK)
    values = F.struct(*columns)
    continues = (F.lag(scd.EXP).over(order) == F.col(scd.EFF)) & F.lag(values).over(order).eqNullSafe(values)
    starts = history.withColumn("_start", F.when(~F.coalesce(continues, F.lit(False)), F.col(scd.SK)))
    kept = starts.select(key, scd.SK, scd.EFF, scd.EXP, scd.CUR,
                         F.last("_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("kept_key"))
    chain = Window.partitionBy(key, "kept_key").orderBy(F.desc(scd.EFF), F.desc(scd.SK))
    ends = F.first(F.struct(scd.EXP, scd.CUR)).over(chain)
    return kept.where(F.col("kept_key") != F.col(scd.SK)).withColumn("_end", ends).select(
        F.col(key).cast("bigint").alias("business_id"), F.col(scd.SK).alias("removed_key"), "kept_key",
        F.col(f"_end.{scd.EXP}").alias(scd.EXP), F.col(f"_end.{scd.CUR}").alias(scd.CUR))


def merged_history(history: DataFrame, removed: DataFrame) -> DataFrame:
    """``history`` without the removed versions, the kept ones reaching to the end of their chain."""
    ends = removed.groupBy(F.col("kept_key").alias(scd.SK)).agg(F.first(scd.EXP).alias("_exp"), F.first(scd.CUR).alias("_cur"))
    rows = history.join(removed.select(F.col("removed_key").alias(scd.SK)), scd.SK, "left_anti").join(ends, scd.SK, "left")
    return rows.withColumns({scd.EXP: F.coalesce("_exp", scd.EXP), scd.CUR: F.coalesce("_cur", scd.CUR)}).select(*history.columns)


def _with_kept_keys(facts: DataFrame, removed: dict[str, DataFrame]) -> DataFrame:
    out = facts
    for name, rows in removed.items():
        new = rows.select(F.col("removed_key").alias(f"{name}_sk"), F.col("kept_key").alias(f"_{name}"))
        out = out.join(new, f"{name}_sk", "left").withColumn(f"{name}_sk", F.coalesce(f"_{name}", f"{name}_sk"))
    return out.select(*facts.columns)


def merge_unchanged_versions(wh: Warehouse, run_id: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Merge versions that do not differ in both histories and point the facts at those that stay.

    Only fact folders with rows of removed versions are rewritten. Returns a row per
    removed version; a second run finds none.
    """
    run_id, removed, merged, log = run_id or new_run_id(), {}, {}, []
    for name, spec in SPECS.items():
        history = history_store.history_table(wh, spec)
        found = unchanged_versions(history, spec.key, cs.entity_columns(spec))
        removed[name] = wh.read_table(wh.write_table(found, "merged_versions", name, run_id), found.schema)
        merged[name] = history
        if not removed[name].isEmpty():
            path = history_store.rewrite_history(wh, spec, run_id, merged_history(history, removed[name]))
            merged[name] = wh.read_table(f"{path}/closed").unionByName(history_store.BucketedTable.open(wh.spark, f"{path}/open").rows())
            log.append(_same_position(wh, spec, run_id, path))
    if folders := jobs.fact_folders(wh):
        facts = wh.spark.read.parquet(*folders)
        run = F.regexp_extract(F.input_file_name(), "/fact/([^/]+)/", 1).alias("run")
        keys = facts.select(run, "customer_sk", "product_sk")
        stale = [keys.join(rows.select(F.col("removed_key").alias(f"{name}_sk")), f"{name}_sk", "left_semi").select("run")
                 for name, rows in removed.items()]
        names = {r[0] for r in stale[0].union(stale[1]).distinct().collect()}  # a row per load
        folders = [f for f in folders if f.rsplit("/", 1)[1] in names]
    if folders:
        facts = _with_kept_keys(wh.spark.read.parquet(*folders), removed)
        out = jobs.write_replacement(wh, facts, folders, f"rekeyed-{run_id}")
        if not foreign_key_violations(wh.read_table(out, facts.schema), merged["customer"], merged["product"]).isEmpty():
            raise jobs.LoadRefused("fact rows would reference versions that the merged histories lack")
        log.append((jobs.MERGE_PIPELINE, run_id, None, local_wall_clock(now), out))
    if log:
        wh.log_runs(log)
    rows = [r.select(F.lit(n).alias("entity"), "business_id", "removed_key", "kept_key", scd.EXP) for n, r in removed.items()]
    return rows[0].unionByName(rows[1])


# ---------------------------------------------------------------------------
# Personal data
# ---------------------------------------------------------------------------


def without_personal_data(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with the personal data of some customers (customer_id) replaced; all else stays, also NULL ids."""
    marked = rows.join(customers.select("customer_id").distinct().withColumn("_erase", F.lit(True)), "customer_id", "left")
    new = {c: F.when(F.col("_erase"), F.lit(v)).otherwise(F.col(c)).cast(rows.schema[c].dataType) for c, v in PERSONAL.items()}
    return marked.withColumns(new).select(*rows.columns)


def erase_customers(wh: Warehouse, customers: DataFrame, run_id: str | None = None) -> jobs.LoadResult:
    """Erase the personal data of some customers (customer_id) from every version of the customer history.

    Surrogate keys, dates and the number of rows stay. No read of the warehouse
    shows the old values any more, but files of earlier runs still hold them:
    ``extras["superseded"]`` lists the folders of history and landed extracts that
    whoever owns the storage must delete. No later load needs them.
    """
    run_id, spec = run_id or new_run_id(), cs.CUSTOMER
    if wh.is_logged(spec.pipeline, run_id):
        return jobs.LoadResult(spec.pipeline, run_id, history_store.history_table(wh, spec), skipped=True)
    old = wh.committed_outputs(spec.pipeline)
    landed = [wh.path("landing", f"{spec.name}_{feed}") for feed in ("initial", "changes", "snapshot")]
    path = history_store.rewrite_history(wh, spec, run_id, without_personal_data(history_store.history_table(wh, spec), customers))
    wh.log_runs([_same_position(wh, spec, run_id, path)])
    return jobs.LoadResult(spec.pipeline, run_id, history_store.history_table(wh, spec), extras={"superseded": old + landed})


# ---------------------------------------------------------------------------
# Orders without a dimension row
# ---------------------------------------------------------------------------


def _placeholder(field: T.StructField, required: bool) -> Column:
    if not required:
        value = F.lit(None)
    elif isinstance(field.dataType, T.StringType):
        value = F.lit(UNKNOWN)
    elif isinstance(field.dataType, T.BooleanType):
        value = F.lit(False)
    elif isinstance(field.dataType, T.TimestampNTZType):
        value = F.col(scd.EFF)
    else:
        value = F.lit(0)
    return value.cast(field.dataType).alias(field.name)


def placeholder_versions(keys: DataFrame, history: DataFrame, spec: ch.EntitySpec, sk: str, last_key: int) -> DataFrame:
    """One version for each entity that some order line (in ``keys``) finds no version of.

    It is valid from the first to the last order date that needs it, and closed, so
    that loads leave it alone. It never hides another version: at its start none is
    valid, so any that is valid later starts later and is preferred.
    """
    needed = keys.where(F.col(sk).isNull()).groupBy(spec.key).agg(F.min("order_date").alias(scd.EFF), F.max("order_date").alias(scd.EXP))
    rows = scd.assign_surrogate_keys(materialize(needed), spec.key, last_key).withColumn(scd.CUR, F.lit(False))
    given, required = {scd.SK, scd.EFF, scd.EXP, scd.CUR, spec.key}, staging_rules(spec).not_null
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in given else _placeholder(f, f.name in required)
                         for f in history.select(*history_columns(spec)).schema])


def rescue_rejected_orders(wh: Warehouse, src: SourceTables, rejected: DataFrame, run_id: str | None = None,
                           now: dt.datetime | None = None) -> jobs.LoadResult:
    """Load orders that the fact load rejected only for want of a customer or product version.

    ``rejected`` has the sales_order_id and reasons of rejected orders. What lacks a
    version gets a placeholder; orders without lines or with a zero subtotal stay
    rejected (``extras["still_rejected"]``). Result rows are fact rows with
    ``customer_inferred`` and ``product_inferred``.
    """
    run_id = run_id or new_run_id()
    hopeless = F.arrays_overlap("reasons", F.array(F.lit("no_lines"), F.lit("zero_sub_total")))
    orders = rejected.where(~hopeless).select("sales_order_id")
    heads = materialize(order_header_entity(src).join(orders, "sales_order_id", "left_semi"))
    lines = materialize(distinct_lines(src.order_line).join(orders, "sales_order_id", "left_semi"))
    known = {name: history_store.history_table(wh, spec) for name, spec in SPECS.items()}
    keys = materialize(point_in_time_keys(heads, lines, known["customer"], known["product"]))
    log, last, full = [], {}, {}
    for name, spec in SPECS.items():
        last[name] = history_store.open_part(wh, spec).numbers.get(history_store.LAST_KEY) or 0
        added = materialize(placeholder_versions(keys, known[name], spec, f"{name}_sk", last[name]))
        full[name] = known[name].unionByName(added)
        if not added.isEmpty():
            log.append(_same_position(wh, spec, run_id, history_store.add_closed_versions(wh, spec, run_id, added)))
    built = build_facts(heads, lines, full["customer"], full["product"])
    out = jobs.write_fact(wh, built.facts, f"run_id={run_id}")
    # The order load's position stays as well: orders shipped meanwhile are still to be loaded.
    position = wh.last_run(ORDER_PIPELINE)
    at = position["sync_timestamp"] if position is not None else local_wall_clock(now)
    wh.log_runs([*log, (ORDER_PIPELINE, run_id, None, at, out)])
    inferred = {f"{name}_inferred": F.col(f"{name}_sk") > last[name] for name in SPECS}
    return jobs.LoadResult(ORDER_PIPELINE, run_id, wh.read_table(out, built.facts.schema).withColumns(inferred),
                           extras={"still_rejected": rejected.where(hopeless)})


# ---------------------------------------------------------------------------
# Orders that left shipped after loading
# ---------------------------------------------------------------------------


def reversal_rows(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """The fact rows of orders that are no longer shipped, with their present status and all amounts negated."""
    left = headers.where(F.col("status") != SHIPPED).select("sales_order_id", F.col("status").cast("tinyint").alias("status"))
    return facts.drop("status").join(left, "sales_order_id").select(
        "sales_order_detail_id", "sales_order_id", "customer_sk", "product_sk", "order_date", "status",
        *[(-F.col(c).cast(kind)).cast(kind).alias(c) for c, kind in NEGATED.items()])


def reverse_unshipped_sales(wh: Warehouse, src: SourceTables, run_id: str | None = None,
                            now: dt.datetime | None = None) -> DataFrame:
    """Take sales of orders that left shipped after loading out of the totals, by rows stored beside the fact.

    Fact and reversal rows of such an order sum to zero. What an earlier run
    reversed is left out, so a second run returns no row. An order that is shipped
    again stays reversed. Returns the new rows.
    """
    run_id = run_id or new_run_id()
    rows = reversal_rows(jobs.fact_table(wh), src.order_header)
    if earlier := wh.committed_outputs(REVERSAL_PIPELINE):
        done = wh.spark.read.schema(rows.schema).parquet(*earlier).select("sales_order_detail_id")
        rows = rows.join(done, "sales_order_detail_id", "left_anti")
    out = wh.write_table(rows, "fact_reversals", run_id)
    wh.log_run(REVERSAL_PIPELINE, run_id, None, local_wall_clock(now), out)
    return wh.read_table(out, rows.schema)


# ---------------------------------------------------------------------------
# Queries over a source folder: each loads a warehouse of its own first
# ---------------------------------------------------------------------------


def merge_unchanged_versions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge versions after the next loads of both histories and of all shipped orders; returns the removed versions."""
    src = SourceTables(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "merged-versions"), src.sync_log)
    for spec in SPECS.values():
        jobs.bootstrap_from_log(wh, src, spec)
        jobs.dimension_incremental_load(wh, src, spec)
    none = src.order_header.select("sales_order_id").limit(0)
    jobs.fact_incremental_load(wh, src, history_store.history_table(wh, cs.CUSTOMER), history_store.history_table(wh, cs.PRODUCT), loaded=none)
    return merge_unchanged_versions(wh)


def erase_idle_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history after its next load, without the personal data of customers who never ordered."""
    src = SourceTables(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "erased-customers"), src.sync_log)
    jobs.bootstrap_from_log(wh, src, cs.CUSTOMER)
    jobs.dimension_incremental_load(wh, src, cs.CUSTOMER)
    return erase_customers(wh, customers_without_orders(src.shop_customer, src.order_header)).output


def rescue_rejected_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all shipped orders into a new warehouse, then those rejected for a missing version; returns the latter's lines."""
    src = SourceTables(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "rescued-orders"))
    customers, products = (jobs.dimension_initial_load(wh, src, spec).output for spec in SPECS.values())
    rejected = jobs.fact_incremental_load(wh, src, customers, products).extras.get("rejected")
    if rejected is None:  # no order is shipped
        rejected = spark.createDataFrame([], "sales_order_id bigint, reasons array<string>")
    return rescue_rejected_orders(wh, src, rejected).output.select(
        "sales_order_detail_id", "sales_order_id", "customer_sk", "customer_inferred", "product_sk", "product_inferred",
        "line_total", "allocated_tax_amt", "allocated_freight", "line_total_due")
