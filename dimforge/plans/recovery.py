"""Jobs that mend a warehouse: facts on outdated keys, and histories whose change log was trimmed too far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timefn import local_wall_clock, ntz_lit
from dimforge.operators import changes as ch
from dimforge.operators.quality import staging_violations
from dimforge.plans import changesets as cs
from dimforge.plans import history as hist
from dimforge.plans import history_store, jobs
from dimforge.plans.facts import fact_build_from_snapshot, foreign_key_violations, point_in_time_keys
from dimforge.plans.source_ops import prune_idle_customers, reprice_model
from dimforge.plans.warehouse import Warehouse, new_run_id
from dimforge.session import materialize, new_run_dir, store
from dimforge.sources.tables import SourceTables


def key_corrections(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows whose surrogate keys are not those that ``keys`` now gives their lines.

    An order with a line that resolves to no version any more is withdrawn whole,
    as it would be rejected today; rows of other orders are rekeyed. Rows with
    both keys right are left out.
    """
    unresolved = keys.where("customer_sk IS NULL OR product_sk IS NULL").select("sales_order_id").distinct()
    old = facts.select("sales_order_detail_id", "sales_order_id", F.col("customer_sk").alias("old_customer_sk"),
                       F.col("product_sk").alias("old_product_sk"))
    new = keys.select("sales_order_detail_id", F.col("customer_sk").alias("new_customer_sk"),
                      F.col("product_sk").alias("new_product_sk"))
    both = old.join(new, "sales_order_detail_id").join(
        unresolved.withColumn("withdrawn", F.lit(True)), "sales_order_id", "left")
    moved = (F.col("old_customer_sk") != F.col("new_customer_sk")) | (F.col("old_product_sk") != F.col("new_product_sk"))
    action = F.when(F.col("withdrawn"), "withdrawn").when(moved, "rekeyed")
    return both.withColumn("action", action).where("action IS NOT NULL").select(
        "sales_order_detail_id", "sales_order_id", "action", "old_customer_sk", "new_customer_sk",
        "old_product_sk", "new_product_sk")


def corrected_facts(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """``facts`` without withdrawn orders and with the new keys; no other column changes."""
    change = corrections.select("sales_order_detail_id", "action", "new_customer_sk", "new_product_sk")
    new = {c: F.coalesce(f"new_{c}", c) for c in ("customer_sk", "product_sk")}
    return (facts.join(change, "sales_order_detail_id", "left").where("action IS NULL OR action <> 'withdrawn'")
            .withColumns(new).select(*facts.columns))


def snapshot_differences(open_rows: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What turns the open versions into ``current``: ct_key, ct_operation, the current values and changed_columns.

    NULL equals NULL and texts are compared exactly. Rows without a key are left out.
    """
    row = F.struct(*columns)
    old = open_rows.select(F.col(key).alias("ct_key"), row.alias("old"))
    new = current.where(F.col(key).isNotNull()).select(F.col(key).alias("ct_key"), row.alias("new"))
    # Whole rows are compared first: a filter on every single column takes Catalyst minutes to plan.
    both = (old.unionByName(new, allowMissingColumns=True).groupBy("ct_key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new"))))
    operation = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").otherwise("U")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    # changed_columns comes last: for each value selected after it, Catalyst would double what it infers from its expression.
    return both.select("ct_key", operation.alias("ct_operation"), "new.*", F.when(operation == "U", differing).alias("changed_columns"))


def dimension_resync(wh: Warehouse, src: SourceTables, spec: ch.EntitySpec, run_id: str | None = None,
                     now: dt.datetime | None = None) -> jobs.LoadResult:
    """Bring a history up to date without the change log, by comparing the source with the open versions.

    Entities that fail the staging checks are quarantined and keep their version.
    The log row takes the current highest version, from which incremental loads
    go on. ``extras["differences"]`` holds what was loaded.
    """
    run_id = run_id or new_run_id()
    if wh.is_logged(spec.pipeline, run_id):
        return jobs.LoadResult(spec.pipeline, run_id, history_store.history_table(wh, spec), skipped=True)
    parts = history_store.history_parts(wh, spec)
    if parts is None:
        raise jobs.LoadRefused(f"{spec.name} has no history to compare with; run the initial load")
    open_rows, _ = parts
    # The version is read before the tables: what changes meanwhile is loaded again, not missed.
    upto, at = cs.current_version(src.change_log), local_wall_clock(now)
    entity = cs.entity_view(src, spec)
    current = wh.read_table(wh.land(entity, f"{spec.name}_snapshot", run_id), entity.schema)
    bad = staging_violations(current, hist.staging_rules(spec), spec.key)
    bad = wh.read_table(wh.write_table(bad, "quarantine", spec.name, run_id), bad.schema)
    differences = snapshot_differences(open_rows, current, spec.key, cs.entity_columns(spec)).join(
        bad.select(F.col(spec.key).alias("ct_key")), "ct_key", "left_anti")
    differences = wh.read_table(wh.write_table(differences, "differences", spec.name, run_id), differences.schema)
    timed = differences.withColumns({c: ntz_lit(at) for c in ("ct_insertion_time", "ct_last_mod_time")})
    out = history_store.write_changes(wh, spec, run_id, timed)
    wh.log_run(spec.pipeline, run_id, upto, at, out)
    return jobs.LoadResult(spec.pipeline, run_id, history_store.history_table(wh, spec), upto, extras={"differences": differences})


def fact_key_restatement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct a fact built on the first histories after the next dimension loads; returns the corrected rows' keys.

    The corrected fact is written and its keys are checked against the histories.
    """
    src = SourceTables(spark, source_dir)
    facts = materialize(fact_build_from_snapshot(src).facts)
    customers, products = hist.replayed_history(src, cs.CUSTOMER), hist.replayed_history(src, cs.PRODUCT)
    keys = materialize(point_in_time_keys(src.order_header, src.order_line, customers, products))
    out = new_run_dir(spark, "restated-fact")
    corrections = store(key_corrections(facts, keys), f"{out}/corrections.parquet")
    corrected = store(corrected_facts(facts, corrections), f"{out}/fact.parquet")
    if not foreign_key_violations(corrected, customers, products).isEmpty():
        raise jobs.LoadRefused("corrected fact rows reference surrogate keys missing from the histories")
    return corrections


def history_resync_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resync both histories with a source that was pruned and repriced since; returns the entities that differed."""
    src = SourceTables(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "resync"), src.sync_log)
    customers, links = prune_idle_customers(src.shop_customer, src.customer_address_link, src.order_header)
    _, products, log_rows = reprice_model(src.product_catalog, src.change_log)
    later = src.with_tables(shop_customer=customers, customer_address_link=links, product_catalog=products,
                            change_log=src.change_log.unionByName(log_rows))
    found = []
    for name, spec in (("customer", cs.CUSTOMER), ("product", cs.PRODUCT)):
        jobs.bootstrap_from_log(wh, src, spec)
        found.append(dimension_resync(wh, later, spec).extras["differences"].select(
            F.lit(name).alias("entity"), F.col("ct_key").cast("bigint").alias("business_id"),
            F.col("ct_operation").alias("action"), "changed_columns"))
    return found[0].unionByName(found[1])
