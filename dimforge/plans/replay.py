"""Rebuild histories by replaying every logged sync window, in one set-based pass.

Running one incremental load per logged run would take one Spark job chain per
window. Instead every change-log row is assigned to the window of the run that
picked it up (a binary search over the sorted window bounds, done JVM-side by
``Bucketizer``), changes are netted and routed per (window, entity), and the
version rows of each entity follow from its ordered events: each I or U opens a
version, each later U or D closes it. Per-entity work is bounded by the number
of windows, not by the number of changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.timefn import open_end, to_local
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.operators.quality import staging_violations
from dimforge.plans import changesets as cs
from dimforge.plans.history import bootstrap_history, history_columns, staging_rules
from dimforge.session import materialize
from dimforge.sources.tables import SourceTables


def window_bounds(sync_log: DataFrame, pipeline: str, upto: int) -> list[int]:
    """Sorted distinct sync positions of a job, plus the current version (one row per run)."""
    rows = sync_log.where((F.col("pipeline_name") == pipeline) & F.col("sync_ct_version").isNotNull()) \
        .select("sync_ct_version").distinct().collect()
    bounds = sorted({r[0] for r in rows if r[0] <= upto} | {upto})
    return bounds


def assign_windows(log: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``window``: index i such that bounds[i-1] < version <= bounds[i] (0 before the first)."""
    splits = [float("-inf")] + [float(b) + 1.0 for b in bounds] + [float("inf")]
    buck = Bucketizer(splits=splits, inputCol="_v", outputCol="_w")
    with_v = log.withColumn("_v", F.col("version").cast("double"))
    return buck.transform(with_v).withColumn("window", F.col("_w").cast("int")).drop("_v", "_w")


def replay_history(src: SourceTables, spec: ch.EntitySpec, now: dt.datetime | None = None) -> DataFrame:
    """History after replaying every window from the job's first logged position."""
    upto = cs.current_version(src.change_log)
    bounds = window_bounds(src.sync_log, spec.pipeline, upto)
    start = bounds[0]
    base = bootstrap_history(src, spec, start, upto, now)
    log = assign_windows(ch.version_window(src.change_log, start, upto), bounds)

    # Net and label changes per (window, source row); route them per window.
    rows = ch.distinct_changes(log)
    order = F.col("version")
    net = rows.groupBy("window", *ch.ROW_KEY).agg(
        F.min_by("operation", order).alias("first_operation"),
        F.max_by("operation", order).alias("last_operation"),
        F.min_by("commit_time", order).alias("_first_commit_time"),
        F.max_by("commit_time", order).alias("_last_commit_time"),
        F.bool_or(F.col("changed_columns").isNull()).alias("_full"),
        F.array_distinct(F.flatten(F.collect_set("changed_columns"))).alias("_union"),
    )
    classified = net.withColumn("ct_operation", ch.operation_label(F.col("first_operation"), F.col("last_operation"))) \
        .where(F.col("ct_operation").isNotNull()).select(
            "window", *ch.ROW_KEY, "ct_operation",
            F.when(F.col("ct_operation") == "I", to_local(F.col("_first_commit_time"))).alias("ct_insertion_time"),
            to_local(F.col("_last_commit_time")).alias("ct_last_mod_time"),
            F.when(~F.col("_full"), F.array_sort("_union")).alias("changed_columns"),
        )
    key_map = cs.key_map(src, spec)
    root = classified.where(
        (F.col("source_table") == spec.root_table) & F.col("ct_operation").isin("I", "D")
    ).select("window", F.col(spec.key).alias("ct_key"), "ct_operation", "ct_insertion_time", "ct_last_mod_time")
    parts = []
    for route in spec.routes:
        c = classified.where(F.col("source_table") == route.source_table)
        if route.tracked is not None:
            c = c.where(ch.touches_tracked(F.col("changed_columns"), list(route.tracked)))
        log_cols = [lc for lc, _ in route.on]
        c = c.groupBy("window", *log_cols).agg(F.max("ct_last_mod_time").alias("ct_last_mod_time"))
        keys = key_map.select(spec.key, *[m for _, m in route.on]).distinct()
        cond = None
        for lc, m in route.on:
            term = c[lc] == keys[m]
            cond = term if cond is None else cond & term
        parts.append(keys.join(c, cond, "inner").select("window", keys[spec.key].alias("ct_key"), "ct_last_mod_time"))
    routed = parts[0]
    for p in parts[1:]:
        routed = routed.unionByName(p)
    updates = (
        routed.groupBy("window", "ct_key").agg(F.max("ct_last_mod_time").alias("ct_last_mod_time"))
        .join(root.select("window", "ct_key"), ["window", "ct_key"], "left_anti")
        .select("window", "ct_key", F.lit("U").alias("ct_operation"),
                F.lit(None).cast("timestamp_ntz").alias("ct_insertion_time"), "ct_last_mod_time")
    )
    # An update counts only while its entity exists: rows it depends on can change before its insert or after
    # its delete. One row per window and key, so a key's events are few.
    by_time = Window.partitionBy("ct_key").orderBy("window")
    own = F.when(F.col("ct_operation") != "U", F.col("ct_operation"))
    exists = F.coalesce(F.col("_before") == "I", F.col("_after") != "I", F.lit(True))
    events = (
        root.unionByName(updates)
        .withColumn("_before", F.last(own, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_after", F.first(own, ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing)))
        .where((F.col("ct_operation") != "U") | exists).drop("_before", "_after")
    )

    # Entities failing the staging checks never get versions from I or U events.
    entity = cs.entity_view(src, spec)
    bad = staging_violations(entity, staging_rules(spec), spec.key).select(F.col(spec.key).alias("ct_key"))
    events = events.join(bad, "ct_key", "left_anti").unionByName(
        events.join(bad, "ct_key", "left_semi").where(F.col("ct_operation") == "D")
    )
    events = materialize(events)

    # Version rows: each I/U event opens one; the next U/D event of the key closes it.
    w_after = Window.partitionBy("ct_key").orderBy("window").rowsBetween(1, Window.unboundedFollowing)
    closes = F.when(F.col("ct_operation").isin("U", "D"), F.col("ct_last_mod_time"))
    opened = events.withColumn("_close", F.first(closes, ignorenulls=True).over(w_after)) \
        .where(F.col("ct_operation").isin("I", "U"))
    cols = cs.entity_columns(spec)
    ent = entity.select(*cols)
    new_rows = opened.join(ent, opened["ct_key"] == ent[spec.key], "inner").select(
        "window", "ct_key", *[ent[c] for c in cols],
        F.when(F.col("ct_operation") == "I", F.col("ct_insertion_time")).otherwise(F.col("ct_last_mod_time")).alias(scd.EFF),
        F.coalesce(F.col("_close"), open_end()).alias(scd.EXP),
    )
    # Keys: after the base history, window by window, ascending business key inside a window.
    start_after = base.agg(F.max(scd.SK)).collect()[0][0] or 0
    order = F.col("window").cast("bigint") * F.lit(1 << 48) + F.col("ct_key")
    keyed = scd.assign_surrogate_keys(new_rows.withColumn("_order", order), "_order", start_after).select(
        scd.SK, *cols, scd.EFF, scd.EXP, (F.col(scd.EXP) == open_end()).alias(scd.CUR))
    # Base rows close at their key's first U/D event.
    first_close = events.where(F.col("ct_operation").isin("U", "D")).groupBy("ct_key").agg(
        F.min_by("ct_last_mod_time", "window").alias("_close"))
    based = base.join(first_close, base[spec.key] == first_close["ct_key"], "left").select(
        scd.SK, *cols, scd.EFF,
        F.coalesce(F.col("_close"), F.col(scd.EXP)).alias(scd.EXP),
        (F.col("_close").isNull() & F.col(scd.CUR)).alias(scd.CUR),
    )
    return based.unionByName(keyed).select(*history_columns(spec))


def history_replay_by_sync_runs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product histories replayed over every logged sync window, as one table."""
    src = SourceTables(spark, source_dir)
    c = replay_history(src, cs.CUSTOMER).select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("business_id"),
        scd.SK, scd.EFF, scd.EXP, scd.CUR)
    p = replay_history(src, cs.PRODUCT).select(
        F.lit("product").alias("entity"), F.col("product_id").alias("business_id"),
        scd.SK, scd.EFF, scd.EXP, scd.CUR)
    return c.unionByName(p)
