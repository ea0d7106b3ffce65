"""Change capture: from a row-level change log to one change per business entity.

The change log holds one row per changed source row and commit: ``version``,
``commit_time`` (UTC instant), ``source_table``, ``operation`` (I, U, D),
``changed_columns`` (NULL means all columns) and the key columns of the source
table. The operators here net those rows per source row inside a version
window, label them, route them to the entities they affect through a key map,
and collapse the routes to one change per entity.

All reductions are ``groupBy`` aggregations with map-side partial aggregation,
so a hot key (one customer changed far more often than others) is combined in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.timefn import LOCAL_ZONE, ntz_lit, to_local
from dimforge.sources.schemas import CHANGE_KEY_COLUMNS

ROW_KEY = ["source_table"] + CHANGE_KEY_COLUMNS


def distinct_changes(log: DataFrame) -> DataFrame:
    """Drop repeated copies of change rows: a (source row, version) pair occurs once."""
    return log.dropDuplicates(["version"] + ROW_KEY)


def version_window(log: DataFrame, since: int | None = None, upto: int | None = None) -> DataFrame:
    """Rows with ``since < version <= upto``; a None bound is open."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("version") > F.lit(since))
    if upto is not None:
        cond = cond & (F.col("version") <= F.lit(upto))
    return log.where(cond)


def net_changes(log: DataFrame, since: int | None = None, upto: int | None = None,
                with_times: bool = False) -> DataFrame:
    """One net change per source row within ``(since, upto]``.

    first/last operation are taken at the lowest/highest version, so late
    rows count by version and not by arrival. The merged column mask is NULL
    as soon as one row carries a NULL mask (all columns), else the sorted
    distinct union. ``with_times`` adds the commit instants of the first and
    last version for labelling without a second pass over the log.
    """
    rows = distinct_changes(version_window(log, since, upto))
    order = F.col("version")
    aggs = [
        F.min_by("operation", order).alias("first_operation"),
        F.max_by("operation", order).alias("last_operation"),
        F.min("version").alias("_first_version"),
        F.max("version").alias("last_version"),
        F.bool_or(F.col("changed_columns").isNull()).alias("_any_full_mask"),
        F.array_distinct(F.flatten(F.collect_set("changed_columns"))).alias("_mask_union"),
        F.count(F.lit(1)).alias("change_count"),
    ]
    if with_times:
        aggs += [
            F.min_by("commit_time", order).alias("_first_commit_time"),
            F.max_by("commit_time", order).alias("_last_commit_time"),
        ]
    net = rows.groupBy(*ROW_KEY).agg(*aggs)
    net = net.withColumns({
        "creation_version": F.when(F.col("first_operation") == "I", F.col("_first_version")),
        "changed_columns": F.when(~F.col("_any_full_mask"), F.array_sort(F.col("_mask_union"))),
    })
    cols = ROW_KEY + [
        "first_operation", "last_operation", "creation_version", "last_version",
        "changed_columns", "change_count",
    ]
    if with_times:
        cols += ["_first_commit_time", "_last_commit_time"]
    return net.select(*cols)


# A source row's changes are summed up per so many seconds of commits (32 days), so
# that the state of a row that changes all the time stays small and is spread over tasks.
SECONDS_PER_STATE = 32 * 86400


def change_states(log: DataFrame) -> DataFrame:
    """What net changes need to know of each source row, per month or so of commits.

    States of the same rows made from different parts of the log merge into the
    state of the whole (``merge_states``): versions are kept as a set, so a copy
    counts once in whichever part it comes, and order of arrival does not matter.
    """
    change = F.struct("version", "operation")
    return distinct_changes(log).groupBy(*ROW_KEY, F.floor(F.unix_seconds("commit_time") / SECONDS_PER_STATE).alias("span")).agg(
        F.collect_set("version").alias("versions"), F.min(change).alias("first"), F.max(change).alias("last"),
        F.bool_or(F.col("changed_columns").isNull()).alias("all_columns"),
        F.array_distinct(F.flatten(F.collect_set("changed_columns"))).alias("mask"))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per source row and span of commits."""
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return states.groupBy(*ROW_KEY, "span").agg(union("versions"), F.min("first").alias("first"), F.max("last").alias("last"),
                                                F.bool_or("all_columns").alias("all_columns"), union("mask"))


def net_changes_of_states(states: DataFrame) -> DataFrame:
    """The rows of ``net_changes`` from merged states."""
    whole = states.groupBy(*ROW_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("all_columns").alias("all_columns"),
        F.array_distinct(F.flatten(F.collect_list("mask"))).alias("mask"), F.sum(F.size("versions")).alias("change_count"))
    return whole.select(
        *ROW_KEY, F.col("first.operation").alias("first_operation"), F.col("last.operation").alias("last_operation"),
        F.when(F.col("first.operation") == "I", F.col("first.version")).alias("creation_version"),
        F.col("last.version").alias("last_version"),
        F.when(~F.col("all_columns"), F.array_sort("mask")).alias("changed_columns"), "change_count")


def operation_label(first_op: Column, last_op: Column) -> Column:
    """I if the row was created in the window, D if it ends deleted, else U.

    A row created and deleted in the same window yields NULL (no change);
    a delete followed by a re-insert is an update.
    """
    return (
        F.when((first_op == "I") & (last_op == "D"), F.lit(None).cast("string"))
        .when(first_op == "I", F.lit("I"))
        .when(last_op == "D", F.lit("D"))
        .otherwise(F.lit("U"))
    )


def classify_changes(log: DataFrame, since: int | None = None, upto: int | None = None,
                     zone: str = LOCAL_ZONE) -> DataFrame:
    """Label net changes I/U/D with local insertion and last-change times."""
    net = net_changes(log, since, upto, with_times=True)
    op = operation_label(F.col("first_operation"), F.col("last_operation"))
    return (
        net.withColumn("ct_operation", op)
        .where(F.col("ct_operation").isNotNull())
        .select(
            *ROW_KEY,
            "ct_operation",
            F.when(F.col("ct_operation") == "I", to_local(F.col("_first_commit_time"), zone))
            .alias("ct_insertion_time"),
            to_local(F.col("_last_commit_time"), zone).alias("ct_last_mod_time"),
            "changed_columns",
        )
    )


def tracked_count(mask: Column, tracked: list[str]) -> Column:
    """How many of ``tracked`` the mask names; all of them for a NULL mask."""
    tracked_arr = F.array(*[F.lit(c) for c in tracked])
    return F.when(mask.isNull(), F.lit(len(tracked))).otherwise(
        F.size(F.array_intersect(F.array_distinct(mask), tracked_arr))
    ).cast("int")


def touches_tracked(mask: Column, tracked: list[str]) -> Column:
    """True when the change touches a tracked column (a NULL mask touches all)."""
    return tracked_count(mask, tracked) > 0


def tracked_column_count(log: DataFrame, tracked_by_table: dict[str, list[str]]) -> DataFrame:
    """Per distinct change row: tracked columns it touches, NULL for unmapped tables."""
    rows = distinct_changes(log)
    expr = F.lit(None).cast("int")
    for table, cols in tracked_by_table.items():
        expr = F.when(F.col("source_table") == table, tracked_count(F.col("changed_columns"), cols)).otherwise(expr)
    return rows.select("version", *ROW_KEY, expr.alias("tracked_count"))


def version_commit_time(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each version with its UTC commit instant and its local wall-clock time."""
    return (
        log.groupBy("version")
        .agg(F.max("commit_time").alias("commit_time"))
        .where(F.col("version").isNotNull())
        .select("version", "commit_time", to_local(F.col("commit_time"), zone).alias("local_commit_time"))
    )


def high_water(log: DataFrame) -> DataFrame:
    """One row: the highest version and its commit time (both NULL for an empty log)."""
    return log.agg(
        F.max("version").alias("current_version"),
        F.max_by("commit_time", "version").alias("commit_time"),
    )


# ---------------------------------------------------------------------------
# Routing changes to entities
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Route:
    """A change to ``source_table`` reaches every entity whose key map row
    matches it on ``on`` (pairs of change-log column, key-map column)."""

    name: str
    source_table: str
    on: tuple[tuple[str, str], ...]
    tracked: tuple[str, ...] | None = None


@dataclass(frozen=True)
class EntitySpec:
    """Describes how a business entity depends on its source tables.

    ``key`` is the entity's business key (in the key map and the entity view);
    ``root_table`` is the change-log table whose I and D rows create and remove
    entities; routes list every table whose changes update it.
    """

    name: str
    key: str
    root_table: str
    tracked: tuple[str, ...]
    routes: tuple[Route, ...] = field(default_factory=tuple)
    pipeline: str = ""


def route_changes(classified: DataFrame, key_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every (entity, route, change time) reached by a classified change.

    Changes are reduced to distinct (route key, time) before meeting the key
    map, so a dependent row changed many times fans out once per time only.
    """
    parts = []
    for route in spec.routes:
        changes = classified.where(F.col("source_table") == route.source_table)
        if route.tracked is not None:
            changes = changes.where(touches_tracked(F.col("changed_columns"), list(route.tracked)))
        log_cols = [c for c, _ in route.on]
        changes = changes.select(*log_cols, "ct_last_mod_time").distinct()
        keys = key_map.select(spec.key, *[m for _, m in route.on]).distinct()
        cond = reduce(lambda a, b: a & b, [changes[c] == keys[m] for c, m in route.on])
        parts.append(
            keys.join(changes, cond, "inner").select(
                keys[spec.key].alias(spec.key), F.lit(route.name).alias("route"), "ct_last_mod_time"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.distinct()


def latest_route_time(classified: DataFrame, key_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """Latest change time per entity over all routes.

    Each route first reduces its changes to the latest time per route key, so
    the join with the key map emits at most one row per entity and route.
    """
    parts = []
    for route in spec.routes:
        changes = classified.where(F.col("source_table") == route.source_table)
        if route.tracked is not None:
            changes = changes.where(touches_tracked(F.col("changed_columns"), list(route.tracked)))
        log_cols = [c for c, _ in route.on]
        changes = changes.groupBy(*log_cols).agg(F.max("ct_last_mod_time").alias("ct_last_mod_time"))
        keys = key_map.select(spec.key, *[m for _, m in route.on]).distinct()
        cond = reduce(lambda a, b: a & b, [changes[c] == keys[m] for c, m in route.on])
        parts.append(keys.join(changes, cond, "inner").select(keys[spec.key].alias(spec.key), "ct_last_mod_time"))
    out = reduce(DataFrame.unionByName, parts)
    return out.groupBy(spec.key).agg(F.max("ct_last_mod_time").alias("ct_last_mod_time"))


def entity_changes(classified: DataFrame, key_map: DataFrame, spec: EntitySpec) -> DataFrame:
    """One I, U or D per entity: (ct_key, ct_operation, ct_insertion_time, ct_last_mod_time).

    Only root-table rows create (I) or remove (D) entities and carry their own
    times; every other reached entity becomes a U at its latest route time.
    """
    root = classified.where(
        (F.col("source_table") == spec.root_table) & F.col("ct_operation").isin("I", "D")
    ).select(
        F.col(spec.key).alias("ct_key"), "ct_operation", "ct_insertion_time", "ct_last_mod_time"
    )
    updates = (
        latest_route_time(classified, key_map, spec)
        .withColumnRenamed(spec.key, "ct_key")
        .join(root.select("ct_key"), "ct_key", "left_anti")
        .select(
            "ct_key", F.lit("U").alias("ct_operation"),
            F.lit(None).cast("timestamp_ntz").alias("ct_insertion_time"), "ct_last_mod_time",
        )
    )
    return root.unionByName(updates)


def attach_entity(changes: DataFrame, entity: DataFrame, spec: EntitySpec, entity_columns: list[str],
                  current_version: int | None, extraction_time) -> DataFrame:
    """Add current entity values to I and U changes; D rows keep NULL attributes.

    Deleted entities have no current row, so all their attribute columns,
    the business key included, are NULL; the key survives as ``ct_key``.
    """
    live = changes.where(F.col("ct_operation") != "D")
    dead = changes.where(F.col("ct_operation") == "D")
    ent = entity.select(*entity_columns)
    # Joined by column names: the change side and the entity side may share source lineage.
    joined = live.join(ent, F.col("ct_key") == F.col(spec.key), "left").select(
        *live.columns, *entity_columns
    )
    dead = dead.select("*", *[F.lit(None).cast(entity.schema[c].dataType).alias(c) for c in entity_columns])
    out = joined.unionByName(dead)
    return out.select(
        F.lit(current_version).cast("bigint").alias("ct_current_version"),
        ntz_lit(extraction_time).alias("extraction_time"),
        "ct_key", "ct_operation", "ct_insertion_time", "ct_last_mod_time",
        *entity_columns,
    )


def initial_change_set(entity: DataFrame, spec: EntitySpec, entity_columns: list[str],
                       current_version: int | None, extraction_time, insertion_time: Column) -> DataFrame:
    """A whole snapshot as all-insert changes, for the first load of a history."""
    return entity.select(
        F.lit(current_version).cast("bigint").alias("ct_current_version"),
        ntz_lit(extraction_time).alias("extraction_time"),
        F.col(spec.key).alias("ct_key"),
        F.lit("I").alias("ct_operation"),
        insertion_time.cast("timestamp_ntz").alias("ct_insertion_time"),
        F.lit(None).cast("timestamp_ntz").alias("ct_last_mod_time"),
        *entity_columns,
    )


def batch_metadata(change_set: DataFrame) -> DataFrame:
    """The (current version, extraction time) pair a staged change set carries.

    Every row of a batch carries the same pair; taking the maximum reads it
    deterministically from any number of rows.
    """
    return change_set.agg(
        F.max("ct_current_version").alias("ct_current_version"),
        F.max("extraction_time").alias("extraction_time"),
    )
