"""Stored histories: what a load reads and rewrites, and reads that need no recomputation.

Each committed run has a folder with three parts. ``open`` holds every open row
after the run and ``values`` the first and last version of every entity, both in
hash buckets by business key: a run rewrites only the buckets of the entities
that it changed. ``closed`` holds the rows that the run closed; they never change
again. The current history is the last run's open rows plus all closed parts,
from the last run on that rewrote the whole history.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.buckets import BucketedTable, write_buckets
from dimforge.functions.timefn import open_end
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.plans.changesets import entity_columns
from dimforge.plans.history import history_columns
from dimforge.plans.warehouse import Warehouse

#: The highest surrogate key that a history has given out, stored with its open rows.
LAST_KEY = "last_key"
#: Marks the folder of a run that rewrote the whole history, right after its number.
WHOLE = "w"
#: Up to so many keys are looked up by a filter that the Parquet reader takes, more by a join.
FILTERED_KEYS = 1000


def current_path(wh: Warehouse, spec: ch.EntitySpec) -> str | None:
    """The folder of the last committed load; folders are numbered, whatever times and versions their runs had."""
    return max(wh.committed_outputs(spec.pipeline), default=None)


def _new_path(wh: Warehouse, spec: ch.EntitySpec, run_id: str, mark: str = "") -> str:
    return wh.free_path("history", spec.name, f"{len(set(wh.committed_outputs(spec.pipeline))):08d}{mark}-{run_id}")


def history_folders(wh: Warehouse, spec: ch.EntitySpec) -> list[str]:
    """The folders that the current history is read from."""
    paths = wh.committed_outputs(spec.pipeline)
    whole = [i for i, p in enumerate(paths) if p.rsplit("/", 1)[1].split("-")[0].endswith(WHOLE)]
    return paths[whole[-1]:] if whole else paths


def open_part(wh: Warehouse, spec: ch.EntitySpec) -> BucketedTable | None:
    """The open rows of the current history, or None before the first load."""
    path = current_path(wh, spec)
    return None if path is None else BucketedTable.open(wh.spark, f"{path}/open")


def closed_rows(wh: Warehouse, spec: ch.EntitySpec, schema) -> DataFrame:
    return wh.spark.read.schema(schema).parquet(*(f"{p}/closed" for p in history_folders(wh, spec)))


def history_parts(wh: Warehouse, spec: ch.EntitySpec) -> tuple[DataFrame, DataFrame] | None:
    """(open rows, closed rows) of the current history, or None before the first load."""
    held = open_part(wh, spec)
    return None if held is None else (held.rows(), closed_rows(wh, spec, held.columns))


def history_table(wh: Warehouse, spec: ch.EntitySpec) -> DataFrame | None:
    parts = history_parts(wh, spec)
    return None if parts is None else parts[1].unionByName(parts[0])


def _write_closed(rows: DataFrame, path: str, key: str) -> None:
    """Closed rows in key order with bloom filters, so that a reader of few keys skips most of them."""
    rows.sortWithinPartitions(key).write.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(f"{path}/closed")


def _with_deleted(values: DataFrame, open_rows: DataFrame, key: str) -> DataFrame:
    """Add the deleted flag: whether an entity has no open row."""
    alive = open_rows.select(key).distinct().withColumn("_alive", F.lit(True))
    return values.join(alive, key, "left").select(key, "first", "last", F.col("_alive").isNull().alias(scd.DELETED))


def write_first_history(wh: Warehouse, spec: ch.EntitySpec, run_id: str, rows: DataFrame) -> str:
    """Store a history that starts with open rows only; returns its folder."""
    path = _new_path(wh, spec, run_id)
    held = write_buckets(rows, f"{path}/open", [spec.key], numbers={LAST_KEY: F.max(scd.SK)})
    _write_closed(held.rows().limit(0), path, spec.key)
    values = _with_deleted(scd.first_and_last(held.rows(), spec.key), held.rows(), spec.key)
    write_buckets(values, f"{path}/values", [spec.key])
    return path


def write_changes(wh: Warehouse, spec: ch.EntitySpec, run_id: str, changes: DataFrame) -> str:
    """Apply a stored change set to the current history; returns the folder of the new one.

    Reads and rewrites the buckets of the changed entities only, so the cost of a
    run follows its changes, not the number of live entities or past versions.
    """
    before = BucketedTable.open(wh.spark, f"{current_path(wh, spec)}/open")
    known = BucketedTable.open(wh.spark, f"{current_path(wh, spec)}/values")
    touched, last_key = before.touched(changes, "ct_key"), before.numbers.get(LAST_KEY) or 0
    after, closed = scd.apply_scd2_to_open(before.rows(touched), changes, spec.key, entity_columns(spec), last_key)
    path, columns = _new_path(wh, spec, run_id), history_columns(spec)
    _write_closed(closed.select(*columns), path, spec.key)
    held = write_buckets(after.select(*columns), f"{path}/open", [spec.key], before, touched, numbers={LAST_KEY: F.max(scd.SK)})
    added = held.rows(touched).where(F.col(scd.SK) > last_key)
    values = scd.first_and_last(added, spec.key, known.rows(touched))
    write_buckets(_with_deleted(values, held.rows(touched), spec.key), f"{path}/values", [spec.key], known, touched)
    return path


def rewrite_history(wh: Warehouse, spec: ch.EntitySpec, run_id: str, rows: DataFrame) -> str:
    """Store ``rows`` in place of the whole current history; returns the new folder.

    Keys that the history has given out stay used, also where their rows are gone.
    """
    before, path = open_part(wh, spec), _new_path(wh, spec, run_id, WHOLE)
    rows = rows.select(*history_columns(spec))
    _write_closed(rows.where(~F.col(scd.CUR)), path, spec.key)
    held = write_buckets(rows.where(scd.CUR), f"{path}/open", [spec.key], before, range(before.buckets), numbers={LAST_KEY: F.max(scd.SK)})
    closed = wh.spark.read.schema(held.columns).parquet(f"{path}/closed")
    values = scd.first_and_last(closed.unionByName(held.rows()), spec.key)
    write_buckets(_with_deleted(values, held.rows(), spec.key), f"{path}/values", [spec.key])
    return path


def add_closed_versions(wh: Warehouse, spec: ch.EntitySpec, run_id: str, rows: DataFrame) -> str:
    """Add closed versions, which loads leave alone, to the current history; returns the new folder."""
    held, known = open_part(wh, spec), BucketedTable.open(wh.spark, f"{current_path(wh, spec)}/values")
    path = _new_path(wh, spec, run_id)
    _write_closed(rows.select(*history_columns(spec)), path, spec.key)
    added = wh.spark.read.schema(held.columns).parquet(f"{path}/closed")
    touched, last = known.touched(added), added.agg(F.max(scd.SK)).first()[0] or 0
    replace(held, numbers={**held.numbers, LAST_KEY: max(last, held.numbers.get(LAST_KEY) or 0)}).save(f"{path}/open")
    values = scd.first_and_last(added, spec.key, known.rows(touched))
    write_buckets(_with_deleted(values, held.rows(held.touched(added)), spec.key), f"{path}/values", [spec.key], known, touched)
    return path


def _per_key(values: DataFrame, key: str) -> DataFrame:
    return values.select(key, F.col("first").alias("_first"), F.col("last").alias("_last"), scd.DELETED)


def stored_dimension(wh: Warehouse, spec: ch.EntitySpec, types: scd.DimensionSpec) -> DataFrame:
    """The dimension of the current history: one join with the stored first and last versions.

    Equals ``scd.dimension_view`` over the history, without aggregating it.
    """
    values = BucketedTable.open(wh.spark, f"{current_path(wh, spec)}/values")
    return scd.resolve_types(history_table(wh, spec), _per_key(values.rows(), spec.key), types)


def dimension_lookup(wh: Warehouse, spec: ch.EntitySpec, types: scd.DimensionSpec, keys: list[int],
                     or_last: Column | None = None) -> DataFrame:
    """All dimension rows of some entities: those in ``keys``, and those whose last version meets ``or_last``.

    ``or_last`` is a condition on the columns of ``last``. Type 1 columns show the
    last version's value on every row, so it finds an entity by what the dimension
    shows, with all its versions or not at all. Only the buckets of the entities
    found are read, and for few of them only the parts of closed files that can
    hold them.
    """
    values = BucketedTable.open(wh.spark, f"{current_path(wh, spec)}/values")
    wanted = F.col(spec.key).isin(*keys)
    if or_last is None:
        found = values.rows({r[0] for r in wh.spark.createDataFrame([(k,) for k in keys], f"{spec.key} bigint")
                             .select(values.bucket()).collect()}).where(wanted)
    else:
        found = values.rows().where(wanted | F.coalesce(or_last, F.lit(False)))
    few = [r[0] for r in found.select(spec.key).limit(FILTERED_KEYS + 1).collect()]
    held = open_part(wh, spec)
    open_rows, closed = held.rows(held.touched(found)), closed_rows(wh, spec, held.columns)
    if len(few) <= FILTERED_KEYS:
        rows = closed.unionByName(open_rows).where(F.col(spec.key).isin(*few))
    else:
        rows = closed.unionByName(open_rows).join(found.select(spec.key), spec.key, "left_semi").select(*held.columns.names)
    return scd.resolve_types(rows, _per_key(found, spec.key), types)
