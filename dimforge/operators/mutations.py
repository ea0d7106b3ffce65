"""Set-based changes to a table that return the new table and the change-log rows
the change commits: update where, delete where, insert with generated keys and
repointing references. Parquet tables are rewritten, never updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.sources.schemas import CHANGE_KEY_COLUMNS, SOURCE_SCHEMAS


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns to new values on rows where ``predicate`` holds (NULL counts as false)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is not true."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def repoint(df: DataFrame, fk: str, mapping: DataFrame, old: str = "old_id", new: str = "new_id",
            within: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``fk`` values found in ``mapping`` (old -> new); others stay.

    With ``within``, a mapping row holds only for rows that agree in these columns.
    """
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"), *[F.col(c).alias(f"_{c}") for c in within])
    same = [df[fk] == m["_old"], *(df[c] == m[f"_{c}"] for c in within)]
    joined = df.join(m, same, "left")
    return joined.select(*[F.coalesce(F.col("_new"), df[fk]).alias(fk) if c == fk else df[c] for c in df.columns])


def next_ids(rows: DataFrame, existing: DataFrame, id_col: str, order_by: str, out: str | None = None) -> DataFrame:
    """Give ``rows`` new ids after the highest existing ``id_col``, in ``order_by`` order
    (a non-NULL integer column), numbered in parallel buckets."""
    from dimforge.operators.scd import assign_surrogate_keys

    base = existing.agg(F.max(id_col)).collect()[0][0] or 0
    return assign_surrogate_keys(rows, order_by, base, out or id_col)


def change_rows(keys: DataFrame, source_table: str, operation: str, version: int, commit_time: dt.datetime,
                changed_columns: list[str] | None = None) -> DataFrame:
    """Change-log rows for ``keys`` (a frame holding the table's key columns), one commit."""
    schema = SOURCE_SCHEMAS["change_log"]
    cols = [
        F.lit(version).cast("bigint").alias("version"),
        F.lit(commit_time).cast("timestamp").alias("commit_time"),
        F.lit(source_table).alias("source_table"),
        F.lit(operation).alias("operation"),
        (F.array(*[F.lit(c) for c in changed_columns]) if changed_columns is not None
         else F.lit(None).cast("array<string>")).alias("changed_columns"),
    ]
    for k in CHANGE_KEY_COLUMNS:
        cols.append((F.col(k) if k in keys.columns else F.lit(None)).cast("bigint").alias(k))
    return keys.select(*cols).select(*[f.name for f in schema.fields])
