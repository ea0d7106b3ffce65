"""Constraint checks that Parquet tables cannot enforce: NOT NULL, length, keys.

Each check returns the offending keys with the names of the rules they break,
so a load can quarantine them and report why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.sources.schemas import StagingRules


def broken_rules(rules: StagingRules) -> dict[str, Column]:
    """A condition for each rule name (``not_null:C``, ``length:C``) that holds on rows breaking it."""
    return ({f"not_null:{c}": F.col(c).isNull() for c in rules.not_null}
            | {f"length:{c}": F.length(F.col(c)) > F.lit(n) for c, n in rules.max_length})


def staging_violations(df: DataFrame, rules: StagingRules, key: str | None = None) -> DataFrame:
    """One row per key breaking any rule: (key, sorted distinct rule names).

    With a unique key in ``rules``, a key on more than one row also breaks
    ``duplicate_key``. A key is summed up in one flag per rule, which hash
    aggregation combines before the shuffle.
    """
    checks = broken_rules(rules)
    if rules.key is not None:
        checks["duplicate_key"] = F.count(F.lit(1)) > 1
    flags = [(c if name == "duplicate_key" else F.bool_or(c)).alias(f"_{i}") for i, (name, c) in enumerate(checks.items())]
    names = F.array_compact(F.array(*[F.when(F.col(f"_{i}"), F.lit(name)) for i, name in enumerate(checks)]))
    key = key or rules.key
    return df.groupBy(key).agg(*flags).select(key, F.array_sort(names).alias("violations")).where(F.size("violations") > 0)


def orphan_references(child: DataFrame, fk: str, parent: DataFrame, pk: str, row_id: str,
                      relation: str) -> DataFrame:
    """(relation, row_id, missing_id) for non-NULL ``fk`` values absent from ``parent.pk``."""
    refs = child.where(F.col(fk).isNotNull()).select(F.col(row_id).alias("row_id"), F.col(fk).alias("missing_id"))
    parents = parent.select(F.col(pk).alias("missing_id"))
    return refs.join(parents, "missing_id", "left_anti").select(
        F.lit(relation).alias("relation"), "row_id", "missing_id"
    ).distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
