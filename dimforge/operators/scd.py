"""Slowly changing dimensions: surrogate keys, type 2 history maintenance and
dimension views that resolve a type per column at read time.

History rows carry ``surrogate_key``, the entity columns, ``row_effective_date``,
``row_expiration_date`` (``9999-12-31`` while open) and ``row_current_flag``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.timefn import OPEN_END, open_end

SK = "surrogate_key"
EFF = "row_effective_date"
EXP = "row_expiration_date"
CUR = "row_current_flag"
DELETED = "row_deleted_flag"

# Rows per bucket when numbering. One task sorts a bucket's whole rows in memory, so it is kept small.
ROWS_PER_BUCKET = 100_000


def assign_surrogate_keys(df: DataFrame, order_col: str, start_after: int = 0, out: str = SK,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows ``start_after + 1, + 2, …`` in ascending ``order_col`` (a non-NULL integer).

    Equals ``start_after + row_number() OVER (ORDER BY order_col)`` without a
    single-task global sort: rows are bucketed by ranges that hold about equally
    many rows each, however the ids are spread, a small table of per-bucket
    counts gives each bucket its offset, and rows are numbered inside their
    bucket. ``order_col`` should be unique (one new version per business key) so
    numbering repeats exactly; rows without a value are left out.
    """
    n, low = df.agg(F.count(order_col), F.min(order_col)).collect()[0]
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("bigint")).limit(0)
    buckets = min(math.ceil(n / rows_per_bucket), 100_000)
    bounds = {float(low)}
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        bounds.update(map(float, df.agg(F.percentile_approx(order_col, shares, 10 * buckets)).collect()[0][0]))
    ranges = Bucketizer(splits=[-math.inf, *sorted(bounds), math.inf], inputCol=order_col, outputCol="_bucket",
                        handleInvalid="skip")
    bucketed = ranges.transform(df)
    # Offsets of at most `buckets` rows: bounded by construction, so broadcasting them is safe.
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    w = Window.partitionBy("_bucket").orderBy(F.col(order_col))
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(
        out,
        (F.lit(start_after) + F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(w)).cast("bigint"),
    )
    return numbered.drop("_bucket", "_offset")


def history_from_inserts(changes: DataFrame, entity_columns: list[str], start_after: int = 0) -> DataFrame:
    """First history rows from an all-insert change set, keyed in ``ct_key`` order."""
    rows = changes.select("ct_key", *entity_columns, F.col("ct_insertion_time").alias(EFF))
    keyed = assign_surrogate_keys(rows, "ct_key", start_after)
    return keyed.select(SK, *entity_columns, EFF, open_end().alias(EXP), F.lit(True).alias(CUR))


def apply_scd2_to_open(open_rows: DataFrame, changes: DataFrame, key: str, entity_columns: list[str],
                       start_after: int) -> tuple[DataFrame, DataFrame]:
    """Type 2 maintenance of the open rows only: returns (open rows after, rows closed now).

    Closed rows never change again, so a history stored as closed parts plus
    one open part is maintained by reading and rewriting the open part alone:
    the work per run grows with the live entities and the changes, not with
    the accumulated history.
    """
    closing = (
        changes.where(F.col("ct_operation").isin("U", "D"))
        .groupBy("ct_key")
        .agg(F.max("ct_last_mod_time").alias("_close_at"))
    )
    joined = open_rows.join(closing, open_rows[key] == closing["ct_key"], "left")
    hit = F.col("_close_at").isNotNull()
    still_open = joined.where(~hit).select(SK, *entity_columns, EFF, EXP, CUR)
    closed_now = joined.where(hit).select(
        SK, *entity_columns, EFF, F.col("_close_at").alias(EXP), F.lit(False).alias(CUR)
    )
    new_rows = changes.where(F.col("ct_operation").isin("I", "U")).select(
        "ct_key", *entity_columns,
        F.when(F.col("ct_operation") == "I", F.col("ct_insertion_time")).otherwise(F.col("ct_last_mod_time")).alias(EFF),
    )
    added = assign_surrogate_keys(new_rows, "ct_key", start_after).select(
        SK, *entity_columns, EFF, open_end().alias(EXP), F.lit(True).alias(CUR)
    )
    return still_open.unionByName(added), closed_now


def apply_scd2(history: DataFrame, changes: DataFrame, key: str, entity_columns: list[str],
               start_after: int | None = None) -> DataFrame:
    """Type 2 maintenance of ``history`` with one change set.

    U and D changes close the open row of ``ct_key`` at ``ct_last_mod_time``;
    I and U changes add an open row effective at ``ct_insertion_time`` (I) or
    ``ct_last_mod_time`` (U), numbered after the highest existing key in
    ``ct_key`` order. Values are not compared: every change makes a version.
    Only open rows meet the change set; closed rows pass through untouched.
    """
    if start_after is None:
        start_after = history.agg(F.max(SK)).collect()[0][0] or 0
    is_open = F.col(EXP) == open_end()
    closed_before = history.where(~is_open | F.col(EXP).isNull()).select(SK, *entity_columns, EFF, EXP, CUR)
    open_after, closed_now = apply_scd2_to_open(
        history.where(is_open), changes, key, entity_columns, start_after
    )
    return closed_before.unionByName(closed_now).unionByName(open_after)


@dataclass(frozen=True)
class DimensionSpec:
    """Business key and a slowly-changing-dimension type per column.

    Type 0 shows the first version's value, type 1 the last version's value
    (even NULL), type 2 the row's own value. Type 3 (``pinned``) shows the
    value valid at one fixed time on every version.
    """

    key: str
    type0: tuple[str, ...] = ()
    type1: tuple[str, ...] = ()
    pinned: tuple[str, ...] = ()
    pinned_at: object = None
    extra: dict = field(default_factory=dict)


def dimension_view(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History with type 0/1 columns resolved and a deleted flag on every row.

    Versions are ordered by (row_effective_date, surrogate_key). The per-key
    first and last values and the deleted flag come from one ``groupBy``
    with map-side partial aggregation and are joined back on the key, so a
    key with very many versions is split across tasks instead of being sorted
    whole in one window partition (adaptive skew-join splits the big side).
    """
    order = F.struct(F.col(EFF), F.col(SK))
    aggs = [(F.max(EXP) != open_end()).alias(DELETED)]
    if spec.type1:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in spec.type1]), order).alias("_last"))
    if spec.type0:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in spec.type0]), order).alias("_first"))
    per_key = history.groupBy(spec.key).agg(*aggs)
    if spec.pinned:
        at = F.lit(spec.pinned_at).cast("timestamp_ntz")
        valid = history.where((F.col(EFF) <= at) & (at <= F.col(EXP)))
        pinned = valid.groupBy(spec.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in spec.pinned]), order).alias("_pinned")
        )
        per_key = per_key.join(pinned, spec.key, "left")
    return resolve_types(history, per_key, spec)


def resolve_types(history: DataFrame, per_key: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History with its type 0, 1 and pinned columns taken from ``per_key``.

    ``per_key`` has a row per business key with the deleted flag and the structs
    ``_first``, ``_last`` and ``_pinned``, as far as the types need them.
    """
    out = history.join(per_key, spec.key, "left")
    cols = []
    for c in history.columns:
        if c in spec.type1:
            cols.append(F.col("_last")[c].alias(c))
        elif c in spec.type0:
            cols.append(F.col("_first")[c].alias(c))
        else:
            cols.append(F.col(c))
    for c in spec.pinned:
        cols.append(F.col("_pinned")[c].alias(f"{c}_at_t"))
    cols.append(F.col(DELETED))
    return out.select(*cols)


def first_and_last(versions: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """(key, first, last): each key's whole first and last version, by effective date, then surrogate key.

    ``known`` holds such rows of earlier versions; results are the same as if all
    versions had been read at once.
    """
    row = F.struct(F.col(EFF), F.col(SK), *[F.col(c) for c in versions.columns if c not in (EFF, SK, EXP, CUR)])
    states = versions.select(key, row.alias("first"), row.alias("last"))
    if known is not None:
        states = states.unionByName(known.select(key, "first", "last"))
    return states.groupBy(key).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def valid_at(df: DataFrame, key: str, at: Column) -> DataFrame:
    """Per key, the version valid at ``at``: effective ≤ at ≤ expiration,
    latest effective date, then highest surrogate key."""
    valid = df.where((F.col(EFF) <= at) & (at <= F.col(EXP)))
    best = valid.groupBy(key).agg(F.max_by(F.col(SK), F.struct(F.col(EFF), F.col(SK))).alias("_best"))
    return valid.join(best, (valid[key] == best[key]) & (valid[SK] == best["_best"]), "left_semi")


# Width of the time buckets that split one key's versions across tasks, in days.
BUCKET_DAYS = 32


def time_bucket(ts: Column, days: int = BUCKET_DAYS) -> Column:
    """Non-decreasing bucket number of a zoneless timestamp (whole days since 1970 / width)."""
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / F.lit(days)).cast("bigint")


def with_previous_end(versions: DataFrame, key: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Add ``_prev_end``: the latest expiration among a key's versions that sort
    before each row (by effective date, then surrogate key).

    The running maximum is split into the maximum over earlier time buckets (a
    per-key window over one summary row per bucket, so its size follows the time
    span, not the data) and the running maximum inside the row's bucket, so a key
    with a very long history is spread over many tasks.
    """
    v = versions.withColumn("_vb", time_bucket(F.col(EFF), bucket_days))
    per_bucket = v.groupBy(key, "_vb").agg(F.max(EXP).alias("_bmax"))
    w_prior = Window.partitionBy(key).orderBy("_vb").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(key, "_vb", F.max("_bmax").over(w_prior).alias("_prior"))
    w_in = Window.partitionBy(key, "_vb").orderBy(EFF, SK).rowsBetween(Window.unboundedPreceding, -1)
    return v.join(prior, [key, "_vb"], "left").withColumn(
        "_prev_end", F.greatest(F.col("_prior"), F.max(EXP).over(w_in))
    ).drop("_vb", "_prior")


def interval_problems(history: DataFrame, key: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """(business key, problem) for broken version intervals.

    'open_rows': more than one open row; 'inverted': expiration before
    effective date; 'overlap': two half-open spans [effective, expiration)
    share an instant; 'flag': current flag not true exactly on open rows.
    Overlap is found by comparing each row with the running maximum end of
    the rows before it in start order (``with_previous_end``).
    """
    h = history.select(key, SK, EFF, EXP, CUR)
    open_rows = (
        h.where(F.col(EXP) == open_end()).groupBy(key).count().where(F.col("count") > 1)
        .select(key, F.lit("open_rows").alias("problem"))
    )
    inverted = h.where(F.col(EXP) < F.col(EFF)).select(key, F.lit("inverted").alias("problem"))
    flag = h.where(
        ~F.coalesce(F.col(CUR), F.lit(False)).eqNullSafe(F.col(EXP) == open_end())
    ).select(key, F.lit("flag").alias("problem"))
    spans = h.where(F.col(EXP) > F.col(EFF))
    overlap = (
        with_previous_end(spans, key, bucket_days)
        .where(F.col("_prev_end") > F.col(EFF))
        .select(key, F.lit("overlap").alias("problem"))
    )
    return open_rows.unionByName(inverted).unionByName(overlap).unionByName(flag).distinct()
