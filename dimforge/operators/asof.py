"""Point-in-time (as-of) lookup of the version valid at a given time.

For each probe ``(key, t)`` the answer is the version of ``key`` with
``effective <= t <= expiration`` and the latest (effective, surrogate key).

Most keys have few versions. Those are gathered in one list per key, which each
probe looks through: the probes are shuffled once at most, and a hot key's probes
may be split over tasks.

Keys with many versions are planned so that no key's pairs are enumerated and no
key's history has to fit in one task:

1. Probes are reduced to distinct ``(key, t)`` points (map-side combined), so
   a key on millions of lines costs one row per distinct time.
2. Each key's timeline is cut into fixed time buckets. A per-key pass over
   bucket summaries (one row per bucket holding versions or probes, so its
   size follows the time span, not the data) carries the last version started
   in an earlier bucket into every bucket that has probes.
3. Inside each (key, bucket), versions, probes and the carried version are
   merged in time order and the last started version is carried forward; the
   probe takes it unless it has expired by ``t``. This is exact whenever a
   key's versions do not nest (no version lies inside an earlier one's span),
   which holds for every history the loads build.
4. Keys whose versions do nest (a damaged or hand-edited history) are found
   the same bucketed way and answered exactly by an interval join restricted
   to those keys.
5. The answers join back to the probes on ``(key, t)``; adaptive execution
   broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators import scd
from dimforge.operators.scd import EFF, EXP, SK

BUCKET_DAYS = scd.BUCKET_DAYS
#: A key with at most so many versions has them looked through for each probe.
FEW_VERSIONS = 32
_EARLIEST = "0001-01-01 00:00:00"
_bucket = scd.time_bucket
_VER_TYPE = "struct<sk:bigint,exp:timestamp_ntz>"


def nested_keys(versions: DataFrame, key: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Keys with a version lying inside the span of an earlier-starting version:
    the running maximum expiration before it exceeds its own."""
    running = scd.with_previous_end(versions, key, bucket_days)
    return running.where(F.col("_prev_end") > F.col(EXP)).select(key).distinct()


def _carry_forward(points: DataFrame, v: DataFrame, key: str, at: str, out: str,
                   bucket_days: int) -> DataFrame:
    """Carry-forward answer for keys without nested versions."""
    ver = F.struct(F.col(SK).alias("sk"), F.col(EXP).alias("exp"))
    v = v.withColumn("_b", _bucket(F.col(EFF), bucket_days))
    p = points.withColumn("_b", _bucket(F.col(at), bucket_days))
    markers = p.select(key, "_b").distinct()

    # Last version of every bucket that holds versions, then carried into later probe buckets.
    bucket_last = v.groupBy(key, "_b").agg(F.max_by(ver, F.struct(F.col(EFF), F.col(SK))).alias("_last"))
    summary = markers.select(key, "_b", F.lit(0).alias("_kind"), F.lit(None).cast(_VER_TYPE).alias("_last")) \
        .unionByName(bucket_last.select(key, "_b", F.lit(1).alias("_kind"), "_last"))
    w_sum = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = summary.withColumn("_in", F.last("_last", ignorenulls=True).over(w_sum)) \
        .where((F.col("_kind") == 0) & F.col("_in").isNotNull()).select(key, "_b", "_in")

    # Inside each probe bucket: the carried version first, then versions and probes in time order.
    in_bucket = v.join(markers, [key, "_b"], "left_semi")
    events = (
        carried.select(key, "_b", F.lit(_EARLIEST).cast("timestamp_ntz").alias("_t"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("bigint").alias("_sk"), F.col("_in").alias("_ver"))
        .unionByName(in_bucket.select(key, "_b", F.col(EFF).alias("_t"), F.lit(0).alias("_kind"),
                                      F.col(SK).alias("_sk"), ver.alias("_ver")))
        .unionByName(p.select(key, "_b", F.col(at).alias("_t"), F.lit(1).alias("_kind"),
                              F.lit(None).cast("bigint").alias("_sk"),
                              F.lit(None).cast(_VER_TYPE).alias("_ver")))
    )
    # At equal times versions sort before probes, so a version starting exactly at t is visible at t.
    w = Window.partitionBy(key, "_b").orderBy("_t", "_kind", F.col("_sk").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    cand = events.withColumn("_cand", F.last("_ver", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    return cand.select(
        key, F.col("_t").alias(at),
        F.when(F.col("_cand.exp") >= F.col("_t"), F.col("_cand.sk")).alias(out),
    )


def resolve_points(points: DataFrame, versions: DataFrame, key: str, at: str, out: str,
                   bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """``points`` (key, at), distinct -> (key, at, out) with the valid version's key or NULL."""
    # Inverted rows (expiration before effective) can never be valid at any time.
    v = versions.select(F.col(key), F.col(SK), F.col(EFF), F.col(EXP)).where(F.col(EXP) >= F.col(EFF))
    nested = nested_keys(v, key, bucket_days)
    # The common case (no key with nested versions) is checked once and then
    # planned without the fallback branch.
    if nested.isEmpty():
        return _carry_forward(points, v, key, at, out, bucket_days)
    plain = _carry_forward(points.join(nested, key, "left_anti"), v.join(nested, key, "left_anti"),
                           key, at, out, bucket_days)
    p_nested = points.join(nested, key, "left_semi")
    vn = v.join(nested, key, "left_semi").select(
        F.col(key).alias("_vkey"), F.col(SK).alias("_vsk"), F.col(EFF).alias("_veff"), F.col(EXP).alias("_vexp")
    )
    pairs = p_nested.join(
        vn, (F.col(key) == F.col("_vkey")) & (F.col("_veff") <= F.col(at)) & (F.col(at) <= F.col("_vexp")), "left"
    )
    exact = pairs.groupBy(key, at).agg(F.max_by("_vsk", F.struct("_veff", "_vsk")).alias(out))
    return plain.unionByName(exact)


def _look_through(probes: DataFrame, versions: DataFrame, key: str, at: str, out: str) -> DataFrame:
    """Answer for keys with few versions, nested or not."""
    lists = versions.groupBy(key).agg(F.collect_list(F.struct(EFF, SK, EXP)).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v[EFF] <= F.col(at)) & (F.col(at) <= v[EXP]))
    others = [c for c in probes.columns if c not in (key, at)]
    return probes.join(lists, key, "left").select(key, at, *others, F.array_max(valid)[SK].alias(out))


def point_in_time_key(probes: DataFrame, versions: DataFrame, key: str, at: str, out: str,
                      bucket_days: int = BUCKET_DAYS, few: int = FEW_VERSIONS) -> DataFrame:
    """Add column ``out``: the surrogate key of ``key``'s version valid at ``at`` (NULL if none)."""
    versions = versions.select(key, SK, EFF, EXP)
    long = versions.groupBy(key).count().where(F.col("count") > few).select(key)
    if long.isEmpty():
        return _look_through(probes, versions, key, at, out)
    short = _look_through(probes.join(long, key, "left_anti"), versions.join(long, key, "left_anti"), key, at, out)
    probes, versions = probes.join(long, key, "left_semi"), versions.join(long, key, "left_semi")
    points = probes.select(key, at).where(F.col(at).isNotNull()).distinct()
    return short.unionByName(probes.join(resolve_points(points, versions, key, at, out, bucket_days), [key, at], "left"))
