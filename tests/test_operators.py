"""Operator tests on small rows built here, including odd rows (late, repeated, NULL)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.functions.money import allocate, line_total
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.operators.asof import point_in_time_key
from dimforge.operators.quality import staging_violations
from dimforge.sources.schemas import SOURCE_SCHEMAS, StagingRules

UTC = dt.timezone.utc


def _log(spark, rows):
    """rows: (version, minute, table, op, mask, customer_id, address_id)."""
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    full = [
        (v, base + dt.timedelta(minutes=m), t, op, mask, cid, aid, None, None, None, None)
        for v, m, t, op, mask, cid, aid in rows
    ]
    return spark.createDataFrame(full, SOURCE_SCHEMAS["change_log"])


def test_net_changes_orders_by_version_and_drops_copies(spark):
    log = _log(spark, [
        (3, 3, "Customer", "D", None, 1, None),   # late row, arrives first
        (1, 1, "Customer", "I", None, 1, None),
        (2, 2, "Customer", "U", ["phone"], 1, None),
        (2, 2, "Customer", "U", ["phone"], 1, None),   # repeated copy
        (4, 4, "Customer", "U", ["title"], 2, None),
        (5, 5, "Customer", "U", ["phone", "title"], 2, None),
    ])
    rows = {r["customer_id"]: r for r in ch.net_changes(log).collect()}
    assert rows[1]["first_operation"] == "I" and rows[1]["last_operation"] == "D"
    assert rows[1]["creation_version"] == 1 and rows[1]["last_version"] == 3
    assert rows[1]["changed_columns"] is None          # an I/D row has a NULL mask
    assert rows[1]["change_count"] == 3                # the copy counts once
    assert rows[2]["changed_columns"] == ["phone", "title"]
    assert rows[2]["creation_version"] is None
    windowed = {r["customer_id"]: r for r in ch.net_changes(log, since=2, upto=4).collect()}
    assert windowed[1]["first_operation"] == "D" and windowed[2]["last_version"] == 4


def test_classification_rules(spark):
    log = _log(spark, [
        (1, 1, "Customer", "I", None, 1, None), (2, 2, "Customer", "D", None, 1, None),   # created+deleted: gone
        (3, 3, "Customer", "D", None, 2, None), (4, 4, "Customer", "I", None, 2, None),   # deleted+recreated: U
        (5, 5, "Customer", "I", None, 3, None), (6, 6, "Customer", "U", ["phone"], 3, None),  # I with latest time
    ])
    rows = {r["customer_id"]: r for r in ch.classify_changes(log).collect()}
    assert 1 not in rows
    assert rows[2]["ct_operation"] == "U" and rows[2]["ct_insertion_time"] is None
    assert rows[3]["ct_operation"] == "I"
    # 2024-03-01 00:05 UTC is 19:05 the day before in New York (EST).
    assert rows[3]["ct_insertion_time"] == dt.datetime(2024, 2, 29, 19, 5)
    assert rows[3]["ct_last_mod_time"] == dt.datetime(2024, 2, 29, 19, 6)


def test_tracked_count(spark):
    log = _log(spark, [
        (1, 1, "Customer", "U", ["phone", "phone", "password_hash"], 1, None),
        (2, 2, "Customer", "I", None, 2, None),
        (3, 3, "Address", "U", ["city"], None, 7),
    ])
    got = {r["version"]: r["tracked_count"] for r in ch.tracked_column_count(log, {"Customer": ["phone", "title"]}).collect()}
    assert got == {1: 1, 2: 2, 3: None}


def test_route_changes_and_entity_changes(spark):
    spec = ch.EntitySpec(
        name="customer", key="customer_id", root_table="Customer", tracked=("phone",),
        routes=(
            ch.Route("customer", "Customer", (("customer_id", "customer_id"),), ("phone",)),
            ch.Route("address", "Address", (("address_id", "address_id"),)),
        ),
    )
    key_map = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "customer_id long, address_id long")
    log = _log(spark, [
        (1, 1, "Customer", "U", ["password_hash"], 1, None),   # untracked only: no route
        (2, 2, "Address", "U", ["city"], None, 10),            # reaches customers 1 and 2
        (3, 3, "Customer", "U", ["phone"], 3, None),
        (4, 4, "Customer", "I", None, 4, None),                # root insert
        (5, 5, "Customer", "D", None, 9, None),                # root delete of a gone customer
    ])
    classified = ch.classify_changes(log)
    routes = {(r[0], r[1]) for r in ch.route_changes(classified, key_map, spec).collect()}
    assert routes == {(1, "address"), (2, "address"), (3, "customer")}
    ent = {r["ct_key"]: r["ct_operation"] for r in ch.entity_changes(classified, key_map, spec).collect()}
    assert ent == {1: "U", 2: "U", 3: "U", 4: "I", 9: "D"}


def test_surrogate_keys_equal_global_row_number(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(1, 5_000_000), 3000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")
    got = scd.assign_surrogate_keys(df, "k", start_after=100, rows_per_bucket=97)
    want = df.withColumn("surrogate_key", F.lit(100) + F.row_number().over(Window.orderBy("k")))
    assert sorted(got.select("k", "surrogate_key").collect()) == sorted(want.select("k", "surrogate_key").collect())


def _history(spark, rows):
    schema = "surrogate_key long, customer_id long, phone string, row_effective_date timestamp_ntz, " \
             "row_expiration_date timestamp_ntz, row_current_flag boolean"
    return spark.createDataFrame(rows, schema)


OPEN = dt.datetime(9999, 12, 31)


def test_apply_scd2_expires_and_inserts(spark):
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    hist = _history(spark, [(1, 1, "a", t0, OPEN, True), (2, 2, "b", t0, OPEN, True), (3, 3, "c", t0, OPEN, True)])
    changes = spark.createDataFrame(
        [(1, "U", None, t1, 1, "a2"), (2, "D", None, t2, None, None), (4, "I", t1, t2, 4, "d")],
        "ct_key long, ct_operation string, ct_insertion_time timestamp_ntz, ct_last_mod_time timestamp_ntz, "
        "customer_id long, phone string",
    )
    out = {r["surrogate_key"]: r for r in scd.apply_scd2(hist, changes, "customer_id", ["customer_id", "phone"]).collect()}
    assert out[1]["row_expiration_date"] == t1 and out[1]["row_current_flag"] is False
    assert out[2]["row_expiration_date"] == t2 and out[2]["row_current_flag"] is False
    assert out[3]["row_current_flag"] is True
    # New versions numbered after the highest key in business-key order: customer 1 then 4.
    assert out[4]["customer_id"] == 1 and out[4]["row_effective_date"] == t1 and out[4]["phone"] == "a2"
    assert out[5]["customer_id"] == 4 and out[5]["row_effective_date"] == t1
    dim = {r["surrogate_key"]: r for r in scd.dimension_view(
        scd.apply_scd2(hist, changes, "customer_id", ["customer_id", "phone"]),
        scd.DimensionSpec(key="customer_id", type1=("phone",))).collect()}
    assert dim[1]["phone"] == "a2" and dim[4]["phone"] == "a2"
    assert dim[2]["row_deleted_flag"] is True and dim[1]["row_deleted_flag"] is False


def test_type1_shows_latest_even_null_and_type0_first(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    hist = _history(spark, [(1, 1, "a", t0, t1, False), (2, 1, None, t1, OPEN, True)])
    v1 = {r["surrogate_key"]: r["phone"] for r in scd.dimension_view(hist, scd.DimensionSpec("customer_id", type1=("phone",))).collect()}
    v0 = {r["surrogate_key"]: r["phone"] for r in scd.dimension_view(hist, scd.DimensionSpec("customer_id", type0=("phone",))).collect()}
    assert v1 == {1: None, 2: None}
    assert v0 == {1: "a", 2: "a"}


def _brute_asof(versions, probes):
    out = {}
    for k, t in probes:
        cands = [(e, s) for s, kk, e, x in versions if kk == k and e <= t <= x]
        out[(k, t)] = max(cands)[1] if cands else None
    return out


def test_point_in_time_matches_brute_force_including_nested(spark):
    def d(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    versions = [
        # key 1: adjacent versions sharing a boundary, then a delete
        (1, 1, d(0), d(10)), (2, 1, d(10), d(20)),
        # key 2: an inverted row and a nested one (damaged history)
        (3, 2, d(0), d(30)), (4, 2, d(5), d(8)), (5, 2, d(12), d(9)),
        # key 3: same start twice: the higher key wins
        (6, 3, d(0), OPEN), (7, 3, d(0), OPEN),
    ]
    vdf = spark.createDataFrame(versions, "surrogate_key long, k long, row_effective_date timestamp_ntz, row_expiration_date timestamp_ntz")
    probes = [(k, d(n)) for k in (1, 2, 3, 4) for n in (0, 4, 5, 8, 9, 10, 15, 20, 25, 40)]
    pdf = spark.createDataFrame(probes + [(None, d(1)), (1, None)], "k long, t timestamp_ntz")
    want = _brute_asof([(s, k, e, x) for s, k, e, x in versions], probes)
    for width, few in ((1, 0), (3, 0), (32, 0), (32, 2), (32, 32)):
        got = {(r["k"], r["t"]): r["sk"] for r in point_in_time_key(pdf, vdf, "k", "t", "sk", width, few).collect()}
        for key, value in want.items():
            assert got[key] == value, (width, key)
        assert got[(None, d(1))] is None and got[(1, None)] is None
        assert got[(1, d(10))] == 2      # boundary: the newer version
        assert got[(1, d(20))] == 2      # at the delete: the closed version
        assert got[(1, d(25))] is None


def test_point_in_time_random_histories_match_brute_force(spark):
    rnd = random.Random(11)

    def d(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)

    versions, sk = [], 0
    for k in range(1, 9):
        t = rnd.randint(0, 50)
        for _ in range(rnd.randint(1, 12)):
            sk += 1
            span = rnd.choice([0, 5, 24, 100, 400])
            end = OPEN if rnd.random() < 0.15 else d(t + span)
            versions.append((sk, k, d(t), end))
            t = t + span if rnd.random() < 0.7 else t + rnd.randint(-30, 60)
    probes = sorted({(rnd.randint(1, 9), d(rnd.randint(-10, 2000))) for _ in range(400)})
    vdf = spark.createDataFrame(versions, "surrogate_key long, k long, row_effective_date timestamp_ntz, row_expiration_date timestamp_ntz")
    pdf = spark.createDataFrame(probes, "k long, t timestamp_ntz")
    want = _brute_asof(versions, probes)
    for width, few in ((1, 0), (5, 0), (32, 0), (32, 2), (32, 32)):
        got = {(r["k"], r["t"]): r["sk"] for r in point_in_time_key(pdf, vdf, "k", "t", "sk", width, few).collect()}
        assert got == want


def test_probes_of_keys_with_few_versions_are_not_sorted_by_time(spark, capsys):
    versions = spark.sql("SELECT id AS surrogate_key, id % 5 AS k, TIMESTAMP_NTZ '2024-01-01' AS row_effective_date, "
                         "TIMESTAMP_NTZ '9999-12-31' AS row_expiration_date FROM range(10)")
    probes = spark.sql("SELECT id % 6 AS k, TIMESTAMP_NTZ '2024-02-01' AS t FROM range(12)")
    found = point_in_time_key(probes, versions, "k", "t", "sk")
    found.explain()
    assert "Window" not in capsys.readouterr().out
    assert sorted(found.select("k", "sk").distinct().collect(), key=str) == [(k, k + 5 if k < 5 else None) for k in range(6)]


def test_allocation_golden_values(spark):
    # A made-up order: lines of 15.00, 33.075 and 4.00, a tenth of it tax, and freight of 2.60.
    rows = [(1, 2, "7.5000", "0.00"), (2, 3, "12.2500", "0.10"), (3, 1, "4.0000", "0.00")]
    df = spark.createDataFrame(
        [(p, q, Decimal(u), Decimal(d), Decimal("52.0750"), Decimal("5.2075"), Decimal("2.6000")) for p, q, u, d in rows],
        "p long, q short, u decimal(19,4), d decimal(19,4), st decimal(19,4), tax decimal(19,4), fr decimal(19,4)",
    )
    out = df.select(
        "p", line_total(F.col("u"), F.col("d"), F.col("q")).alias("lt"),
    ).join(df, "p").select(
        "p", "lt", allocate(F.col("lt"), F.col("st"), F.col("tax")).alias("t"),
        allocate(F.col("lt"), F.col("st"), F.col("fr")).alias("f"),
    )
    got = {r["p"]: (r["lt"], r["t"], r["f"]) for r in out.collect()}
    assert got[1] == (Decimal("15.000000"), Decimal("1.5000"), Decimal("0.7489"))
    assert got[2] == (Decimal("33.075000"), Decimal("3.3075"), Decimal("1.6514"))
    assert got[3] == (Decimal("4.000000"), Decimal("0.4000"), Decimal("0.1997"))
    zero = spark.createDataFrame([(Decimal("1.0"), Decimal("0"), Decimal("5"))], "l decimal(38,6), s decimal(19,4), c decimal(19,4)")
    assert zero.select(allocate(F.col("l"), F.col("s"), F.col("c"))).collect()[0][0] is None


def test_staging_violations(spark):
    rules = StagingRules(key="id", not_null=("a",), max_length=(("b", 3),))
    df = spark.createDataFrame([(1, "x", "abcd"), (2, None, "ab"), (2, "y", "ab"), (3, "z", "ab")], "id long, a string, b string")
    got = {r["id"]: r["violations"] for r in staging_violations(df, rules).collect()}
    assert got == {1: ["length:b"], 2: ["duplicate_key", "not_null:a"]}


def test_staging_violations_are_summed_up_before_the_shuffle(spark, capsys):
    rules = StagingRules(key="id", not_null=("a",), max_length=(("b", 3),))
    staging_violations(spark.sql("SELECT id, 'x' AS a, 'abcd' AS b FROM range(9)"), rules).explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out  # it sorts all rows once there are many keys


def test_parameterised_query_batch_metadata_and_due_date(spark, sf0001):
    from dimforge.functions.timefn import add_days
    from dimforge.sources.tables import SourceTables

    src = SourceTables(spark, sf0001)
    shipped = src.query("SELECT sales_order_id FROM order_header WHERE status = :status", ["order_header"],
                        {"status": 5})
    assert shipped.count() == src.order_header.where("status = 5").count()
    staged = spark.createDataFrame(
        [(7, dt.datetime(2024, 5, 1, 9), 1), (7, dt.datetime(2024, 5, 1, 9), 2)],
        "ct_current_version long, extraction_time timestamp_ntz, ct_key long",
    )
    row = ch.batch_metadata(staged).collect()[0]
    assert (row[0], row[1]) == (7, dt.datetime(2024, 5, 1, 9))
    due = spark.createDataFrame([(dt.datetime(2024, 2, 26, 13, 30),)], "t timestamp_ntz").select(
        add_days(F.col("t"), 7).alias("d")).collect()[0][0]
    assert due == dt.datetime(2024, 3, 4, 13, 30)


def test_interval_problems_match_brute_force(spark):
    rnd = random.Random(5)

    def d(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    rows, sk = [], 0
    for k in range(1, 12):
        t = rnd.randint(0, 40)
        for i in range(rnd.randint(1, 8)):
            sk += 1
            span = rnd.choice([3, 10, 40, 90])
            last = i == 0 or rnd.random() < 0.2
            end = OPEN if last and rnd.random() < 0.5 else d(t + span)
            rows.append((sk, k, d(t), end, end == OPEN if rnd.random() < 0.95 else end != OPEN))
            t = t + span if rnd.random() < 0.75 else t + rnd.randint(-20, 30)
    hist = spark.createDataFrame(rows, "surrogate_key long, k long, row_effective_date timestamp_ntz, "
                                       "row_expiration_date timestamp_ntz, row_current_flag boolean")
    want = set()
    for k in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == k]
        if sum(1 for r in mine if r[3] == OPEN) > 1:
            want.add((k, "open_rows"))
        if any(r[3] < r[2] for r in mine):
            want.add((k, "inverted"))
        if any(r[4] != (r[3] == OPEN) for r in mine):
            want.add((k, "flag"))
        spans = [r for r in mine if r[3] > r[2]]
        if any(a[0] != b[0] and a[2] < b[3] and b[2] < a[3] for a in spans for b in spans):
            want.add((k, "overlap"))
    for width in (1, 32):
        got = {(r["k"], r["problem"]) for r in scd.interval_problems(hist, "k", width).collect()}
        assert got == want


def test_times_do_not_depend_on_the_session_zone(spark):
    from dimforge.functions.timefn import open_end, to_local

    instants = "SELECT timestamp_micros(v) AS t FROM VALUES (1730610000000000), (1730613600000000), (1729990800000000) AS x(v)"
    seen = set()
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.sql(instants).select(to_local(F.col("t")).cast("string"), open_end().cast("string")).collect()
            seen.add(tuple(map(tuple, rows)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    end = "9999-12-31 00:00:00"
    # The first two are an hour apart on either side of the clock change, and read the same.
    assert seen == {(("2024-11-03 01:00:00", end), ("2024-11-03 01:00:00", end), ("2024-10-26 21:00:00", end))}
