"""Streams resume from their checkpoint without counting anything twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dimforge.operators.changes import net_changes
from dimforge.sources.tables import SourceTables
from dimforge.streaming.net_changes_stream import change_log_stream, last_state, net_changes_so_far, run_net_changes


def test_net_changes_stream_resumes_and_equals_batch(spark, sf0001):
    log = SourceTables(spark, sf0001).change_log
    versions = sorted(r[0] for r in log.select("version").distinct().collect())
    cut1, cut2 = versions[len(versions) // 3], versions[2 * len(versions) // 3]
    inbox = tempfile.mkdtemp(prefix="dimforge-inbox-")
    root = tempfile.mkdtemp(prefix="dimforge-stream-")
    # Files arrive out of version order; the last one repeats rows of the first.
    log.where(F.col("version") > cut2).coalesce(1).write.parquet(f"{inbox}/part1")
    log.where(F.col("version") <= cut1).coalesce(1).write.parquet(f"{inbox}/part2")
    run_net_changes(change_log_stream(spark, inbox, "*.parquet"), f"{root}/table", f"{root}/ckpt")
    first = net_changes_so_far(spark, f"{root}/table").count()
    assert first > 0
    # Restart after more files arrive, including copies of already-seen rows.
    log.where((F.col("version") > cut1) & (F.col("version") <= cut2)).coalesce(1).write.parquet(f"{inbox}/part3")
    log.where(F.col("version") <= cut1).limit(50).coalesce(1).write.parquet(f"{inbox}/part4")
    run_net_changes(change_log_stream(spark, inbox, "*.parquet"), f"{root}/table", f"{root}/ckpt")
    want = sorted(map(str, net_changes(log).collect()))
    assert sorted(map(str, net_changes_so_far(spark, f"{root}/table").collect())) == want
    # One more file with a few changes of one source row: a single bucket is rewritten, the others stay.
    before = last_state(spark, f"{root}/table")
    more = log.orderBy("version").limit(1)
    more = more.unionByName(more.withColumn("version", F.lit(versions[-1] + 70000)))
    more.coalesce(1).write.parquet(f"{inbox}/part5")
    run_net_changes(change_log_stream(spark, inbox, "*.parquet"), f"{root}/table", f"{root}/ckpt")
    after = last_state(spark, f"{root}/table")
    assert len(set(after.parts.items()) - set(before.parts.items())) == 1
    want = sorted(map(str, net_changes(log.unionByName(more)).collect()))
    assert sorted(map(str, net_changes_so_far(spark, f"{root}/table").collect())) == want


def _history(wh, spec):
    from dimforge.plans.history_store import history_table

    drop = {"surrogate_key"}
    rows = history_table(wh, spec)
    return sorted(str(tuple(r)) for r in rows.select([c for c in rows.columns if c not in drop]).collect())


def test_history_stream_reads_a_folder_and_loads_late_files(spark, sf0001):
    import datetime as dt

    from dimforge.plans import changesets as cs
    from dimforge.plans.jobs import bootstrap_from_log, dimension_incremental_load
    from dimforge.plans.warehouse import Warehouse
    from dimforge.streaming.history_stream import run_history_stream

    now = dt.datetime(2025, 1, 2, 12)
    src = SourceTables(spark, sf0001)
    log = src.change_log
    start = max(r["sync_ct_version"] or 0 for r in src.sync_log.collect())
    customers = [r[0] for r in log.where((F.col("version") > start) & (F.col("source_table") == "Customer"))
                 .select("customer_id").distinct().orderBy("customer_id").collect()]
    late = F.coalesce(F.col("customer_id") == customers[0], F.lit(False))
    inbox = tempfile.mkdtemp(prefix="dimforge-inbox-")
    log.where(~late).repartition(3).write.parquet(f"{inbox}/change_log.parquet")

    def warehouse():
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-history-"), src.sync_log)
        bootstrap_from_log(wh, src, cs.CUSTOMER, run_id="boot-customer", now=now)
        bootstrap_from_log(wh, src, cs.PRODUCT, run_id="boot-product", now=now)
        return wh

    streamed, checkpoint = warehouse(), tempfile.mkdtemp(prefix="dimforge-checkpoint-")
    run_history_stream(streamed, src, change_log_stream(spark, inbox), checkpoint, "stream", now)
    # The customer's changes arrive last, below the version that is already loaded.
    log.where(late).coalesce(1).write.parquet(f"{inbox}/change_log_2.parquet")
    run_history_stream(streamed, src, change_log_stream(spark, inbox), checkpoint, "stream", now)
    loaded = warehouse()
    dimension_incremental_load(loaded, src, cs.CUSTOMER, run_id="once", now=now)
    assert _history(streamed, cs.CUSTOMER) == _history(loaded, cs.CUSTOMER)


def test_a_run_that_stopped_before_its_log_row_can_be_repeated(spark, sf0001, monkeypatch):
    import pytest

    from dimforge.plans import changesets as cs
    from dimforge.plans.jobs import dimension_initial_load
    from dimforge.plans.warehouse import Warehouse

    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-crash-"))
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "log_run", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            dimension_initial_load(wh, src, cs.CUSTOMER, run_id="r")
    again = dimension_initial_load(wh, src, cs.CUSTOMER, run_id="r")
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-clean-"))
    assert again.output.count() == dimension_initial_load(clean, src, cs.CUSTOMER, run_id="r").output.count() > 0
