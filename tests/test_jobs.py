"""Job behaviour on the smallest test tables: refusal, idempotent reruns, commit
through the job log, whole-order rejection and history invariants."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.plans import changesets as cs
from dimforge.plans import jobs
from dimforge.plans.facts import fact_build_from_snapshot
from dimforge.plans.history import replayed_history
from dimforge.plans.replay import replay_history
from dimforge.plans.reports import history_interval_check
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.tables import SourceTables

NOW = dt.datetime(2025, 1, 2, 12, 0)


@pytest.fixture()
def wh_src(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-wh-"), src.sync_log)
    return wh, src


def test_initial_load_refuses_second_run(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="dimforge-wh-"))
    first = jobs.dimension_initial_load(wh, src, cs.PRODUCT, run_id="r1", now=NOW)
    rows = first.output.collect()
    assert [r["surrogate_key"] for r in sorted(rows, key=lambda r: r["product_id"])] == list(range(1, len(rows) + 1))
    assert all(r["row_current_flag"] for r in rows)
    assert jobs.dimension_initial_load(wh, src, cs.PRODUCT, run_id="r1", now=NOW).skipped
    with pytest.raises(jobs.LoadRefused):
        jobs.dimension_initial_load(wh, src, cs.PRODUCT, run_id="r2", now=NOW)
    log = wh.job_log().where(F.col("pipeline_name") == "product_sync").collect()
    assert len(log) == 1 and log[0]["sync_ct_version"] == cs.current_version(src.change_log)


def test_incremental_load_is_idempotent_and_logs_empty_runs(wh_src):
    wh, src = wh_src
    jobs.bootstrap_from_log(wh, src, cs.CUSTOMER, run_id="boot", now=NOW)
    first = jobs.dimension_incremental_load(wh, src, cs.CUSTOMER, run_id="inc-1", now=NOW)
    before = sorted(tuple(r) for r in first.output.collect())
    again = jobs.dimension_incremental_load(wh, src, cs.CUSTOMER, run_id="inc-1", now=NOW)
    assert again.skipped and sorted(tuple(r) for r in again.output.collect()) == before
    empty = jobs.dimension_incremental_load(wh, src, cs.CUSTOMER, run_id="inc-2", now=NOW)
    assert empty.skipped and sorted(tuple(r) for r in empty.output.collect()) == before
    assert wh.is_logged("customer_sync", "inc-2")
    opens = first.output.where(F.col("row_expiration_date") == dt.datetime(9999, 12, 31)).groupBy("customer_id").count()
    assert opens.where(F.col("count") > 1).isEmpty()
    # The pure rebuild gives the same history as the job.
    pure = sorted(tuple(r) for r in replayed_history(src, cs.CUSTOMER, NOW).collect())
    assert pure == before


def test_stale_position_fails(wh_src):
    wh, src = wh_src
    jobs.bootstrap_from_log(wh, src, cs.PRODUCT, run_id="boot", now=NOW)
    with pytest.raises(jobs.LoadRefused):
        jobs.dimension_incremental_load(wh, src, cs.PRODUCT, now=NOW, trimmed_through=10**18)


def test_fact_load_rerun_adds_nothing_and_rejects_whole_orders(wh_src):
    wh, src = wh_src
    cust = jobs.dimension_initial_load(Warehouse(wh.spark, wh.root + "-c"), src, cs.CUSTOMER, now=NOW).output
    prod = jobs.dimension_initial_load(Warehouse(wh.spark, wh.root + "-p"), src, cs.PRODUCT, now=NOW).output
    first = jobs.fact_incremental_load(wh, src, cust, prod, run_id="f1", now=NOW)
    loaded = first.output.count()
    rejected = first.extras["rejected"].select("sales_order_id")
    assert first.output.join(rejected, "sales_order_id", "left_semi").isEmpty()
    second = jobs.fact_incremental_load(wh, src, cust, prod, run_id="f2", now=NOW)
    assert second.output is None or second.output.count() == 0
    # Rejected orders stay on the work list and are tried again.
    retried = second.extras["rejected"].select("sales_order_id")
    assert sorted(retried.collect()) == sorted(rejected.collect())
    assert jobs.fact_table(wh).count() == loaded
    assert wh.is_logged("sales_orders_sync", "f2")


def test_fact_load_checks_stored_rows_and_commits_none_that_fail(wh_src, monkeypatch):
    wh, src = wh_src
    cust, prod = (jobs.hist.initial_history(src, spec, NOW) for spec in (cs.CUSTOMER, cs.PRODUCT))
    checked = []

    def missing(facts, customers, products):
        checked.extend(facts.inputFiles())
        return facts.limit(1)

    monkeypatch.setattr(jobs, "foreign_key_violations", missing)
    none = src.order_header.select("sales_order_id").limit(0)
    with pytest.raises(jobs.LoadRefused):
        jobs.fact_incremental_load(wh, src, cust, prod, run_id="f1", now=NOW, loaded=none)
    assert checked and all("/fact/run_id=f1/" in f for f in checked)  # built once, not again for the check
    assert jobs.fact_table(wh) is None and not wh.is_logged("sales_orders_sync", "f1")


def test_fact_build_partitions_shipped_orders(spark, sf0001):
    src = SourceTables(spark, sf0001)
    build = fact_build_from_snapshot(src)
    shipped = src.order_header.where("status = 5").select("sales_order_id")
    accepted = build.facts.select("sales_order_id").distinct()
    rejected = build.rejected.select("sales_order_id")
    assert accepted.join(rejected, "sales_order_id", "left_semi").isEmpty()
    assert accepted.unionByName(rejected).count() == shipped.count()
    assert build.facts.count() == build.facts.select("sales_order_detail_id").distinct().count()


def test_replayed_histories_have_sound_intervals(spark, sf0001):
    src = SourceTables(spark, sf0001)
    cust, prod = replay_history(src, cs.CUSTOMER), replay_history(src, cs.PRODUCT)
    problems = history_interval_check(cust, prod).where("problem <> 'inverted'")
    assert problems.collect() == []
    assert cust.select("surrogate_key").distinct().count() == cust.count()
    assert prod.select("surrogate_key").distinct().count() == prod.count()


def test_facts_on_loaded_history_take_the_version_valid_at_order_date(spark, sf0001):
    from dimforge.plans.facts import sales_fact_on_loaded_history_query

    src = SourceTables(spark, sf0001)
    facts = sales_fact_on_loaded_history_query(spark, sf0001).select(
        "sales_order_detail_id", "product_id", "order_date", "product_sk").collect()
    versions = replayed_history(src, cs.PRODUCT).select(
        "surrogate_key", "product_id", "row_effective_date", "row_expiration_date").collect()
    by_product = {}
    for v in versions:
        by_product.setdefault(v["product_id"], []).append(v)
    assert facts
    for f in facts:
        valid = [(v["row_effective_date"], v["surrogate_key"]) for v in by_product.get(f["product_id"], [])
                 if v["row_effective_date"] <= f["order_date"] <= v["row_expiration_date"]]
        assert valid and max(valid)[1] == f["product_sk"], f
