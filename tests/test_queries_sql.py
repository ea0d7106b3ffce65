"""Queries compared with their reference SQL (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from dimforge.plans import changesets, entities, facts, history, jobs, marts, reports, source_changes, source_ops
from dimforge.streaming import net_changes_stream
from tests.conftest import assert_same_rows

CASES = [
    (changesets.net_changes_query, changesets.NET_CHANGES_SQL),
    (changesets.classified_changes_query, changesets.CLASSIFIED_CHANGES_SQL),
    (changesets.customer_change_routes_query, changesets.CUSTOMER_CHANGE_ROUTES_SQL),
    (changesets.product_change_routes_query, changesets.PRODUCT_CHANGE_ROUTES_SQL),
    (changesets.change_fanout_query, changesets.CHANGE_FANOUT_REPORT_SQL),
    (changesets.tracked_column_count_query, changesets.TRACKED_COLUMN_COUNT_SQL),
    (changesets.version_commit_time_query, changesets.VERSION_COMMIT_TIME_SQL),
    (changesets.change_log_high_water_query, changesets.CHANGE_LOG_HIGH_WATER_SQL),
    (entities.customer_entity_query, entities.CUSTOMER_ENTITY_SQL),
    (entities.order_header_entity_query, entities.ORDER_HEADER_ENTITY_SQL),
    (entities.category_flatten_query, entities.CATEGORY_FLATTEN_SQL),
    (entities.model_description_query, entities.MODEL_DESCRIPTION_SQL),
    (entities.product_entity_query, entities.PRODUCT_ENTITY_SQL),
    (entities.customer_key_map_query, entities.CUSTOMER_KEY_MAP_SQL),
    (entities.product_key_map_query, entities.PRODUCT_KEY_MAP_SQL),
    (history.customer_stage_violations_query, history.CUSTOMER_STAGE_VIOLATIONS_SQL),
    (history.product_stage_violations_query, history.PRODUCT_STAGE_VIOLATIONS_SQL),
    (jobs.customer_history_initial_load_query, history.CUSTOMER_INITIAL_HISTORY_SQL),
    (jobs.product_history_initial_load_query, history.PRODUCT_INITIAL_HISTORY_SQL),
    (facts.order_subtotal_repair_query, facts.ORDER_SUBTOTAL_REPAIR_SQL),
    (facts.sales_fact_build_query, facts.SALES_FACT_BUILD_SQL),
    (facts.fact_rejected_orders_query, facts.FACT_REJECTED_ORDERS_SQL),
    (jobs.sales_fact_incremental_load_query, jobs.SALES_FACT_INCREMENTAL_LOAD_SQL),
    (jobs.ship_and_load_orders_query, jobs.SHIP_AND_LOAD_ORDERS_SQL),
    (marts.fact_source_reconciliation_query, marts.FACT_SOURCE_RECONCILIATION_SQL),
    (marts.customer_month_snapshot_query, marts.CUSTOMER_MONTH_SNAPSHOT_SQL),
    (source_changes.reprice_model_products_query, source_ops.REPRICE_MODEL_PRODUCTS_SQL),
    (source_ops.customers_without_orders_query, source_ops.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (source_ops.prune_idle_customers_query, source_ops.PRUNE_IDLE_CUSTOMERS_SQL),
    (source_ops.source_orphan_references_query, source_ops.SOURCE_ORPHAN_REFERENCES_SQL),
    (source_ops.orders_to_extract_query, source_ops.ORDERS_TO_EXTRACT_SQL),
    (source_ops.loaded_order_drift_query, source_ops.LOADED_ORDER_DRIFT_SQL),
    (source_ops.new_order_extract_query, source_ops.NEW_ORDER_EXTRACT_SQL),
    (facts.order_subtotals_query, facts.ORDER_SUBTOTALS_SQL),
    (facts.subtotal_mismatches_query, facts.SUBTOTAL_MISMATCHES_SQL),
    (facts.cancel_order_lines_query, facts.CANCEL_ORDER_LINES_SQL),
    (facts.duplicate_order_lines_query, facts.DUPLICATE_ORDER_LINES_SQL),
    (facts.order_charge_allocation_query, facts.ORDER_CHARGE_ALLOCATION_SQL),
    (reports.last_job_run_query, reports.LAST_JOB_RUN_SQL),
    (reports.sync_run_history_query, reports.SYNC_RUN_HISTORY_SQL),
    (reports.change_log_retention_check_query, reports.CHANGE_LOG_RETENTION_CHECK_SQL),
    (net_changes_stream.net_changes_stream_query, changesets.NET_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("spec,template", [
    (changesets.CUSTOMER, changesets.CUSTOMER_CHANGE_SET_SQL),
    (changesets.PRODUCT, changesets.PRODUCT_CHANGE_SET_SQL),
], ids=["customer", "product"])
def test_change_set_matches_sql(spark, sf001, spec, template):
    import datetime as dt

    from dimforge.sources.tables import SourceTables

    src = SourceTables(spark, sf001)
    since = changesets.last_sync_version(src.sync_log, spec.pipeline)
    upto = changesets.current_version(src.change_log)
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    got = changesets.change_set(src, spec, since, upto, at)
    sql = template.format(since=since, upto=upto, extraction_time=at.isoformat(sep=" "))
    assert_same_rows(got, sf001, sql)
