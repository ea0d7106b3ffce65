"""Reports over the warehouse and its bookkeeping: sales roll-ups, sync runs,
row counts, history integrity and change-log retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import scd
from dimforge.plans.changesets import CUSTOMER, PRODUCT
from dimforge.plans.dimensions import dim_product
from dimforge.plans.facts import build_facts, initial_histories
from dimforge.plans.entities import order_header_entity
from dimforge.plans.history import replayed_history
from dimforge.session import new_run_dir
from dimforge.sources.change_log import ChangeLogStore
from dimforge.sources.tables import SourceTables


def sales_by_current_category(facts: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Fact sales rolled up under each product version's current category names."""
    names = product_dim.select(F.col(scd.SK).alias("product_sk"), "product_category", "product_subcategory")
    return (
        facts.join(names, "product_sk", "left")
        .groupBy("product_category", "product_subcategory")
        .agg(
            F.count_distinct("sales_order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("line_total_due").cast("decimal(38,6)").alias("line_total_due"),
            F.sum("allocated_tax_amt").cast("decimal(29,4)").alias("allocated_tax_amt"),
        )
    )


def sales_by_country_as_of(facts: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Fact sales by the customer's main-office country at order time, per order year."""
    country = customer_history.select(F.col(scd.SK).alias("customer_sk"), "main_office_country_region")
    return (
        facts.join(country, "customer_sk", "left")
        .groupBy("main_office_country_region", F.year("order_date").alias("order_year"))
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("sales_order_id").alias("order_count"),
            F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
            F.sum("line_total_due").cast("decimal(38,6)").alias("line_total_due"),
        )
    )


def _resume_order():
    return [
        F.col("sync_ct_version").asc_nulls_first(),
        F.col("sync_timestamp").asc_nulls_first(),
        F.col("pipeline_run_id").asc_nulls_first(),
    ]


def last_job_runs(sync_log: DataFrame) -> DataFrame:
    """Latest run per job: highest version (NULL lowest), then latest time, then run id."""
    order = F.struct(
        F.coalesce(F.col("sync_ct_version").isNotNull(), F.lit(False)).alias("has_version"),
        F.col("sync_ct_version"), F.col("sync_timestamp"), F.col("pipeline_run_id"),
    )
    best = sync_log.groupBy("pipeline_name").agg(
        F.max_by(F.struct("pipeline_run_id", "sync_ct_version", "sync_timestamp"), order).alias("r")
    )
    return best.select("pipeline_name", "r.pipeline_run_id", "r.sync_ct_version", "r.sync_timestamp")


def sync_run_history(sync_log: DataFrame) -> DataFrame:
    """Every run numbered in resume order per job, with the previous run's version.

    The window is per job over the run log, one row per run, so it stays small.
    """
    w = Window.partitionBy("pipeline_name").orderBy(*_resume_order())
    return sync_log.select(
        "pipeline_name", "pipeline_run_id", "sync_ct_version", "sync_timestamp",
        F.row_number().over(w).alias("run_number"),
        F.lag("sync_ct_version").over(w).alias("previous_sync_ct_version"),
    ).withColumn("empty_window", F.col("sync_ct_version") == F.col("previous_sync_ct_version"))


def retention_report(change_log: DataFrame, sync_log: DataFrame, retention: dt.timedelta = dt.timedelta(days=2),
                     at: dt.datetime | None = None) -> DataFrame:
    """Jobs whose sync position is older than the retained change log.

    Rows committed before ``at - retention`` are trimmed (``at`` defaults to
    the latest commit). A job is too old when its position is below the
    highest trimmed version: the changes between them are gone.
    """
    highest = highest_trimmed_version(change_log, retention, at)
    jobs = last_job_runs(sync_log.where(F.col("sync_ct_version").isNotNull()))
    trimmed = F.lit(highest).cast("bigint")
    return jobs.select(
        "pipeline_name", "sync_ct_version", trimmed.alias("highest_trimmed_version"),
        F.coalesce(F.col("sync_ct_version") < trimmed, F.lit(False)).alias("too_old"),
    )


def retention_cutoff(change_log: DataFrame, retention: dt.timedelta, at: dt.datetime | None = None):
    """Commit instant before which rows are trimmed: ``at`` (default latest commit) minus retention."""
    if at is None:
        at = change_log.agg(F.max("commit_time")).collect()[0][0]
    return None if at is None else at - retention


def highest_trimmed_version(change_log: DataFrame, retention: dt.timedelta = dt.timedelta(days=2),
                            at: dt.datetime | None = None) -> int | None:
    """Highest version among rows older than the retention period (None if none)."""
    cutoff = retention_cutoff(change_log, retention, at)
    if cutoff is None:
        return None
    return change_log.where(F.col("commit_time") < F.lit(cutoff).cast("timestamp")).agg(F.max("version")).collect()[0][0]


def trim_change_log(src: SourceTables, out_root: str, retention: dt.timedelta = dt.timedelta(days=2),
                    at: dt.datetime | None = None) -> SourceTables:
    """Keep the change log below ``out_root`` in ranges of versions, less what is older than the retention period.

    The first call takes the log over from ``src``, later ones trim what is there.
    Returns the sources with that log and the highest version removed so far:
    incremental loads refuse to run from an older position.
    """
    log = ChangeLogStore(src.spark, f"{out_root}/change_log")
    if not log.ranges():
        log.append(src.change_log)
    cutoff = retention_cutoff(log.since(), retention, at)
    if cutoff is not None:
        log.trim(cutoff)
    removed = [v for v in (src.trimmed_through(), log.trimmed_through()) if v is not None]
    mark = src.spark.createDataFrame([(max(removed),)] if removed else [], "version bigint")
    return src.with_tables(change_log=log.since(), change_log_trimmed=mark)


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def sales_by_category_current_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    cust, prod = initial_histories(src)
    facts = build_facts(order_header_entity(src), src.order_line, cust, prod).facts
    return sales_by_current_category(facts, dim_product(prod))


def sales_by_customer_country_asof_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    cust, prod = initial_histories(src)
    facts = build_facts(order_header_entity(src), src.order_line, cust, prod).facts
    return sales_by_country_as_of(facts, cust)


def last_job_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return last_job_runs(SourceTables(spark, source_dir).sync_log)


def sync_run_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync_run_history(SourceTables(spark, source_dir).sync_log)


def change_log_retention_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim the log to its retention period and report the jobs that are too old for it."""
    src = SourceTables(spark, source_dir)
    trim_change_log(src, new_run_dir(spark, "retained-log"))
    return retention_report(src.change_log, src.sync_log)


def warehouse_row_counts(customer_history: DataFrame, product_history: DataFrame, facts: DataFrame) -> DataFrame:
    """Row counts of both histories and the fact in one row."""
    parts = (
        customer_history.select(F.lit("customer_history_rows").alias("_t"))
        .unionByName(product_history.select(F.lit("product_history_rows").alias("_t")))
        .unionByName(facts.select(F.lit("fact_rows").alias("_t")))
    )
    names = ["customer_history_rows", "product_history_rows", "fact_rows"]
    return parts.agg(*[F.count_if(F.col("_t") == n).alias(n) for n in names])


def warehouse_row_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    cust, prod = initial_histories(src)
    facts = build_facts(order_header_entity(src), src.order_line, cust, prod).facts
    return warehouse_row_counts(replayed_history(src, CUSTOMER), replayed_history(src, PRODUCT), facts)


def history_interval_check(customer_history: DataFrame, product_history: DataFrame) -> DataFrame:
    c = scd.interval_problems(customer_history, "customer_id").select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("business_id"), "problem")
    p = scd.interval_problems(product_history, "product_id").select(
        F.lit("product").alias("entity"), F.col("product_id").alias("business_id"), "problem")
    return c.unionByName(p)


def history_interval_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return history_interval_check(replayed_history(src, CUSTOMER), replayed_history(src, PRODUCT))


# Reference SQL (DuckDB) for the sync-log reports.
LAST_JOB_RUN_SQL = """
SELECT pipeline_name,
       arg_max(pipeline_run_id, (sync_ct_version IS NOT NULL, sync_ct_version, sync_timestamp, pipeline_run_id)) AS pipeline_run_id,
       arg_max(sync_ct_version, (sync_ct_version IS NOT NULL, sync_ct_version, sync_timestamp, pipeline_run_id)) AS sync_ct_version,
       arg_max(sync_timestamp, (sync_ct_version IS NOT NULL, sync_ct_version, sync_timestamp, pipeline_run_id)) AS sync_timestamp
FROM sync_log GROUP BY pipeline_name
"""

SYNC_RUN_HISTORY_SQL = """
SELECT pipeline_name, pipeline_run_id, sync_ct_version, sync_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS run_number,
       lag(sync_ct_version) OVER w AS previous_sync_ct_version,
       sync_ct_version = lag(sync_ct_version) OVER w AS empty_window
FROM sync_log
WINDOW w AS (PARTITION BY pipeline_name
             ORDER BY sync_ct_version ASC NULLS FIRST, sync_timestamp ASC NULLS FIRST, pipeline_run_id ASC NULLS FIRST)
"""

CHANGE_LOG_RETENTION_CHECK_SQL = """
WITH t AS (
  SELECT max(version) AS highest_trimmed_version FROM change_log
  WHERE commit_time < (SELECT max(commit_time) FROM change_log) - INTERVAL 2 DAY
), j AS (""" + LAST_JOB_RUN_SQL.replace("FROM sync_log", "FROM sync_log WHERE sync_ct_version IS NOT NULL") + """)
SELECT j.pipeline_name, j.sync_ct_version, t.highest_trimmed_version,
       coalesce(j.sync_ct_version < t.highest_trimmed_version, false) AS too_old
FROM j CROSS JOIN t
"""
