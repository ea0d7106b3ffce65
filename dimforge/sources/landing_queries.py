"""Landing round trip of the order-line feed: land the work list's lines as the
extract step does, read the folder back recursively and conform the types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans.source_ops import extract_orders, last_order_sync_time, loaded_orders, orders_to_extract
from dimforge.session import new_run_dir
from dimforge.sources.landing import order_line_extract_conformed
from dimforge.sources.tables import SourceTables


def landed_extract_conform_query(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    work = orders_to_extract(src.order_header, loaded_orders(src.order_header, last_order_sync_time(src.sync_log)))
    _, lines = extract_orders(src, work)
    root = new_run_dir(spark, "landing")
    lines.write.parquet(f"{root}/order_lines/run=1")
    return order_line_extract_conformed(spark, f"{root}/order_lines")
