"""Customer and product history kept current from the change log as a stream.

Each micro-batch of change-log rows is loaded into both dimensions, late rows
included: whatever lies above the position at which the stream took over
counts, in any order of arrival. The run id is derived from
the stream's batch id, and a logged run id is a no-op, so a batch replayed
after a crash does not load twice; the stream's checkpoint and the job log
together make a restart resume from the last logged version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans import changesets as cs
from dimforge.plans.jobs import bootstrap_from_log, dimension_incremental_load
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize, new_run_dir
from dimforge.sources.tables import SourceTables
from dimforge.streaming.net_changes_stream import change_log_stream


def run_history_stream(wh: Warehouse, src: SourceTables, stream: DataFrame, checkpoint: str,
                       stream_name: str, now: dt.datetime | None = None) -> None:
    """Run incremental loads for every micro-batch until the input is exhausted."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        changes = materialize(batch)
        upto = changes.agg(F.max("version")).collect()[0][0]
        if upto is None:
            return
        for spec in (cs.CUSTOMER, cs.PRODUCT):
            taken_over = max((r["sync_ct_version"] or 0 for r in wh.runs(spec.pipeline)
                              if not r["pipeline_run_id"].startswith(f"{stream_name}-")), default=0)
            if upto > taken_over:
                dimension_incremental_load(wh, src.with_tables(change_log=changes), spec, now=now, upto=upto,
                                           run_id=f"{stream_name}-{spec.name}-{batch_id}", after=taken_over)

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def history_stream_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the log into a warehouse continuing the given job log; return the runs it logged."""
    src = SourceTables(spark, source_dir)
    root = new_run_dir(spark, "history-stream")
    wh = Warehouse(spark, f"{root}/warehouse", src.sync_log)
    for spec in (cs.CUSTOMER, cs.PRODUCT):
        bootstrap_from_log(wh, src, spec)
    run_history_stream(wh, src, change_log_stream(spark, source_dir), f"{root}/checkpoint", "history-stream")
    return wh.job_log().where(F.col("pipeline_run_id").startswith("history-stream"))
