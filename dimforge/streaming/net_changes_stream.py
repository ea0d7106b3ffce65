"""Net changes maintained from the change log read as a stream.

A stored state per source row takes in each micro-batch: a batch reads its own
rows and the state of the source rows that it touches, and rewrites only their
buckets. Repeated copies count once in whichever batch they come, and late rows
count by version, not by arrival. A batch that is replayed after a crash starts
from the state before it and so adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.buckets import BucketedTable, write_buckets
from dimforge.operators.changes import ROW_KEY, change_states, merge_states, net_changes_of_states
from dimforge.session import folder_names, materialize, new_run_dir, path_exists
from dimforge.sources.schemas import SOURCE_SCHEMAS


def change_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """The change log in ``folder`` as a stream, in arrival order.

    Everything named ``change_log*.parquet`` belongs to it, be it one file,
    several, or folders of part files. ``file_glob`` takes all files below
    ``folder`` whose own name matches instead.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["change_log"]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    return reader.parquet(f"{folder}/change_log*.parquet")


def run_net_changes(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Run the stream until the input is exhausted, keeping the state below ``folder``."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{folder}/batch={batch_id}"
        new = materialize(change_states(batch))
        if batch_id == 0:
            write_buckets(new, path, ROW_KEY)
            return
        before = BucketedTable.open(spark, f"{folder}/batch={batch_id - 1}")
        touched = before.touched(new)
        write_buckets(merge_states(new.unionByName(before.rows(touched))), path, ROW_KEY, before, touched)

    query = (
        stream.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def last_state(spark: SparkSession, folder: str) -> BucketedTable | None:
    """The state after the last batch, or None before the first one."""
    done = [int(n.split("=")[1]) for n in (folder_names(spark, folder) if path_exists(spark, folder) else [])
            if path_exists(spark, f"{folder}/{n}/version/_SUCCESS")]
    return BucketedTable.open(spark, f"{folder}/batch={max(done)}") if done else None


def net_changes_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """One net change per source row over all batches; no rows before the first one."""
    state = last_state(spark, folder)
    states = change_states(spark.createDataFrame([], SOURCE_SCHEMAS["change_log"])) if state is None else state.rows()
    return net_changes_of_states(states)


def net_changes_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net changes of the whole log, built by streaming it through a checkpointed query."""
    root = new_run_dir(spark, "net-changes-stream")
    run_net_changes(change_log_stream(spark, source_dir), f"{root}/state", f"{root}/checkpoint")
    return net_changes_so_far(spark, f"{root}/state")
