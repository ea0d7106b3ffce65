"""Warehouse storage: history versions, fact run folders, landed extracts and the
job log that commits them.

Parquet tables cannot be updated in place, so every history load writes a new
version folder and every fact load a new run folder. The job-log row that
names the folder is the commit: readers and reruns ignore folders no logged
run names, so a crash between the write and the log row leaves nothing behind
but an unreferenced folder, and a rerun of a logged run id does nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import path_exists
from dimforge.sources.schemas import SOURCE_SCHEMAS

JOB_LOG_SCHEMA = T.StructType(
    list(SOURCE_SCHEMAS["sync_log"].fields) + [T.StructField("output_path", T.StringType(), True)]
)


def new_run_id() -> str:
    return str(uuid.uuid4())


class Warehouse:
    """A warehouse rooted at ``root`` (a shared folder).

    ``base_log`` is an existing job log to continue (for example the log of
    the jobs that ran before this warehouse took over); rows appended here are
    kept in ``root/job_log`` and read together with it.
    """

    def __init__(self, spark: SparkSession, root: str, base_log: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base_log = base_log
        self._runs_cache: dict[str, list] = {}

    # -- paths -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    # -- job log -------------------------------------------------------------
    def job_log(self) -> DataFrame:
        parts = []
        if self._base_log is not None:
            base = self._base_log
            if "output_path" not in base.columns:
                base = base.withColumn("output_path", F.lit(None).cast("string"))
            parts.append(base.select(*JOB_LOG_SCHEMA.fieldNames()))
        log_path = self.path("job_log")
        if self._exists(log_path):
            parts.append(self.spark.read.schema(JOB_LOG_SCHEMA).parquet(log_path))
        if not parts:
            return self.spark.createDataFrame([], JOB_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def log_run(self, pipeline: str, run_id: str, version: int | None, timestamp: dt.datetime,
                output_path: str | None) -> None:
        """Append one job-log row: the commit point of a run."""
        self.log_runs([(pipeline, run_id, version, timestamp, output_path)])

    def log_runs(self, rows: list[tuple]) -> None:
        """Append the job-log rows of several runs at once: all are committed, or none."""
        self.spark.createDataFrame(rows, JOB_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("job_log"))
        for pipeline in {r[0] for r in rows}:
            self._runs_cache.pop(pipeline, None)

    def runs(self, pipeline: str) -> list:
        """The logged runs of one job (one row per run, so a short list), read once per change."""
        if pipeline not in self._runs_cache:
            self._runs_cache[pipeline] = self.job_log().where(F.col("pipeline_name") == pipeline).collect()
        return self._runs_cache[pipeline]

    def inherited_runs(self, pipeline: str) -> list:
        """Runs of one job in the inherited base log (those that predate this warehouse)."""
        if self._base_log is None:
            return []
        return self._base_log.where(F.col("pipeline_name") == pipeline).collect()

    @staticmethod
    def _resume_key(row):
        v, t, r = row["sync_ct_version"], row["sync_timestamp"], row["pipeline_run_id"]
        return (v is not None, v or 0, t is not None, t or dt.datetime.min, r is not None, r or "")

    def is_logged(self, pipeline: str, run_id: str) -> bool:
        return any(r["pipeline_run_id"] == run_id for r in self.runs(pipeline))

    def last_run(self, pipeline: str):
        """Latest run of a job in resume order: highest version, then time, then run id."""
        rows = self.runs(pipeline)
        return max(rows, key=self._resume_key) if rows else None

    def committed_outputs(self, pipeline: str) -> list[str]:
        return sorted({r["output_path"] for r in self.runs(pipeline) if r["output_path"] is not None})

    # -- tables --------------------------------------------------------------
    def free_path(self, *parts: str) -> str:
        """The folder of a run's output; a folder of its own if an attempt that was never logged left one."""
        path = self.path(*parts)
        return f"{path}-{uuid.uuid4().hex[:8]}" if self._exists(path) else path

    def write_table(self, df: DataFrame, *parts: str) -> str:
        path = self.free_path(*parts)
        df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
        return path

    def read_table(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def land(self, df: DataFrame, feed: str, run_id: str) -> str:
        """Land an extract as Snappy Parquet in ``landing/<feed>/<run id>`` (the run's replay point)."""
        return self.write_table(df, "landing", feed, run_id)

    def land_counted(self, df: DataFrame, feed: str, run_id: str) -> tuple[str, int]:
        """Land an extract and tell its number of rows, counted while they are written."""
        seen = Observation()
        path = self.land(df.observe(seen, F.count("*").alias("rows")), feed, run_id)
        return path, seen.get["rows"]
