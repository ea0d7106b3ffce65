"""Session helpers: a configured local session and the shared work folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every dimforge session should have: adaptive execution with skew
# handling (one customer or product can hold a large share of all rows), and
# a UTC session zone so instants print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "dimforge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for tests and timing runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. Only local sessions may leave it unset and
    use the session's warehouse folder: on a cluster that could be a disk which
    the executors do not share.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return str(path).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/dimforge/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, which must not exist, and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Used where a result is read by several later steps (a history, a change
    set): they then scan the stored rows instead of recomputing the plan, the
    lineage is cut, and a lost executor costs a re-read, not a replay of every
    upstream stage. Unlike ``checkpoint()``, the plan runs once.
    """
    return store(df, new_run_dir(df.sparkSession, "stage"))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)]
