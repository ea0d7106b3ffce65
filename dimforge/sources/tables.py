"""Reading the operational source tables.

Every table is read with its declared schema, so a file with drifting types
fails at the scan instead of deep inside a plan, and Catalyst can prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import path_exists
from dimforge.sources.schemas import SOURCE_SCHEMAS


class SourceTables:
    """The source snapshot: one Parquet table per name under ``root``.

    ``overrides`` replaces individual tables by DataFrames (a repaired header
    table, a trimmed change log, test rows) without touching the others.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        reader = self.spark.read
        schema = SOURCE_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def query(self, sql: str, tables: list[str], args: dict | None = None) -> DataFrame:
        """Result of a parameterised SQL query over the named source tables.

        Each table is registered as a temporary view under its own name, and
        ``args`` binds named parameters (``:name``) so values never need to be
        spliced into the text.
        """
        for name in tables:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(sql, args=args or {})

    def trimmed_through(self) -> int | None:
        """The highest version that retention removed from the change log; None while the log is whole."""
        name = "change_log_trimmed"
        if name not in self._overrides and not path_exists(self.spark, self.path(name)):
            return None
        return self.table(name).agg(F.max("version")).collect()[0][0]

    def with_tables(self, **tables: DataFrame) -> "SourceTables":
        merged = dict(self._overrides)
        merged.update(tables)
        return SourceTables(self.spark, self.root, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
