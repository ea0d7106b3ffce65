"""Landed extracts: read a landing folder back and conform it to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file below ``path``, without partition discovery."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def conform(df: DataFrame, schema: T.StructType, mapping: dict[str, str] | None = None) -> DataFrame:
    """Select and cast columns to ``schema`` (source names via ``mapping``).

    Doubles become exact decimals by way of their decimal text, so 0.1 lands as
    0.1000 and not as the nearest binary fraction; booleans are never read as
    numbers. Missing columns become typed NULLs.
    """
    mapping = mapping or {}
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        src = mapping.get(field.name, field.name)
        if src not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(src)
        if isinstance(field.dataType, T.DecimalType) and isinstance(present[src], (T.DoubleType, T.FloatType)):
            c = F.format_number(c, field.dataType.scale + 6)
            c = F.regexp_replace(c, ",", "")
            c = F.round(c.cast(T.DecimalType(38, field.dataType.scale + 6)), field.dataType.scale)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def order_line_extract_conformed(spark: SparkSession, path: str) -> DataFrame:
    """A landed order-line extract read back with the order-line staging types."""
    from dimforge.sources.schemas import SOURCE_SCHEMAS

    return conform(scan_landed(spark, path), SOURCE_SCHEMAS["order_line"])
