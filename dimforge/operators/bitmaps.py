"""Sets of ids as bitmaps: a row of 4 KB for each range of 32,768 ids that holds any.

They answer whether an id is known without reading the table it lies in, and
sets made by different runs are merged bit by bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAPS = "id_range bigint, bits binary"


def id_bitmaps(ids: DataFrame, column: str, *sets: str) -> DataFrame:
    """The distinct ids of a column as (id_range, bits), for each value of ``sets`` if given; NULL is no id."""
    return (ids.where(F.col(column).isNotNull()).groupBy(*sets, F.bitmap_bucket_number(F.col(column)).alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(column))).alias("bits")))


def merge_bitmaps(parts: DataFrame) -> DataFrame:
    """One row per range from the bitmaps of several sets."""
    return parts.groupBy("id_range").agg(F.bitmap_or_agg(F.col("bits")).alias("bits"))


def where_in(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Rows whose id is in the merged bitmaps."""
    at = F.bitmap_bit_position(F.col(column))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    found = rows.join(merged, F.bitmap_bucket_number(F.col(column)) == F.col("id_range"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)
