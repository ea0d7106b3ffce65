"""Dimension reads over history: type 0/1/2 per column, deleted flag, as-of views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timefn import ntz_lit
from dimforge.operators import scd
from dimforge.plans.changesets import CUSTOMER, PRODUCT
from dimforge.plans.history import replayed_history
from dimforge.sources.tables import SourceTables

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# Column types of the customer dimension (all other columns are type 2).
DIM_CUSTOMER = scd.DimensionSpec(
    key="customer_id",
    type1=("name_style", "title", "first_name", "middle_name", "last_name", "suffix", "company_name",
           "email_address", "phone"),
)
# Column types of the product dimension as the warehouse defines it.
DIM_PRODUCT = scd.DimensionSpec(
    key="product_id",
    type0=("sell_start_date",),
    type1=("sell_end_date", "discontinued_date", "product_model", "product_model_description",
           "product_subcategory", "product_category"),
)
# The documented alternative: name, number, colour, size and weight are type 1 as well.
DIM_PRODUCT_DOCUMENTED = scd.DimensionSpec(
    key="product_id",
    type0=("sell_start_date",),
    type1=("name", "product_number", "color", "size", "weight", "sell_end_date", "discontinued_date",
           "product_model", "product_model_description", "product_subcategory", "product_category"),
)


def dim_customer(history: DataFrame) -> DataFrame:
    return scd.dimension_view(history, DIM_CUSTOMER)


def dim_product(history: DataFrame, spec: scd.DimensionSpec = DIM_PRODUCT) -> DataFrame:
    return scd.dimension_view(history, spec)


def dimension_as_of(dim: DataFrame, key: str, at: dt.datetime) -> DataFrame:
    """Each entity's dimension row valid at ``at`` (absent when none is)."""
    return scd.valid_at(dim, key, ntz_lit(at)).select(*dim.columns)


def pinned_prices(history: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every product version with the list price and standard cost valid at ``at``."""
    spec = scd.DimensionSpec(key="product_id", pinned=("list_price", "standard_cost"), pinned_at=at)
    view = scd.dimension_view(history, spec)
    return view.select(
        scd.SK, "product_id", scd.EFF, scd.EXP,
        F.col("list_price_at_t").alias("list_price_at_t"),
        F.col("standard_cost_at_t").alias("standard_cost_at_t"),
    )


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def dim_customer_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer(replayed_history(SourceTables(spark, source_dir), CUSTOMER))


def dim_product_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_product(replayed_history(SourceTables(spark, source_dir), PRODUCT))


def dim_product_readme_types_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_product(replayed_history(SourceTables(spark, source_dir), PRODUCT), DIM_PRODUCT_DOCUMENTED)


def customer_dimension_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_as_of(dim_customer_query(spark, source_dir), "customer_id", DEFAULT_AS_OF)


def product_dimension_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_as_of(dim_product_query(spark, source_dir), "product_id", DEFAULT_AS_OF)


def dim_product_pinned_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return pinned_prices(replayed_history(SourceTables(spark, source_dir), PRODUCT))
