"""Declared schemas of the source tables, the entities and the warehouse tables.

Parquet accepts NULL in any column and has no key constraints, so the rules a
staging table would enforce are kept here as data (``Rule`` lists) and checked
by ``dimforge.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
TSZ = T.TimestampType()
MONEY = T.DecimalType(19, 4)
WEIGHT = T.DecimalType(8, 2)
LINE_TOTAL = T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_customer": _schema(
        ("customer_id", LONG), ("name_style", BOOL), ("title", STR), ("first_name", STR),
        ("middle_name", STR), ("last_name", STR), ("suffix", STR), ("company_name", STR),
        ("sales_person", STR), ("email_address", STR), ("phone", STR),
        ("password_hash", STR), ("password_salt", STR), ("modified_date", TS),
    ),
    "postal_address": _schema(
        ("address_id", LONG), ("address_line1", STR), ("address_line2", STR), ("city", STR),
        ("state_province", STR), ("country_region", STR), ("postal_code", STR), ("modified_date", TS),
    ),
    "customer_address_link": _schema(
        ("customer_id", LONG), ("address_id", LONG), ("address_type", STR), ("modified_date", TS),
    ),
    "product_category": _schema(
        ("product_category_id", LONG), ("parent_product_category_id", LONG), ("name", STR),
        ("modified_date", TS),
    ),
    "product_model": _schema(("product_model_id", LONG), ("name", STR), ("modified_date", TS)),
    "product_description": _schema(
        ("product_description_id", LONG), ("description", STR), ("modified_date", TS),
    ),
    "model_description_link": _schema(
        ("product_model_id", LONG), ("product_description_id", LONG), ("culture", STR),
        ("modified_date", TS),
    ),
    "product_catalog": _schema(
        ("product_id", LONG), ("name", STR), ("product_number", STR), ("color", STR),
        ("standard_cost", MONEY), ("list_price", MONEY), ("size", STR), ("weight", WEIGHT),
        ("product_category_id", LONG), ("product_model_id", LONG), ("sell_start_date", TS),
        ("sell_end_date", TS), ("discontinued_date", TS), ("modified_date", TS),
    ),
    "order_header": _schema(
        ("sales_order_id", LONG), ("revision_number", T.ByteType()), ("order_date", TS),
        ("due_date", TS), ("ship_date", TS), ("status", T.ByteType()), ("online_order_flag", BOOL),
        ("sales_order_number", STR), ("purchase_order_number", STR), ("account_number", STR),
        ("customer_id", LONG), ("ship_to_address_id", LONG), ("bill_to_address_id", LONG),
        ("ship_method", STR), ("credit_card_approval_code", STR), ("sub_total", MONEY),
        ("tax_amt", MONEY), ("freight", MONEY), ("comment", STR), ("modified_date", TS),
    ),
    "order_line": _schema(
        ("sales_order_detail_id", LONG), ("sales_order_id", LONG), ("order_qty", T.ShortType()),
        ("product_id", LONG), ("unit_price", MONEY), ("unit_price_discount", MONEY),
        ("modified_date", TS),
    ),
    "change_log": _schema(
        ("version", LONG), ("commit_time", TSZ), ("source_table", STR), ("operation", STR),
        ("changed_columns", T.ArrayType(STR, True)), ("customer_id", LONG), ("address_id", LONG),
        ("product_id", LONG), ("product_category_id", LONG), ("product_model_id", LONG),
        ("product_description_id", LONG),
    ),
    "sync_log": _schema(
        ("pipeline_name", STR), ("pipeline_run_id", STR), ("sync_ct_version", LONG),
        ("sync_timestamp", TS),
    ),
}

# Key columns carried by every change-log row; only those of the row's source table are set.
CHANGE_KEY_COLUMNS = [
    "customer_id", "address_id", "product_id", "product_category_id", "product_model_id",
    "product_description_id",
]

# Columns each dimension tracks in its root table; a change touching none of them is ignored.
CUSTOMER_TRACKED_COLUMNS = [
    "customer_id", "name_style", "title", "first_name", "middle_name", "last_name", "suffix",
    "company_name", "sales_person", "email_address", "phone",
]
PRODUCT_TRACKED_COLUMNS = [
    "product_id", "name", "product_number", "color", "standard_cost", "list_price", "size",
    "weight", "product_category_id", "product_model_id", "sell_start_date", "sell_end_date",
    "discontinued_date",
]

CUSTOMER_ENTITY_COLUMNS = CUSTOMER_TRACKED_COLUMNS + [
    "main_office_address_line1", "main_office_address_line2", "main_office_city",
    "main_office_state_province", "main_office_country_region", "main_office_postal_code",
]
PRODUCT_ENTITY_COLUMNS = [
    "product_id", "name", "product_number", "color", "standard_cost", "list_price", "size",
    "weight", "sell_start_date", "sell_end_date", "discontinued_date", "product_model",
    "product_model_description", "product_subcategory", "product_category",
]
ORDER_HEADER_ENTITY_COLUMNS = [
    "sales_order_id", "order_date", "due_date", "ship_date", "status", "online_order_flag",
    "sales_order_number", "purchase_order_number", "account_number", "customer_id",
    "ship_method", "credit_card_approval_code", "sub_total", "tax_amt", "freight", "comment",
    "shipping_address_line1", "shipping_address_line2", "shipping_city",
    "shipping_state_province", "shipping_country_region", "shipping_postal_code",
]
ORDER_LINE_COLUMNS = [
    "sales_order_detail_id", "sales_order_id", "order_qty", "product_id", "unit_price",
    "unit_price_discount", "modified_date",
]

CHANGE_SET_META_COLUMNS = [
    "ct_current_version", "extraction_time", "ct_key", "ct_operation", "ct_insertion_time",
    "ct_last_mod_time",
]
HISTORY_META_COLUMNS = ["row_effective_date", "row_expiration_date", "row_current_flag"]

SYNC_LOG_COLUMNS = ["pipeline_name", "pipeline_run_id", "sync_ct_version", "sync_timestamp"]

FACT_COLUMNS = [
    "sales_order_detail_id", "sales_order_id", "customer_sk", "product_sk", "order_date",
    "due_date", "ship_date", "customer_id", "status", "online_order_flag", "sales_order_number",
    "purchase_order_number", "account_number", "ship_method", "credit_card_approval_code",
    "allocated_tax_amt", "allocated_freight", "comment", "shipping_address_line1",
    "shipping_address_line2", "shipping_city", "shipping_state_province",
    "shipping_country_region", "shipping_postal_code", "product_id", "order_qty", "unit_price",
    "unit_price_discount", "line_total", "line_total_due",
]


@dataclass(frozen=True)
class StagingRules:
    """NOT NULL columns, maximum lengths and the unique key of one staging table."""

    key: str | None
    not_null: tuple[str, ...]
    max_length: tuple[tuple[str, int], ...]


# Staging-table constraints: required columns and declared character lengths.
CUSTOMER_STAGING_RULES = StagingRules(
    key="customer_id",
    not_null=(
        "name_style", "first_name", "last_name", "main_office_address_line1", "main_office_city",
        "main_office_state_province", "main_office_country_region", "main_office_postal_code",
    ),
    max_length=(
        ("title", 8), ("first_name", 50), ("middle_name", 50), ("last_name", 50), ("suffix", 10),
        ("company_name", 128), ("sales_person", 256), ("email_address", 50), ("phone", 25),
        ("main_office_address_line1", 60), ("main_office_address_line2", 60),
        ("main_office_city", 30), ("main_office_state_province", 50),
        ("main_office_country_region", 50), ("main_office_postal_code", 15),
    ),
)
PRODUCT_STAGING_RULES = StagingRules(
    key="product_id",
    not_null=(
        "name", "product_number", "standard_cost", "list_price", "sell_start_date",
        "product_model", "product_model_description", "product_subcategory", "product_category",
    ),
    max_length=(
        ("name", 50), ("product_number", 25), ("color", 15), ("size", 5), ("product_model", 50),
        ("product_model_description", 400), ("product_subcategory", 50), ("product_category", 50),
    ),
)
ORDER_HEADER_STAGING_RULES = StagingRules(
    key=None,
    not_null=(
        "order_date", "due_date", "status", "online_order_flag", "sales_order_number",
        "customer_id", "ship_method", "sub_total", "tax_amt", "freight", "shipping_address_line1",
        "shipping_city", "shipping_state_province", "shipping_country_region",
        "shipping_postal_code",
    ),
    max_length=(
        ("sales_order_number", 23), ("purchase_order_number", 25), ("account_number", 15),
        ("ship_method", 50), ("credit_card_approval_code", 15), ("shipping_address_line1", 60),
        ("shipping_address_line2", 60), ("shipping_city", 30), ("shipping_state_province", 50),
        ("shipping_country_region", 50), ("shipping_postal_code", 15),
    ),
)
ORDER_LINE_STAGING_RULES = StagingRules(
    key="sales_order_detail_id",
    not_null=(
        "sales_order_id", "order_qty", "product_id", "unit_price", "unit_price_discount",
    ),
    max_length=(),
)
