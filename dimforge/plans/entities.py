"""The sales warehouse's denormalised entities and key maps.

Each entity is one left-join chain from its root table, with filters on the
joined side placed before the join (in the ON position) so that entities
without a match survive. Key maps list the ids each entity row depends on;
change routing joins changes against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import loose_equals
from dimforge.sources.schemas import (
    CUSTOMER_ENTITY_COLUMNS,
    CUSTOMER_TRACKED_COLUMNS,
    ORDER_HEADER_ENTITY_COLUMNS,
    PRODUCT_ENTITY_COLUMNS,
)
from dimforge.sources.tables import SourceTables

NOT_AVAILABLE = "Not Available"


def main_office_links(link: DataFrame) -> DataFrame:
    """Links whose type is 'Main Office', compared ignoring case and trailing blanks."""
    return link.where(loose_equals(F.col("address_type"), "Main Office")).select("customer_id", "address_id")


def english_links(link: DataFrame) -> DataFrame:
    """Model-description links whose culture is 'en', ignoring case and trailing blanks."""
    return link.where(loose_equals(F.col("culture"), "en")).select("product_model_id", "product_description_id")


def customer_key_map(src: SourceTables) -> DataFrame:
    """(customer_id, main-office address_id) per live customer; NULL address when none."""
    cust = src.shop_customer.select("customer_id")
    links = main_office_links(src.customer_address_link)
    return cust.join(links, "customer_id", "left").select("customer_id", "address_id")


def customer_entity(src: SourceTables) -> DataFrame:
    """Customer with its main-office address: the 17-column customer entity."""
    cust = src.shop_customer.select(*CUSTOMER_TRACKED_COLUMNS)
    links = main_office_links(src.customer_address_link)
    addr = src.postal_address.select(
        "address_id",
        F.col("address_line1").alias("main_office_address_line1"),
        F.col("address_line2").alias("main_office_address_line2"),
        F.col("city").alias("main_office_city"),
        F.col("state_province").alias("main_office_state_province"),
        F.col("country_region").alias("main_office_country_region"),
        F.col("postal_code").alias("main_office_postal_code"),
    )
    return (
        cust.join(links, "customer_id", "left")
        .join(addr, "address_id", "left")
        .select(*CUSTOMER_ENTITY_COLUMNS)
    )


def order_header_entity(src: SourceTables) -> DataFrame:
    """Order header with its ship-to address: the 22-column staged header."""
    head = src.order_header
    addr = src.postal_address.select(
        F.col("address_id").alias("_ship_address_id"),
        F.col("address_line1").alias("shipping_address_line1"),
        F.col("address_line2").alias("shipping_address_line2"),
        F.col("city").alias("shipping_city"),
        F.col("state_province").alias("shipping_state_province"),
        F.col("country_region").alias("shipping_country_region"),
        F.col("postal_code").alias("shipping_postal_code"),
    )
    return head.join(addr, head["ship_to_address_id"] == addr["_ship_address_id"], "left").select(
        *ORDER_HEADER_ENTITY_COLUMNS
    )


def category_flatten(src: SourceTables) -> DataFrame:
    """Each non-root category with its parent, the parent counting only when it is a root."""
    cat = src.product_category
    child = cat.where(F.col("parent_product_category_id").isNotNull()).select(
        F.col("product_category_id").alias("product_subcategory_id"),
        F.col("name").alias("product_subcategory"),
        F.col("parent_product_category_id").alias("_parent_id"),
    )
    roots = cat.where(F.col("parent_product_category_id").isNull()).select(
        F.col("product_category_id"), F.col("name").alias("product_category")
    )
    return child.join(roots, child["_parent_id"] == roots["product_category_id"], "left").select(
        "product_subcategory_id", "product_subcategory", "product_category_id", "product_category"
    )


def model_description(src: SourceTables) -> DataFrame:
    """Each model with its English description, 'Not Available' when there is none."""
    model = src.product_model.select("product_model_id", F.col("name").alias("product_model"))
    links = english_links(src.model_description_link)
    desc = src.product_description.select("product_description_id", "description")
    return (
        model.join(links, "product_model_id", "left")
        .join(desc, "product_description_id", "left")
        .select(
            "product_model_id",
            "product_model",
            F.coalesce(F.col("description"), F.lit(NOT_AVAILABLE)).alias("product_model_description"),
        )
    )


def _category_names(src: SourceTables) -> DataFrame:
    """Category id -> (own name, parent's name) for categories whose parent exists; others have neither name."""
    cat = src.product_category
    child = cat.where(F.col("parent_product_category_id").isNotNull()).select(
        F.col("product_category_id").alias("_cat_id"),
        F.col("name").alias("product_subcategory"),
        F.col("parent_product_category_id").alias("_parent_id"),
    )
    parent = cat.select(F.col("product_category_id").alias("_pid"), F.col("name").alias("product_category"))
    return child.join(parent, child["_parent_id"] == parent["_pid"]).select(
        "_cat_id", "product_subcategory", "product_category"
    )


def product_entity(src: SourceTables) -> DataFrame:
    """Product with model, English description and category names: the 15-column entity."""
    prod = src.product_catalog
    md = model_description(src).withColumnRenamed("product_model_id", "_model_id")
    cats = _category_names(src)
    return (
        prod.join(md, prod["product_model_id"] == md["_model_id"], "left")
        .join(cats, prod["product_category_id"] == cats["_cat_id"], "left")
        .select(*PRODUCT_ENTITY_COLUMNS)
    )


def product_key_map(src: SourceTables) -> DataFrame:
    """(product, model, English description, subcategory, category) ids per product."""
    prod = src.product_catalog.select("product_id", "product_model_id", "product_category_id")
    models = src.product_model.select(F.col("product_model_id").alias("_mid"))
    links = english_links(src.model_description_link).withColumnRenamed("product_model_id", "_lmid")
    cat = src.product_category.select(
        F.col("product_category_id").alias("_cid"), F.col("parent_product_category_id").alias("_parent")
    )
    with_model = prod.join(models, prod["product_model_id"] == models["_mid"], "left")
    with_links = with_model.join(links, with_model["_mid"] == links["_lmid"], "left")
    with_cat = with_links.join(cat, with_links["product_category_id"] == cat["_cid"], "left")
    return with_cat.select(
        "product_id",
        F.col("_mid").alias("product_model_id"),
        F.col("product_description_id"),
        F.col("_cid").alias("product_subcategory_id"),
        F.col("_parent").alias("product_category_id"),
    )


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def customer_entity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_entity(SourceTables(spark, source_dir))


def order_header_entity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_header_entity(SourceTables(spark, source_dir))


def category_flatten_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_flatten(SourceTables(spark, source_dir))


def model_description_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_description(SourceTables(spark, source_dir))


def product_entity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_entity(SourceTables(spark, source_dir))


def customer_key_map_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_key_map(SourceTables(spark, source_dir))


def product_key_map_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_key_map(SourceTables(spark, source_dir))


# Reference SQL (DuckDB) stating what each entity view returns.
CUSTOMER_ENTITY_SQL = """
SELECT c.customer_id, c.name_style, c.title, c.first_name, c.middle_name, c.last_name, c.suffix,
       c.company_name, c.sales_person, c.email_address, c.phone,
       a.address_line1 AS main_office_address_line1, a.address_line2 AS main_office_address_line2,
       a.city AS main_office_city, a.state_province AS main_office_state_province,
       a.country_region AS main_office_country_region, a.postal_code AS main_office_postal_code
FROM shop_customer c
LEFT JOIN customer_address_link l
  ON l.customer_id = c.customer_id AND lower(rtrim(l.address_type)) = 'main office'
LEFT JOIN postal_address a ON a.address_id = l.address_id
"""

ORDER_HEADER_ENTITY_SQL = """
SELECT h.sales_order_id, h.order_date, h.due_date, h.ship_date, h.status, h.online_order_flag,
       h.sales_order_number, h.purchase_order_number, h.account_number, h.customer_id,
       h.ship_method, h.credit_card_approval_code, h.sub_total, h.tax_amt, h.freight, h.comment,
       a.address_line1 AS shipping_address_line1, a.address_line2 AS shipping_address_line2,
       a.city AS shipping_city, a.state_province AS shipping_state_province,
       a.country_region AS shipping_country_region, a.postal_code AS shipping_postal_code
FROM order_header h LEFT JOIN postal_address a ON a.address_id = h.ship_to_address_id
"""

CATEGORY_FLATTEN_SQL = """
SELECT c.product_category_id AS product_subcategory_id, c.name AS product_subcategory,
       p.product_category_id AS product_category_id, p.name AS product_category
FROM product_category c
LEFT JOIN product_category p
  ON p.product_category_id = c.parent_product_category_id AND p.parent_product_category_id IS NULL
WHERE c.parent_product_category_id IS NOT NULL
"""

MODEL_DESCRIPTION_SQL = """
SELECT m.product_model_id, m.name AS product_model,
       coalesce(d.description, 'Not Available') AS product_model_description
FROM product_model m
LEFT JOIN model_description_link l
  ON l.product_model_id = m.product_model_id AND lower(rtrim(l.culture)) = 'en'
LEFT JOIN product_description d ON d.product_description_id = l.product_description_id
"""

PRODUCT_ENTITY_SQL = """
WITH md AS (""" + MODEL_DESCRIPTION_SQL + """),
cats AS (
  SELECT c.product_category_id AS cat_id, c.name AS product_subcategory, p.name AS product_category
  FROM product_category c JOIN product_category p
    ON p.product_category_id = c.parent_product_category_id
  WHERE c.parent_product_category_id IS NOT NULL
)
SELECT pr.product_id, pr.name, pr.product_number, pr.color, pr.standard_cost, pr.list_price,
       pr.size, pr.weight, pr.sell_start_date, pr.sell_end_date, pr.discontinued_date,
       md.product_model, md.product_model_description, cats.product_subcategory, cats.product_category
FROM product_catalog pr
LEFT JOIN md ON md.product_model_id = pr.product_model_id
LEFT JOIN cats ON cats.cat_id = pr.product_category_id
"""

CUSTOMER_KEY_MAP_SQL = """
SELECT c.customer_id, l.address_id
FROM shop_customer c
LEFT JOIN customer_address_link l
  ON l.customer_id = c.customer_id AND lower(rtrim(l.address_type)) = 'main office'
"""

PRODUCT_KEY_MAP_SQL = """
SELECT pr.product_id, m.product_model_id, l.product_description_id,
       c.product_category_id AS product_subcategory_id, c.parent_product_category_id AS product_category_id
FROM product_catalog pr
LEFT JOIN product_model m ON m.product_model_id = pr.product_model_id
LEFT JOIN model_description_link l
  ON l.product_model_id = m.product_model_id AND lower(rtrim(l.culture)) = 'en'
LEFT JOIN product_category c ON c.product_category_id = pr.product_category_id
"""
