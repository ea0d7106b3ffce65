"""Change sets of the sales warehouse: customer and product as entity specs.

Customer and product share one implementation; they differ only in their
``EntitySpec`` (root table, tracked columns, routes) and their entity view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timefn import CUSTOMER_START, local_wall_clock, ntz_lit
from dimforge.operators import changes as ch
from dimforge.plans import entities as ent
from dimforge.sources.schemas import (
    CUSTOMER_ENTITY_COLUMNS,
    CUSTOMER_TRACKED_COLUMNS,
    PRODUCT_ENTITY_COLUMNS,
    PRODUCT_TRACKED_COLUMNS,
)
from dimforge.session import materialize
from dimforge.sources.tables import SourceTables

CUSTOMER = ch.EntitySpec(
    name="customer",
    key="customer_id",
    root_table="Customer",
    tracked=tuple(CUSTOMER_TRACKED_COLUMNS),
    pipeline="customer_sync",
    routes=(
        ch.Route("customer", "Customer", (("customer_id", "customer_id"),), tuple(CUSTOMER_TRACKED_COLUMNS)),
        ch.Route("address", "Address", (("address_id", "address_id"),)),
        ch.Route("link", "CustomerAddress", (("customer_id", "customer_id"), ("address_id", "address_id"))),
    ),
)

PRODUCT = ch.EntitySpec(
    name="product",
    key="product_id",
    root_table="Product",
    tracked=tuple(PRODUCT_TRACKED_COLUMNS),
    pipeline="product_sync",
    routes=(
        ch.Route("product", "Product", (("product_id", "product_id"),), tuple(PRODUCT_TRACKED_COLUMNS)),
        ch.Route("subcategory", "ProductCategory", (("product_category_id", "product_subcategory_id"),)),
        ch.Route("category", "ProductCategory", (("product_category_id", "product_category_id"),)),
        ch.Route("model", "ProductModel", (("product_model_id", "product_model_id"),)),
        ch.Route(
            "model_description_link",
            "ProductModelProductDescription",
            (("product_model_id", "product_model_id"), ("product_description_id", "product_description_id")),
        ),
        ch.Route("description", "ProductDescription", (("product_description_id", "product_description_id"),)),
    ),
)

TRACKED_BY_TABLE = {"Customer": CUSTOMER_TRACKED_COLUMNS, "Product": PRODUCT_TRACKED_COLUMNS}


def entity_view(src: SourceTables, spec: ch.EntitySpec) -> DataFrame:
    return ent.customer_entity(src) if spec is CUSTOMER else ent.product_entity(src)


# Root source table and key column of each entity.
ROOT_SOURCE = {"customer": ("shop_customer", "customer_id"), "product": ("product_catalog", "product_id")}


def entity_for_keys(src: SourceTables, spec: ch.EntitySpec, keys: DataFrame) -> DataFrame:
    """The entity view restricted to ``keys`` (column ``ct_key``).

    The root table is semi-joined with the (usually few) changed keys before
    the entity's joins, so the dependent tables meet a small side that
    adaptive execution broadcasts instead of shuffling every live entity.
    """
    table, col = ROOT_SOURCE[spec.name]
    wanted = keys.select(F.col("ct_key").alias(col)).distinct()
    narrowed = src.table(table).join(wanted, col, "left_semi")
    return entity_view(src.with_tables(**{table: narrowed}), spec)


def key_map(src: SourceTables, spec: ch.EntitySpec) -> DataFrame:
    return ent.customer_key_map(src) if spec is CUSTOMER else ent.product_key_map(src)


def entity_columns(spec: ch.EntitySpec) -> list[str]:
    return CUSTOMER_ENTITY_COLUMNS if spec is CUSTOMER else PRODUCT_ENTITY_COLUMNS


def last_sync_version(sync_log: DataFrame, pipeline: str) -> int | None:
    """Version reached by a pipeline's latest run: highest version, then later time, then run id."""
    row = (
        sync_log.where(F.col("pipeline_name") == pipeline)
        .orderBy(
            F.col("sync_ct_version").desc_nulls_last(),
            F.col("sync_timestamp").desc_nulls_last(),
            F.col("pipeline_run_id").desc_nulls_last(),
        )
        .select("sync_ct_version")
        .limit(1)
        .collect()
    )
    return row[0][0] if row else None


def current_version(log: DataFrame) -> int | None:
    """Highest committed change-log version, read once per run (the run's upper bound)."""
    return log.agg(F.max("version")).collect()[0][0]


def change_set(src: SourceTables, spec: ch.EntitySpec, since: int | None, upto: int | None,
               extraction_time: dt.datetime, entity: DataFrame | None = None) -> DataFrame:
    """One I, U or D per entity changed in ``(since, upto]`` with its current values.

    The labelled changes and the key map are each read by every route, and the
    per-entity changes twice (to narrow the entity build and to attach its
    values), so each is stored once instead of being recomputed per reader.
    """
    classified = materialize(ch.classify_changes(src.change_log, since, upto))
    changes = materialize(ch.entity_changes(classified, materialize(key_map(src, spec)), spec))
    if entity is None:
        entity = entity_for_keys(src, spec, changes.where(F.col("ct_operation") != "D"))
    view = entity
    return ch.attach_entity(changes, view, spec, entity_columns(spec), upto, extraction_time)


def change_set_since_last_sync(src: SourceTables, spec: ch.EntitySpec, now: dt.datetime | None = None,
                               since: int | None = None, upto: int | None = None) -> DataFrame:
    """Change set over (last synced version, current version], as an incremental run extracts it."""
    if since is None:
        since = last_sync_version(src.sync_log, spec.pipeline)
    if upto is None:
        upto = current_version(src.change_log)
    return change_set(src, spec, since, upto, local_wall_clock(now))


def initial_change_set(src: SourceTables, spec: ch.EntitySpec, now: dt.datetime | None = None,
                       customer_start: dt.datetime = CUSTOMER_START, upto: int | None = None) -> DataFrame:
    """The current snapshot as all-insert changes (customers from ``customer_start``,
    products from their sell start date)."""
    if upto is None:
        upto = current_version(src.change_log)
    view = entity_view(src, spec)
    start = ntz_lit(customer_start) if spec is CUSTOMER else F.col("sell_start_date")
    return ch.initial_change_set(view, spec, entity_columns(spec), upto, local_wall_clock(now), start)


# ---------------------------------------------------------------------------
# Queries over a source folder
# ---------------------------------------------------------------------------


def net_changes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.net_changes(SourceTables(spark, source_dir).change_log)


def classified_changes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.classify_changes(SourceTables(spark, source_dir).change_log)


def tracked_column_count_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.tracked_column_count(SourceTables(spark, source_dir).change_log, TRACKED_BY_TABLE)


def version_commit_time_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.version_commit_time(SourceTables(spark, source_dir).change_log)


def change_log_high_water_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ch.high_water(SourceTables(spark, source_dir).change_log)


def change_routes(src: SourceTables, spec: ch.EntitySpec, since: int | None = None,
                  upto: int | None = None) -> DataFrame:
    """Every (entity, route, change time) reached in ``(since, upto]``."""
    classified = materialize(ch.classify_changes(src.change_log, since, upto))
    return ch.route_changes(classified, materialize(key_map(src, spec)), spec)


def customer_change_routes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_routes(SourceTables(spark, source_dir), CUSTOMER)


def product_change_routes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_routes(SourceTables(spark, source_dir), PRODUCT)


def customer_change_set_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_set_since_last_sync(SourceTables(spark, source_dir), CUSTOMER)


def product_change_set_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_set_since_last_sync(SourceTables(spark, source_dir), PRODUCT)


def customer_initial_change_set_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return initial_change_set(SourceTables(spark, source_dir), CUSTOMER)


def product_initial_change_set_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return initial_change_set(SourceTables(spark, source_dir), PRODUCT)


def change_fanout(src: SourceTables) -> DataFrame:
    """How many entities each classified change of a dependent table reaches (fan-out skew)."""
    classified = materialize(ch.classify_changes(src.change_log))
    dependent = ["Address", "CustomerAddress", "ProductCategory", "ProductModel",
                 "ProductModelProductDescription", "ProductDescription"]
    changes = classified.where(F.col("source_table").isin(*dependent)).select(*ch.ROW_KEY)
    parts = []
    for spec in (CUSTOMER, PRODUCT):
        km = materialize(key_map(src, spec))
        for route in spec.routes:
            if route.source_table == spec.root_table:
                continue
            keys = km.select(spec.key, *[m for _, m in route.on]).distinct()
            rows = changes.where(F.col("source_table") == route.source_table)
            cond = None
            for c, m in route.on:
                term = rows[c] == keys[m]
                cond = term if cond is None else cond & term
            parts.append(rows.join(keys, cond, "inner").select(*[rows[c] for c in ch.ROW_KEY], keys[spec.key].alias("_entity")))
    # Every change appears once with no entity, so changes reaching nobody count zero.
    reached = changes.select(*ch.ROW_KEY, F.lit(None).cast("bigint").alias("_entity"))
    for p in parts:
        reached = reached.unionByName(p)
    return reached.groupBy(*ch.ROW_KEY).agg(F.count_distinct("_entity").cast("bigint").alias("reached"))


def change_fanout_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_fanout(SourceTables(spark, source_dir))


# Reference SQL (DuckDB) for the change-capture queries.
NET_CHANGES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (version, source_table, customer_id, address_id, product_id, product_category_id,
                      product_model_id, product_description_id) *
  FROM change_log
)
SELECT source_table, customer_id, address_id, product_id, product_category_id, product_model_id,
       product_description_id,
       arg_min(operation, version) AS first_operation,
       arg_max(operation, version) AS last_operation,
       CASE WHEN arg_min(operation, version) = 'I' THEN min(version) END AS creation_version,
       max(version) AS last_version,
       CASE WHEN bool_or(changed_columns IS NULL) THEN NULL
            ELSE list_sort(list_distinct(flatten(list(changed_columns)))) END AS changed_columns,
       count(*) AS change_count
FROM d
GROUP BY ALL
"""

CLASSIFIED_CHANGES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (version, source_table, customer_id, address_id, product_id, product_category_id,
                      product_model_id, product_description_id) *
  FROM change_log
), n AS (
  SELECT source_table, customer_id, address_id, product_id, product_category_id, product_model_id,
         product_description_id,
         arg_min(operation, version) AS f, arg_max(operation, version) AS l,
         arg_min(commit_time, version) AS ft, arg_max(commit_time, version) AS lt,
         CASE WHEN bool_or(changed_columns IS NULL) THEN NULL
              ELSE list_sort(list_distinct(flatten(list(changed_columns)))) END AS changed_columns
  FROM d GROUP BY ALL
)
SELECT source_table, customer_id, address_id, product_id, product_category_id, product_model_id,
       product_description_id,
       CASE WHEN f = 'I' THEN 'I' WHEN l = 'D' THEN 'D' ELSE 'U' END AS ct_operation,
       CASE WHEN f = 'I' THEN timezone('America/New_York', ft) END AS ct_insertion_time,
       timezone('America/New_York', lt) AS ct_last_mod_time,
       changed_columns
FROM n WHERE NOT (f = 'I' AND l = 'D')
"""

TRACKED_COLUMN_COUNT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (version, source_table, customer_id, address_id, product_id, product_category_id,
                      product_model_id, product_description_id) *
  FROM change_log
)
SELECT version, source_table, customer_id, address_id, product_id, product_category_id,
       product_model_id, product_description_id,
       CAST(CASE
         WHEN source_table = 'Customer' THEN
           CASE WHEN changed_columns IS NULL THEN 11 ELSE len(list_intersect(list_distinct(changed_columns),
             ['customer_id','name_style','title','first_name','middle_name','last_name','suffix',
              'company_name','sales_person','email_address','phone'])) END
         WHEN source_table = 'Product' THEN
           CASE WHEN changed_columns IS NULL THEN 13 ELSE len(list_intersect(list_distinct(changed_columns),
             ['product_id','name','product_number','color','standard_cost','list_price','size','weight',
              'product_category_id','product_model_id','sell_start_date','sell_end_date',
              'discontinued_date'])) END
       END AS INTEGER) AS tracked_count
FROM d
"""

VERSION_COMMIT_TIME_SQL = """
SELECT version, max(commit_time) AS commit_time,
       timezone('America/New_York', max(commit_time)) AS local_commit_time
FROM change_log WHERE version IS NOT NULL GROUP BY version
"""

CHANGE_LOG_HIGH_WATER_SQL = """
SELECT max(version) AS current_version, arg_max(commit_time, version) AS commit_time FROM change_log
"""


def _routes_sql(key_map_sql: str, parts: list[str]) -> str:
    return (
        "WITH c AS (" + CLASSIFIED_CHANGES_SQL + "), km AS (" + key_map_sql + ")\n"
        "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"
    )


def _tracked_list(cols: list[str]) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


# Reference SQL (DuckDB) for change routing: every (entity, route, change time) reached.
CUSTOMER_CHANGE_ROUTES_SQL = _routes_sql(ent.CUSTOMER_KEY_MAP_SQL, [
    "SELECT km.customer_id, 'customer' AS route, c.ct_last_mod_time FROM c JOIN km ON km.customer_id = c.customer_id "
    "WHERE c.source_table = 'Customer' AND (c.changed_columns IS NULL OR "
    f"len(list_intersect(c.changed_columns, {_tracked_list(CUSTOMER_TRACKED_COLUMNS)})) > 0)",
    "SELECT km.customer_id, 'address', c.ct_last_mod_time FROM c JOIN km ON km.address_id = c.address_id "
    "WHERE c.source_table = 'Address'",
    "SELECT km.customer_id, 'link', c.ct_last_mod_time FROM c JOIN km "
    "ON km.customer_id = c.customer_id AND km.address_id = c.address_id WHERE c.source_table = 'CustomerAddress'",
])

PRODUCT_CHANGE_ROUTES_SQL = _routes_sql(ent.PRODUCT_KEY_MAP_SQL, [
    "SELECT km.product_id, 'product' AS route, c.ct_last_mod_time FROM c JOIN km ON km.product_id = c.product_id "
    "WHERE c.source_table = 'Product' AND (c.changed_columns IS NULL OR "
    f"len(list_intersect(c.changed_columns, {_tracked_list(PRODUCT_TRACKED_COLUMNS)})) > 0)",
    "SELECT km.product_id, 'subcategory', c.ct_last_mod_time FROM c JOIN km "
    "ON km.product_subcategory_id = c.product_category_id WHERE c.source_table = 'ProductCategory'",
    "SELECT km.product_id, 'category', c.ct_last_mod_time FROM c JOIN km "
    "ON km.product_category_id = c.product_category_id WHERE c.source_table = 'ProductCategory'",
    "SELECT km.product_id, 'model', c.ct_last_mod_time FROM c JOIN km "
    "ON km.product_model_id = c.product_model_id WHERE c.source_table = 'ProductModel'",
    "SELECT km.product_id, 'model_description_link', c.ct_last_mod_time FROM c JOIN km "
    "ON km.product_model_id = c.product_model_id AND km.product_description_id = c.product_description_id "
    "WHERE c.source_table = 'ProductModelProductDescription'",
    "SELECT km.product_id, 'description', c.ct_last_mod_time FROM c JOIN km "
    "ON km.product_description_id = c.product_description_id WHERE c.source_table = 'ProductDescription'",
])

_KEYS = "source_table, customer_id, address_id, product_id, product_category_id, product_model_id, product_description_id"
_D = ", ".join(f"d.{k.strip()}" for k in _KEYS.split(","))

CHANGE_FANOUT_REPORT_SQL = (
    "WITH c AS (" + CLASSIFIED_CHANGES_SQL + "), ck AS (" + ent.CUSTOMER_KEY_MAP_SQL + "), pk AS ("
    + ent.PRODUCT_KEY_MAP_SQL + "),\n"
    "d AS (SELECT " + _KEYS + " FROM c WHERE source_table IN ('Address', 'CustomerAddress', 'ProductCategory', "
    "'ProductModel', 'ProductModelProductDescription', 'ProductDescription')),\n"
    "r AS (\n"
    f"  SELECT {_D}, ck.customer_id AS e FROM d JOIN ck ON d.source_table = 'Address' AND ck.address_id = d.address_id\n"
    f"  UNION ALL SELECT {_D}, ck.customer_id FROM d JOIN ck ON d.source_table = 'CustomerAddress' "
    "AND ck.customer_id = d.customer_id AND ck.address_id = d.address_id\n"
    f"  UNION ALL SELECT {_D}, pk.product_id FROM d JOIN pk ON d.source_table = 'ProductCategory' "
    "AND pk.product_subcategory_id = d.product_category_id\n"
    f"  UNION ALL SELECT {_D}, pk.product_id FROM d JOIN pk ON d.source_table = 'ProductCategory' "
    "AND pk.product_category_id = d.product_category_id\n"
    f"  UNION ALL SELECT {_D}, pk.product_id FROM d JOIN pk ON d.source_table = 'ProductModel' "
    "AND pk.product_model_id = d.product_model_id\n"
    f"  UNION ALL SELECT {_D}, pk.product_id FROM d JOIN pk ON d.source_table = 'ProductModelProductDescription' "
    "AND pk.product_model_id = d.product_model_id AND pk.product_description_id = d.product_description_id\n"
    f"  UNION ALL SELECT {_D}, pk.product_id FROM d JOIN pk ON d.source_table = 'ProductDescription' "
    "AND pk.product_description_id = d.product_description_id\n"
    "  UNION ALL SELECT " + _D + ", NULL FROM d\n"
    ")\n"
    "SELECT " + _KEYS + ", count(DISTINCT e) AS reached FROM r GROUP BY ALL"
)


def _change_set_sql(key: str, root_table: str, routes_sql: str, entity_sql: str, columns: list[str]) -> str:
    """Reference SQL of a change set over (``{since}``, ``{upto}``] with extraction time ``{extraction_time}``
    (placeholders filled with ``str.format``)."""
    window = "FROM change_log WHERE version > {since} AND version <= {upto}"
    classified = CLASSIFIED_CHANGES_SQL.replace("FROM change_log", window)
    routes = routes_sql.replace("WITH c AS (" + CLASSIFIED_CHANGES_SQL + ")", "WITH c AS (" + classified + ")")
    cols = ", ".join(f"e.{c}" for c in columns)
    nulls = ", ".join(f"NULL AS {c}" for c in columns)
    return (
        "WITH c AS (" + classified + "),\n"
        f"root AS (SELECT {key} AS ct_key, ct_operation, ct_insertion_time, ct_last_mod_time FROM c "
        f"WHERE source_table = '{root_table}' AND ct_operation IN ('I', 'D')),\n"
        "r AS (" + routes + "),\n"
        f"upd AS (SELECT {key} AS ct_key, 'U' AS ct_operation, CAST(NULL AS TIMESTAMP) AS ct_insertion_time, "
        f"max(ct_last_mod_time) AS ct_last_mod_time FROM r WHERE {key} NOT IN (SELECT ct_key FROM root) GROUP BY 1),\n"
        "ch AS (SELECT * FROM root UNION ALL SELECT * FROM upd),\n"
        "e AS (" + entity_sql + ")\n"
        "SELECT CAST({upto} AS BIGINT) AS ct_current_version, TIMESTAMP '{extraction_time}' AS extraction_time, "
        f"ch.ct_key, ch.ct_operation, ch.ct_insertion_time, ch.ct_last_mod_time, {cols}\n"
        f"FROM ch LEFT JOIN e ON e.{key} = ch.ct_key WHERE ch.ct_operation <> 'D'\n"
        "UNION ALL\n"
        "SELECT CAST({upto} AS BIGINT), TIMESTAMP '{extraction_time}', ct_key, ct_operation, ct_insertion_time, "
        f"ct_last_mod_time, {nulls} FROM ch WHERE ct_operation = 'D'"
    )


# Reference SQL templates (DuckDB) for the customer and product change sets.
CUSTOMER_CHANGE_SET_SQL = _change_set_sql("customer_id", "Customer", CUSTOMER_CHANGE_ROUTES_SQL,
                                          ent.CUSTOMER_ENTITY_SQL, CUSTOMER_ENTITY_COLUMNS)
PRODUCT_CHANGE_SET_SQL = _change_set_sql("product_id", "Product", PRODUCT_CHANGE_ROUTES_SQL,
                                         ent.PRODUCT_ENTITY_SQL, PRODUCT_ENTITY_COLUMNS)
