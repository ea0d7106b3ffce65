"""Customer and product history: first load, bootstrap and incremental type 2 loads.

These are the pure DataFrame builds; ``dimforge.plans.jobs`` wraps them with
landing, quarantine, history versions and the sync log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timefn import CUSTOMER_START, local_wall_clock
from dimforge.operators import changes as ch
from dimforge.operators import scd
from dimforge.operators.quality import staging_violations
from dimforge.plans.changesets import (
    CUSTOMER,
    PRODUCT,
    change_set,
    current_version,
    entity_columns,
    entity_view,
    initial_change_set,
    last_sync_version,
)
from dimforge.plans import entities as ent_sql
from dimforge.sources.schemas import (
    CUSTOMER_ENTITY_COLUMNS,
    CUSTOMER_STAGING_RULES,
    PRODUCT_ENTITY_COLUMNS,
    PRODUCT_STAGING_RULES,
)
from dimforge.session import materialize
from dimforge.sources.tables import SourceTables

def staging_rules(spec: ch.EntitySpec):
    return CUSTOMER_STAGING_RULES if spec is CUSTOMER else PRODUCT_STAGING_RULES


def history_columns(spec: ch.EntitySpec) -> list[str]:
    return [scd.SK] + entity_columns(spec) + [scd.EFF, scd.EXP, scd.CUR]


def stage_violations(src: SourceTables, spec: ch.EntitySpec) -> DataFrame:
    """Entities whose rows break the staging table's not-null, length or unique-key rules."""
    return staging_violations(entity_view(src, spec), staging_rules(spec), spec.key)


def quarantine_split(rows: DataFrame, key_col: str, spec: ch.EntitySpec,
                     only_ops: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (accepted, quarantined with reasons) by the staging rules.

    With ``only_ops``, only rows whose ``ct_operation`` is listed are checked
    (delete rows carry no attributes and always pass). Inserts and updates of
    entities that the source no longer holds are left out of both: there is no
    value to store, and the delete has its own row in this change set or another.
    """
    rows = rows.where(F.col(spec.key).isNotNull() | (F.col("ct_operation") == "D"))
    checked = rows if only_ops is None else rows.where(F.col("ct_operation").isin(*only_ops))
    bad = staging_violations(checked, staging_rules(spec), spec.key)
    if only_ops is None:
        bad_keys = bad.select(F.col(spec.key).alias("_bad_key"))
        accepted = rows.join(bad_keys, rows[key_col] == bad_keys["_bad_key"], "left_anti")
    else:
        bad_keys = bad.select(F.col(spec.key).alias("_bad_key"))
        flagged = rows.join(bad_keys, rows[key_col] == bad_keys["_bad_key"], "left")
        accepted = flagged.where(
            F.col("_bad_key").isNull() | ~F.col("ct_operation").isin(*only_ops)
        ).drop("_bad_key")
    return accepted, bad


def initial_history(src: SourceTables, spec: ch.EntitySpec, now: dt.datetime | None = None,
                    customer_start: dt.datetime = CUSTOMER_START, changes: DataFrame | None = None,
                    upto: int | None = None) -> DataFrame:
    """First history: one open row per entity passing the staging checks, keys 1, 2, … by business key."""
    if changes is None:
        changes = initial_change_set(src, spec, now, customer_start, upto=upto)
    accepted, _ = quarantine_split(changes, "ct_key", spec)
    # The staged rows are stored once: numbering reads them twice (key-range
    # statistics, then the numbered rows).
    staged = materialize(accepted)
    return scd.history_from_inserts(staged, entity_columns(spec)).select(*history_columns(spec))


def created_since(src: SourceTables, spec: ch.EntitySpec, since: int | None, upto: int | None) -> DataFrame:
    """Entities whose root row is labelled I in ``(since, upto]``."""
    classified = ch.classify_changes(src.change_log, since, upto)
    return classified.where(
        (F.col("source_table") == spec.root_table) & (F.col("ct_operation") == "I")
    ).select(F.col(spec.key)).distinct()


def bootstrap_history(src: SourceTables, spec: ch.EntitySpec, since: int | None, upto: int | None,
                      now: dt.datetime | None = None) -> DataFrame:
    """History consistent with sync position ``since``, built from the current snapshot.

    Used to adopt an existing sync log: the snapshot's entities minus those
    created after ``since``, which the next incremental run inserts itself.
    """
    hist = initial_history(src, spec, now, upto=upto)
    created = created_since(src, spec, since, upto)
    return hist.join(created, spec.key, "left_anti").select(*history_columns(spec))


def incremental_history(history: DataFrame, changes: DataFrame, spec: ch.EntitySpec,
                        start_after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one change set: quarantine failing I/U rows, then type 2 maintenance.

    Returns (new history, quarantined keys with reasons).
    """
    accepted, bad = quarantine_split(changes, "ct_key", spec, only_ops=("I", "U"))
    new_hist = scd.apply_scd2(history, accepted, spec.key, entity_columns(spec), start_after)
    return new_hist.select(*history_columns(spec)), bad


def replayed_history(src: SourceTables, spec: ch.EntitySpec, now: dt.datetime | None = None) -> DataFrame:
    """History after bootstrapping at the last synced version and applying all later changes."""
    since = last_sync_version(src.sync_log, spec.pipeline)
    upto = current_version(src.change_log)
    base = materialize(bootstrap_history(src, spec, since, upto, now))
    changes = materialize(change_set(src, spec, since, upto, local_wall_clock(now)))
    hist, _ = incremental_history(base, changes, spec)
    return materialize(hist)


# ---------------------------------------------------------------------------
# Read queries over a source folder (pure builds, nothing written)
# ---------------------------------------------------------------------------


def customer_stage_violations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_violations(SourceTables(spark, source_dir), CUSTOMER)


def product_stage_violations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_violations(SourceTables(spark, source_dir), PRODUCT)


# Reference SQL (DuckDB) for the staging checks of the customer entity.
CUSTOMER_STAGE_VIOLATIONS_SQL = """
WITH e AS (
  SELECT c.customer_id, c.name_style, c.title, c.first_name, c.middle_name, c.last_name, c.suffix,
         c.company_name, c.sales_person, c.email_address, c.phone,
         a.address_line1 AS l1, a.address_line2 AS l2, a.city, a.state_province AS sp,
         a.country_region AS cr, a.postal_code AS pc
  FROM shop_customer c
  LEFT JOIN customer_address_link k
    ON k.customer_id = c.customer_id AND lower(rtrim(k.address_type)) = 'main office'
  LEFT JOIN postal_address a ON a.address_id = k.address_id
), v AS (
  SELECT customer_id, unnest([
    CASE WHEN name_style IS NULL THEN 'not_null:name_style' END,
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN l1 IS NULL THEN 'not_null:main_office_address_line1' END,
    CASE WHEN city IS NULL THEN 'not_null:main_office_city' END,
    CASE WHEN sp IS NULL THEN 'not_null:main_office_state_province' END,
    CASE WHEN cr IS NULL THEN 'not_null:main_office_country_region' END,
    CASE WHEN pc IS NULL THEN 'not_null:main_office_postal_code' END,
    CASE WHEN length(title) > 8 THEN 'length:title' END,
    CASE WHEN length(first_name) > 50 THEN 'length:first_name' END,
    CASE WHEN length(middle_name) > 50 THEN 'length:middle_name' END,
    CASE WHEN length(last_name) > 50 THEN 'length:last_name' END,
    CASE WHEN length(suffix) > 10 THEN 'length:suffix' END,
    CASE WHEN length(company_name) > 128 THEN 'length:company_name' END,
    CASE WHEN length(sales_person) > 256 THEN 'length:sales_person' END,
    CASE WHEN length(email_address) > 50 THEN 'length:email_address' END,
    CASE WHEN length(phone) > 25 THEN 'length:phone' END,
    CASE WHEN length(l1) > 60 THEN 'length:main_office_address_line1' END,
    CASE WHEN length(l2) > 60 THEN 'length:main_office_address_line2' END,
    CASE WHEN length(city) > 30 THEN 'length:main_office_city' END,
    CASE WHEN length(sp) > 50 THEN 'length:main_office_state_province' END,
    CASE WHEN length(cr) > 50 THEN 'length:main_office_country_region' END,
    CASE WHEN length(pc) > 15 THEN 'length:main_office_postal_code' END
  ]) AS rule FROM e
  UNION ALL
  SELECT customer_id, 'duplicate_key' FROM e GROUP BY customer_id HAVING count(*) > 1
)
SELECT customer_id, list_sort(list_distinct(list(rule))) AS violations
FROM v WHERE rule IS NOT NULL GROUP BY customer_id
"""

# Reference SQL (DuckDB) for the staging checks of the product entity.
PRODUCT_STAGE_VIOLATIONS_SQL = """
WITH md AS (
  SELECT m.product_model_id, m.name AS product_model,
         coalesce(d.description, 'Not Available') AS product_model_description
  FROM product_model m
  LEFT JOIN model_description_link l
    ON l.product_model_id = m.product_model_id AND lower(rtrim(l.culture)) = 'en'
  LEFT JOIN product_description d ON d.product_description_id = l.product_description_id
), cats AS (
  SELECT c.product_category_id AS cat_id, c.name AS sub, p.name AS cat
  FROM product_category c JOIN product_category p ON p.product_category_id = c.parent_product_category_id
  WHERE c.parent_product_category_id IS NOT NULL
), e AS (
  SELECT pr.product_id, pr.name, pr.product_number, pr.color, pr.standard_cost, pr.list_price, pr.size,
         pr.sell_start_date, md.product_model AS pm, md.product_model_description AS pmd, cats.sub, cats.cat
  FROM product_catalog pr
  LEFT JOIN md ON md.product_model_id = pr.product_model_id
  LEFT JOIN cats ON cats.cat_id = pr.product_category_id
), v AS (
  SELECT product_id, unnest([
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN product_number IS NULL THEN 'not_null:product_number' END,
    CASE WHEN standard_cost IS NULL THEN 'not_null:standard_cost' END,
    CASE WHEN list_price IS NULL THEN 'not_null:list_price' END,
    CASE WHEN sell_start_date IS NULL THEN 'not_null:sell_start_date' END,
    CASE WHEN pm IS NULL THEN 'not_null:product_model' END,
    CASE WHEN pmd IS NULL THEN 'not_null:product_model_description' END,
    CASE WHEN sub IS NULL THEN 'not_null:product_subcategory' END,
    CASE WHEN cat IS NULL THEN 'not_null:product_category' END,
    CASE WHEN length(name) > 50 THEN 'length:name' END,
    CASE WHEN length(product_number) > 25 THEN 'length:product_number' END,
    CASE WHEN length(color) > 15 THEN 'length:color' END,
    CASE WHEN length(size) > 5 THEN 'length:size' END,
    CASE WHEN length(pm) > 50 THEN 'length:product_model' END,
    CASE WHEN length(pmd) > 400 THEN 'length:product_model_description' END,
    CASE WHEN length(sub) > 50 THEN 'length:product_subcategory' END,
    CASE WHEN length(cat) > 50 THEN 'length:product_category' END
  ]) AS rule FROM e
  UNION ALL
  SELECT product_id, 'duplicate_key' FROM e GROUP BY product_id HAVING count(*) > 1
)
SELECT product_id, list_sort(list_distinct(list(rule))) AS violations
FROM v WHERE rule IS NOT NULL GROUP BY product_id
"""


def _initial_history_sql(key: str, entity_sql: str, violations_sql: str, columns: list[str], effective: str) -> str:
    cols = ", ".join(columns)
    return (
        "WITH e AS (" + entity_sql + "), v AS (" + violations_sql + ")\n"
        f"SELECT row_number() OVER (ORDER BY {key}) AS surrogate_key, {cols}, {effective} AS row_effective_date, "
        "TIMESTAMP '9999-12-31 00:00:00' AS row_expiration_date, true AS row_current_flag\n"
        f"FROM e WHERE {key} NOT IN (SELECT {key} FROM v)"
    )


# Reference SQL (DuckDB) for the first-load histories of the current snapshot.
CUSTOMER_INITIAL_HISTORY_SQL = _initial_history_sql(
    "customer_id", ent_sql.CUSTOMER_ENTITY_SQL, CUSTOMER_STAGE_VIOLATIONS_SQL, CUSTOMER_ENTITY_COLUMNS,
    "TIMESTAMP '1900-01-01 00:00:00'")
PRODUCT_INITIAL_HISTORY_SQL = _initial_history_sql(
    "product_id", ent_sql.PRODUCT_ENTITY_SQL, PRODUCT_STAGE_VIOLATIONS_SQL, PRODUCT_ENTITY_COLUMNS,
    "sell_start_date")
