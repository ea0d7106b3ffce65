"""Set-based source changes as jobs (reprice a model, split a category), and
deriving change masks by comparing two snapshots of a tracked table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timefn import local_wall_clock, ntz_lit
from dimforge.operators import mutations as mut
from dimforge.operators.quality import union_all
from dimforge.plans.entities import main_office_links
from dimforge.plans.source_ops import prune_idle_customers, reprice_model, split_category
from dimforge.session import materialize, new_run_dir
from dimforge.sources.tables import SourceTables


def differing_ranges(before: DataFrame, after: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """Ranges of ``width`` keys whose rows differ between two snapshots, by a checksum of each range.

    Each side is read once and summed up where it lies. A range's checksum is the
    number of its rows with the sum and the exclusive or of their 64-bit hashes.
    """
    # Hashing skips NULLs, so whether a value is NULL is hashed as well.
    row = F.xxhash64(key, *columns, *[F.col(c).isNull() for c in columns])
    sums = [F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("sum"), F.bit_xor(row).alias("xor")]
    sides = [t.groupBy(key_range(key, width).alias("range")).agg(*sums).withColumn("side", F.lit(i)) for i, t in enumerate((before, after))]
    both = sides[0].unionByName(sides[1]).groupBy("range").agg(
        F.count("*").alias("sides"), *[(F.min(c) != F.max(c)).alias(c) for c in ("rows", "sum", "xor")])
    return both.where((F.col("sides") == 1) | F.col("rows") | F.col("sum") | F.col("xor")).select("range")


def key_range(key: str, width: int) -> Column:
    """The number of the range that an integer key lies in; NULL keys have one of their own."""
    return F.coalesce(F.floor(F.col(key) / width), F.lit(-(1 << 62)))


def changed_columns(before: DataFrame, after: DataFrame, key: str, columns: list[str] | None = None,
                    width: int = 1024) -> DataFrame:
    """(key, operation, changed_columns) for rows that differ between two snapshots.

    Only ranges of ``width`` keys whose checksums differ are compared row by row,
    so between large snapshots with few changes hardly any row is shuffled.
    There, a full outer join on the key: rows only in ``after`` are I, only in
    ``before`` are D (both with a NULL mask, meaning all columns); rows in
    both with at least one column differing (NULL-safe) are U with the sorted
    names of the differing columns.
    """
    columns = columns or [c for c in after.columns if c != key]
    ranges = materialize(differing_ranges(before, after, key, columns, width))
    before, after = (t.join(ranges, key_range(key, width) == F.col("range"), "left_semi") for t in (before, after))
    b = before.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    a = after.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    j = b.join(a, "_k", "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in columns
    ]))
    op = (
        F.when(F.col("_in_b").isNull(), F.lit("I"))
        .when(F.col("_in_a").isNull(), F.lit("D"))
        .otherwise(F.lit("U"))
    )
    out = j.select(F.col("_k").alias(key), op.alias("operation"),
                   F.when(op == "U", F.array_sort(diff)).alias("changed_columns"))
    return out.where((F.col("operation") != "U") | (F.size("changed_columns") > 0))


@dataclass(frozen=True)
class OfficeMoves:
    """What moving main offices commits: the replaced links, both whole new tables and the change-log rows."""

    replaced: DataFrame
    addresses: DataFrame
    links: DataFrame
    log_rows: DataFrame


def move_main_offices(src: SourceTables, moves: DataFrame, commit_time: dt.datetime | None = None) -> OfficeMoves:
    """Move customers' main offices to new addresses in one commit.

    ``moves`` has a row per customer: customer_id, move_id (a unique integer) and the
    columns of the new address. Each gets an id above all that any table refers to,
    in move_id order. One link to it replaces all main-office links of the customer;
    old addresses and other links stay. Customers without a main office don't move.
    """
    version = (src.change_log.agg(F.max("version")).collect()[0][0] or 0) + 1
    commit_time = commit_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp, link = ntz_lit(local_wall_clock(commit_time)), src.customer_address_link
    offices = main_office_links(link).distinct()
    used = union_all([t.select(F.col(c).alias("address_id")) for t, c in (
        (src.postal_address, "address_id"), (link, "address_id"), (src.order_header, "ship_to_address_id"),
        (src.order_header, "bill_to_address_id"), (src.change_log, "address_id"))])
    moving = materialize(mut.next_ids(moves.join(offices, "customer_id", "left_semi"), used, "address_id", "move_id"))
    new_addresses = moving.select(*[stamp.alias(c) if c == "modified_date" else F.col(c) for c in src.postal_address.columns])
    replaced = materialize(offices.withColumnRenamed("address_id", "old_address_id").join(
        moving.select("customer_id", "move_id", F.col("address_id").alias("new_address_id")), "customer_id"))
    moved = mut.repoint(link, "address_id", replaced, "old_address_id", "new_address_id", within=("customer_id",))
    new = moved.join(moving.select("customer_id", "address_id"), ["customer_id", "address_id"], "left_semi").dropDuplicates(
        ["customer_id", "address_id"])
    new = new.withColumns({"address_type": F.lit("Main Office"), "modified_date": stamp}).select(*link.columns)
    kept = moved.join(moving.select("customer_id", "address_id"), ["customer_id", "address_id"], "left_anti").select(*link.columns)
    log_rows = union_all([mut.change_rows(keys, table, operation, version, commit_time) for keys, table, operation in (
        (new_addresses.select("address_id"), "Address", "I"),
        (replaced.select("customer_id", F.col("old_address_id").alias("address_id")), "CustomerAddress", "D"),
        (new.select("customer_id", "address_id"), "CustomerAddress", "I"))])
    return OfficeMoves(replaced.withColumn("version", F.lit(version).cast("bigint")),
                       src.postal_address.unionByName(new_addresses), kept.unionByName(new), log_rows)


def reprice_model_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprice model 1 by 5%: write the new product table and the extended change log; return changed rows."""
    src = SourceTables(spark, source_dir)
    changed, updated, log_rows = reprice_model(src.product_catalog, src.change_log)
    out = new_run_dir(spark, "reprice")
    updated.write.parquet(f"{out}/product_catalog.parquet")
    src.change_log.unionByName(log_rows).write.parquet(f"{out}/change_log.parquet")
    return changed


def split_category_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the largest subcategory by colour: write both tables and the change log; return its commit."""
    src = SourceTables(spark, source_dir)
    cats, prods, log_rows = split_category(src.product_category, src.product_catalog, src.change_log)
    out = new_run_dir(spark, "split-category")
    cats.write.parquet(f"{out}/product_category.parquet")
    prods.write.parquet(f"{out}/product_catalog.parquet")
    src.change_log.unionByName(log_rows).write.parquet(f"{out}/change_log.parquet")
    return spark.read.parquet(f"{out}/change_log.parquet").where(
        F.col("version") == log_rows.agg(F.max("version")).collect()[0][0]
    )


def changed_columns_from_snapshots_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masks of two real changes, found by diffing snapshots: a model reprice (product
    updates) and the pruning of idle customers (customer deletes)."""
    src = SourceTables(spark, source_dir)
    _, repriced, _ = reprice_model(src.product_catalog, src.change_log)
    pruned, _ = prune_idle_customers(src.shop_customer, src.customer_address_link, src.order_header)
    products = changed_columns(src.product_catalog, repriced, "product_id").select(
        F.lit("Product").alias("source_table"), F.lit(None).cast("bigint").alias("customer_id"),
        "product_id", "operation", "changed_columns")
    customers = changed_columns(src.shop_customer, pruned, "customer_id").select(
        F.lit("Customer").alias("source_table"), "customer_id", F.lit(None).cast("bigint").alias("product_id"),
        "operation", "changed_columns")
    return products.unionByName(customers)
