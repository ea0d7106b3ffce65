"""A Merkle tree over a table: one digest that stands for every row.

Each row is a leaf. Leaves of one group stand in the order of their ids; runs of
eight nodes become their common digest until one is left, and the groups' last
nodes are joined likewise. A row's proof is the digests beside its path: with
them anyone can fold the row up to the root and see whether it has changed.

No row is sorted to find its place. Each group's ids are kept as a compressed
bitmap, stored as the words that are not empty, with a directory of how many
rows come before each word. A row's place is that number plus the bits below its
own. Nodes with nearby places are then reduced together, in arrays that their
places index.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch

FANOUT = 8
#: Nodes that one call reduces: three levels of runs.
LEVELS = 3
SPAN = FANOUT**LEVELS
#: Ranges of bitmap words; each is numbered by itself.
RANGES = 256
#: The word of rows without an id: below that of every id.
NO_ID = -(1 << 58) - 1


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all columns, each as its length in bytes, a colon and its value; ``-`` for null."""
    values = [c.cast("string") for c in columns]
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def place_rows(rows: DataFrame, run: Scratch) -> DataFrame:
    """Replace ``grp`` and ``id`` by tree (the group's number), place (from 0) and n (rows of the group).

    Groups are numbered in the order of their names' bytes, null first. Rows with
    equal ids stand side by side, ordered by their leaf; those without one come first.
    """
    word, bit = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)), F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")
    rows = rows.withColumns({"word": word, "bit": bit})
    one = F.expr("shiftleft(1L, bit)")
    words = run.save(rows.groupBy("grp", "word").agg(F.bit_or(one).alias("bits"), F.count("*").alias("held")), "words")
    bounds = words.agg(F.percentile_approx("word", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).collect()[0][0]
    splits = [-math.inf, *sorted({float(b) for b in bounds or [0]}), math.inf]
    words = Bucketizer(splits=splits, inputCol="word", outputCol="range").transform(words)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    ranges = words.groupBy("grp", "range").agg(F.sum("held").alias("held"))  # at most RANGES rows a group
    ranges = ranges.select("grp", "range", F.coalesce(F.sum("held").over(before("grp").orderBy("range")), F.lit(0)).alias("earlier"),
                           F.sum("held").over(Window.partitionBy("grp")).alias("n"))
    trees = ranges.select("grp", "n").distinct().withColumn("tree", F.row_number().over(Window.orderBy("grp")) - 1)  # a row a group
    ranges = ranges.drop("n").withColumnRenamed("grp", "g").join(trees, F.col("g").eqNullSafe(F.col("grp"))).drop("g")
    inside = F.coalesce(F.sum("held").over(before("grp", "range").orderBy("word")), F.lit(0))
    words = words.withColumn("inside", inside).select(F.col("grp").alias("g"), F.col("range").alias("r"), "word", "bits", "held", "inside")
    directory = run.save(words.join(ranges, F.col("g").eqNullSafe(F.col("grp")) & (F.col("r") == F.col("range"))).select(
        "g", F.col("word").alias("w"), "bits", "held", (F.col("inside") + F.col("earlier")).alias("start"), "tree", "n"), "directory")
    placed = rows.join(directory, F.col("grp").eqNullSafe(F.col("g")) & (F.col("word") == F.col("w")))
    alone = F.col("held") == F.bit_count("bits")
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    found = placed.where(alone).withColumn("place", F.col("start") + below)
    if not directory.where(~alone).isEmpty():  # ids that occur more than once
        order = Window.partitionBy("tree", "word").orderBy("id", "leaf", "claimed")
        found = found.unionByName(placed.where(~alone).withColumn("place", F.col("start") + F.row_number().over(order) - 1))
    return found.withColumn("place", F.col("place").cast("long")).drop("grp", "word", "bit", "g", "w", "bits", "held", "start")


def levels(nodes: list[str], n: int) -> list[list[str]]:
    """The nodes and what they become, level by level; ``n`` is how many the whole tree has beside them."""
    found = [nodes]
    for _ in range(LEVELS):
        if n == 1:
            break
        nodes = [digest(*nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        n = -(-n // FANOUT)
        found.append(nodes)
    return found


def slots(table: pa.Table) -> tuple[list[str], list[int]]:
    """A group's nodes in an array indexed by place, and each row's index in it."""
    at = [p % SPAN for p in table.column("place").to_pylist()]
    nodes = [""] * len(at)
    for i, node in zip(at, table.column("node").to_pylist()):
        nodes[i] = node
    return nodes, at


def by_span(nodes: DataFrame):
    return nodes.withColumn("span", F.expr(f"place div {SPAN}")).groupBy("tree", "span")


def reduce_nodes(nodes: DataFrame) -> DataFrame:
    """Join up to SPAN neighbouring nodes of a tree to one: tree, place, n, node."""

    def reduce(table: pa.Table) -> pa.Table:
        n, first = table.column("n")[0].as_py(), table.column("place")[0].as_py()
        top = levels(slots(table)[0], n)[-1]
        return pa.table({"tree": table.column("tree")[:1], "place": [first // SPAN], "n": [-(-n // SPAN)], "node": top})

    return by_span(nodes.select("tree", "place", "n", "node")).applyInArrow(reduce, "tree int, place long, n long, node string")


def beside(nodes: list[list[str]], at: int) -> tuple[list[int], list[str]]:
    """For each level below the last: the node's index in its run, and the run's other nodes."""
    places, others = [], []
    for level in nodes[:-1]:
        run = at - at % FANOUT
        places.append(at - run)
        others.append("".join(level[run:at]) + "".join(level[at + 1:run + FANOUT]))
        at //= FANOUT
    return places, others


def fold(node: str, places: list[int], others: list[str]) -> str:
    """The root that ``node`` leads to with the digests beside its path."""
    for place, run in zip(places, others):
        node = digest(run[:64 * place], node, run[64 * place:])
    return node


def proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each node the path from it to the root, given those of the nodes that ``reduce_nodes`` made of them.

    All columns of ``nodes`` stay; places and others describe the path, roots the
    last nodes of the trees that it runs through.
    """
    kept, lists = nodes.columns, {"places": pa.list_(pa.int32()), "others": pa.list_(pa.string()), "roots": pa.list_(pa.string())}

    def extend(own: pa.Table, up: pa.Table) -> pa.Table:
        array, at = slots(own)
        tree = levels(array, own.column("n")[0].as_py())
        places, others, roots = (up.column(c)[0].as_py() for c in lists)
        paths = [(p + places, o + others, roots) for p, o in (beside(tree, i) for i in at)]
        added = [pa.array(c, t) for c, t in zip(zip(*paths), lists.values())]
        return pa.table([*own.select(kept).columns, *added], [*kept, *lists])

    schema = ", ".join(f"{c} {t}" for c, t in nodes.dtypes) + ", places array<int>, others array<string>, roots array<string>"
    above = above.select("tree", F.col("place").alias("span"), *lists)
    return by_span(nodes).cogroup(above.groupBy("tree", "span")).applyInArrow(extend, schema)


def climb(nodes: DataFrame, n: int, run: Scratch) -> list[DataFrame]:
    """The stored nodes of each round until every tree has one; ``n`` is the size of the largest tree."""
    rounds = [nodes]
    while n > 1:
        rounds.append(run.save(reduce_nodes(rounds[-1]), "nodes"))
        n = -(-n // SPAN)
    return rounds


def manifest(rows: DataFrame, group: str, row_id: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Build the tree of ``rows`` and check each row against its root.

    ``leaf`` is a row's digest (see ``row_digest``) and ``claimed`` the digest to
    check in its place, for example of the row as someone else holds it now.
    Returns for each row: id, leaf, claimed, subroot (its group's last node), root,
    places and others (its proof: index in its run and the run's other nodes,
    level by level), folded_root (from the claimed digest and the proof) and
    verified. Repeated rows are leaves of their own, rows without an id come
    first in their group, rows without a group form one. An empty table gives no rows.
    """
    run = Scratch(rows.sparkSession, "manifest")
    leaves = run.save(rows.select(F.col(group).cast("string").alias("grp"), F.col(row_id).cast("long").alias("id"),
                                  leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed")), "leaves")
    placed = run.save(place_rows(leaves, run).withColumnRenamed("leaf", "node"), "placed")
    groups, largest = placed.where("place = 0").agg(F.count("*"), F.max("n")).collect()[0]
    inner = climb(placed, largest or 0, run)
    tops = inner[-1].select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(groups).cast("long").alias("n"), "node")
    outer = climb(tops, groups, run)
    paths = outer[-1].select("tree", "place", F.expr("array()").cast("array<int>").alias("places"),
                             F.expr("array()").cast("array<string>").alias("others"), F.array("node").alias("roots"))
    for nodes in outer[-2::-1]:
        paths = proofs(nodes, paths)
    # From a group's number among the groups to the last node of its own tree.
    subroots = inner[-1].select("tree", "node")
    paths = paths.select(F.col("place").cast("int").alias("tree"), "places", "others", "roots").join(subroots, "tree").select(
        "tree", F.lit(0).cast("long").alias("place"), "places", "others", F.concat(F.array("node"), "roots").alias("roots"))
    for nodes in inner[-2::-1]:
        paths = proofs(nodes, paths)
    if len(inner) == 1:
        paths = placed.join(paths.drop("place"), "tree")

    def check(batches):
        for batch in batches:
            folded = [fold(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("claimed", "places", "others")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(folded, pa.string())], [*batch.schema.names, "folded_root"])

    found = paths.select("id", F.col("node").alias("leaf"), "claimed", F.col("roots")[0].alias("subroot"),
                         F.element_at("roots", -1).alias("root"), "places", "others")
    schema = ", ".join(f"{c} {t}" for c, t in found.dtypes)
    return found.mapInArrow(check, f"{schema}, folded_root string").withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document against the corpus root; a third of them is checked with its text in lower case."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*first, F.col("text"))
    found = manifest(docs, "lang", "doc_id", leaf, F.when(altered, row_digest(*first, lower)).otherwise(leaf))
    proof = F.sha2(F.array_join("others", "").cast("binary"), 256)
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
