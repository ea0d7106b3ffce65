"""Near duplicates by b-bit MinHash.

1. Texts with equal shingle sets form one class. A class keeps its band keys and
   the low bits of its minima, packed.
2. Classes that share a band key are candidates. The packed bits give an estimate
   of their similarity, corrected for bits that agree by chance.
3. Candidates are confirmed on the full sets: first each class with its likeliest
   bucket leader, which joins most of a large group of near copies. Then all pairs
   that are still in different components are compared in blocks, each pair in its
   first common band. Only links leave the blocks, so no list of pairs grows with
   the square of a group, and no link between components is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.components import components
from dimforge.llm.scratch import Scratch, rows_per_batch
from dimforge.llm.words import mix, shingle_set

BANDS, ROWS = 24, 5  # a pair at similarity 0.8 shares no band in 7 of 100,000 cases
MINIMA = BANDS * ROWS
BITS = 4
#: Candidates estimated this far below the threshold are dropped: about 3.5 standard errors.
SLACK = 0.13
#: Classes and bytes of shingle sets that are compared with as many others at once.
CHUNK = 512
CHUNK_BYTES = 1 << 22
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
PACKED = -(-MINIMA * BITS // 64)  # 64-bit words of packed minima
_ONES = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of ``MINIMA`` hash functions."""
    low = np.full(MINIMA, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, len(shingles) // 2048 + 1):
        low = np.minimum(low, (part * _FACTORS[:, None]).min(1))
    return low


def packed_bits(low: np.ndarray) -> bytes:
    """The lowest ``BITS`` bits of the minima's upper halves, two to a byte."""
    kept = (low >> np.uint64(32)).astype(np.uint8) & 15
    return (kept[::2] << 4 | kept[1::2]).tobytes() + bytes(-MINIMA // 2 % 8)


def band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = mix(keys) + column
    return mix(keys).astype(np.int64)


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarities of all rows of ``one`` to all of ``other``, from differing bits in the packed minima."""
    differ = np.zeros((len(one), len(other)), np.int64)
    for i in range(one.shape[1]):
        x = one[:, None, i] ^ other[None, :, i]
        x |= x >> np.uint64(1)
        x |= x >> np.uint64(2)
        differ += np.bitwise_count(x & _ONES)
    chance = 2.0**-BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def common_shingles(one: list[np.ndarray], other: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """How many shingles each wanted pair of sets shares; 0 for the others."""
    both = np.zeros(wanted.shape, np.int64)
    x, y = np.nonzero(wanted)
    if len(x) < 64:
        for i, j in zip(x.tolist(), y.tolist()):
            both[i, j] = len(np.intersect1d(one[i], other[j], assume_unique=True))
        return both
    known = np.intersect1d(np.concatenate(one), np.concatenate(other))

    def places(sets):
        column = np.searchsorted(known, np.concatenate(sets))
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        found = known[np.minimum(column, len(known) - 1)] == np.concatenate(sets)
        order = np.argsort(column[found], kind="stable")
        return row[found][order], column[found][order]

    if len(known):
        sides = [places(one), places(other)]
        for start in range(0, len(known), 4096):  # a slice of the shingles as columns of zeros and ones
            marks = []
            for (row, column), sets in zip(sides, (one, other)):
                a, b = np.searchsorted(column, [start, start + 4096])
                marks.append(np.zeros((len(sets), 4096), np.float32))
                marks[-1][row[a:b], column[a:b] - start] = 1
            both += (marks[0] @ marks[1].T).astype(np.int64)
    return both * wanted


def _unpack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document its number of shingles, a key of the whole set, band keys and packed minima.

    Half of each band key follows the minima, to tell the first band that two sets share.
    """

    def sign(batches):
        for batch in batches:
            sizes, keys, bands, bits = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, shingle)
                low = minima(found) if len(found) else None
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(None if low is None else band_keys(low))
                bits.append(None if low is None else packed_bits(low) + bands[-1].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def confirm(batches):
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                if len(one) > len(other):
                    one, other = other, one
                at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                both = int(np.count_nonzero(other[at] == one))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one, other = (sets.select(F.col("rep").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "a_set", "b_set")
            .mapInArrow(confirm, "a long, b long"))


def _likeliest_leader(members: DataFrame, bits: DataFrame, least: float) -> DataFrame:
    """For each class the bucket leader with the highest estimate; a leader is its bucket's smallest id."""

    def rate(batches):
        for batch in batches:
            one, other = (_unpack(batch.column(c))[:, :PACKED] for c in (2, 3))
            x = one ^ other
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            same = 1 - np.bitwise_count(x & _ONES).sum(1) / MINIMA
            value = (same - 2.0**-BITS) / (1 - 2.0**-BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(value)], ["a", "b", "value"])

    leaders = members.groupBy("band").agg(F.min("rep").alias("b"))
    pairs = members.join(leaders, "band").where("rep <> b").select(F.col("rep").alias("a"), "b").distinct()
    rated = (pairs.join(bits.select(F.col("rep").alias("a"), F.col("bits").alias("a_bits")), "a")
             .join(bits.select(F.col("rep").alias("b"), F.col("bits").alias("b_bits")), "b")
             .select("a", "b", "a_bits", "b_bits").mapInArrow(rate, "a long, b long, value double"))
    return rated.where(F.col("value") >= least).groupBy("a").agg(F.max_by("b", "value").alias("b"))


def _open_pairs(packed: np.ndarray, part: np.ndarray, packed2: np.ndarray, part2: np.ndarray, at: int,
                least: float) -> np.ndarray:
    """Which pairs are likely, in different components, and share no band before the one at ``at``."""
    wanted = (estimate(packed[:, :PACKED], packed2[:, :PACKED]) >= least) & (part[:, None] != part2)
    bands, bands2 = (np.ascontiguousarray(p[:, PACKED:]).view(np.int32) for p in (packed, packed2))
    for earlier in range(at):
        if wanted.any():
            wanted &= bands[:, None, earlier] != bands2[:, earlier]
    return wanted


def _chunks(placed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (at, rest, whole) that bring each bucket's members outside its largest component to all its members."""
    grouped = lambda rows, name: rows.groupBy("band", "at", "chunk").agg(
        F.collect_list(F.struct(*columns)).alias(name)).drop("chunk")
    return (grouped(placed.where("component <> main"), "rest").join(grouped(placed, "whole").drop("at"), "band")
            .select("band", "at", "rest", "whole"))


def _fields(chunk: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    ids, part, packed, *sets = (chunk.values.field(i) for i in range(chunk.values.type.num_fields))
    return (ids.to_numpy(), part.to_numpy(), _unpack(packed),
            [np.frombuffer(s, np.uint64) for s in sets[0].to_pylist()] if sets else [])


def _links_between(members: DataFrame, bits: DataFrame, sets: DataFrame, parts: DataFrame, percent: int,
                   run: Scratch) -> DataFrame:
    """Confirmed links (a, b) from classes to other components, of all candidates that are not yet connected."""
    least = percent / 100 - SLACK

    def likely(batches):
        for batch in batches:
            found = set()
            for band, at, *sides in zip(*batch.columns):
                (ids, part, low, _), (ids2, part2, low2, _) = map(_fields, sides)
                wanted = _open_pairs(low, part, low2, part2, at.as_py(), least)
                for rep in (*ids[wanted.any(1)].tolist(), *ids2[wanted.any(0)].tolist()):
                    found.add((band.as_py(), rep))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["band", "rep"])

    def confirm(batches):
        for batch in batches:
            one, other = [], []
            for at, *sides in zip(*batch.columns[1:]):
                (ids, part, low, own), (ids2, part2, low2, own2) = map(_fields, sides)
                wanted = _open_pairs(low, part, low2, part2, at.as_py(), least)
                both = common_shingles(own, own2, wanted)
                union = np.array([len(s) for s in own])[:, None] + np.array([len(s) for s in own2]) - both
                x, y = np.nonzero(wanted & (100 * both >= percent * union))
                # One link from a class to each other component is enough.
                _, first = np.unique(np.column_stack([ids[x], part2[y]]), axis=0, return_index=True)
                one.append(ids[x[first]])
                other.append(ids2[y[first]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in (one, other)], ["a", "b"])

    placed = (members.join(bits, "rep").join(parts.withColumnRenamed("id", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    main = placed.groupBy("band", "component").count().groupBy("band").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("n"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    chunk = lambda number: F.pmod(F.xxhash64("rep"), F.ceil(number)).cast("int")
    placed = run.save(placed.join(main, "band").withColumn("chunk", chunk(F.col("n") / CHUNK)), "placed")
    columns = ["rep", "component", "bits"]
    with rows_per_batch(run.spark, 256):
        open_ = run.save(_chunks(placed, columns).mapInArrow(likely, "band long, rep long").distinct(), "open")
    weighed = placed.drop("chunk", "n").join(open_, ["band", "rep"]).join(sets, "rep")
    sizes = weighed.groupBy("band").agg(F.greatest(F.count("*") / CHUNK, F.sum(F.length("shingles")) / CHUNK_BYTES).alias("n"))
    with rows_per_batch(run.spark, 4):
        return run.save(_chunks(weighed.join(sizes, "band").withColumn("chunk", chunk(F.col("n"))), [*columns, "shingles"])
                        .mapInArrow(confirm, "a long, b long").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Rows are linked where their shingle sets share at least ``percent`` of their
    union. Null, empty and blank texts are linked with nothing; rows without an
    id are kept and take no part. Rows with one id count as one document.
    """
    spark = docs.sparkSession
    run = Scratch(spark, "near-duplicates")
    signed = run.save(signatures(docs, shingle), "signatures")
    classes = run.save(signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "classes")
    banded = classes.select("rep", F.posexplode("bands").alias("at", "band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = run.save(banded.join(shared, "band"), "members")
    several = members.select("rep").distinct()
    bits = run.save(classes.join(several, "rep", "left_semi").select("rep", "bits"), "bits")

    def sets_of(batches):
        for batch in batches:
            found = [shingle_set(t, shingle).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["rep", "shingles"])

    sets = run.save(docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("binary"))
                    .join(several, "rep", "left_semi").mapInArrow(sets_of, "rep long, shingles binary"), "sets")
    pairs = run.save(_likeliest_leader(members, bits, percent / 100 - SLACK), "pairs")
    parts = run.save(components(_confirmed(pairs, sets, percent), run), "parts")
    more = _links_between(members, bits, sets, parts, percent, run)
    if not more.isEmpty():
        stars = parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
        parts = components(stars.union(more), run)
    named = (signed.join(classes.select("set_key", "rep"), "set_key", "left")
             .join(parts.withColumnRenamed("id", "rep"), "rep", "left"))
    component = F.coalesce("component", "rep", "doc_id")
    result = run.save(named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "result")
    run.drop(signed, classes, members, bits, sets)
    return result


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets share at least 85 % of their union."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3, percent=85)
