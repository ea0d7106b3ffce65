"""Best-fit packing of token pieces into training sequences of a fixed length.

Documents are tokenized where they lie. Packing needs lengths only, and there
are at most ``capacity`` different ones, so the plan is made from how often each
length occurs: best-fit decreasing over runs of equal pieces, the same bins that
packing piece by piece would give. Each piece then finds its place from its rank
among the pieces of its length, without any large shuffle.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch
from dimforge.llm.tokens import piece_encoder

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, task string, rank long")


class OpenBins:
    """Segment tree over remaining capacities: finds the tightest one that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = np.zeros(2 * self.leaves, bool)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` bins numbered from ``first`` have ``room`` left."""
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return run

    def _mark(self, room: int, found: bool) -> None:
        i = room + self.leaves
        self.any[i] = found
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``, in logarithmic time."""
        i = length + self.leaves
        while not self.any[i]:
            while i & 1:  # a right child: everything below the parent was seen
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.leaves


def best_fit_decreasing(lengths: dict[int, int], capacity: int) -> tuple[dict[int, np.ndarray], int]:
    """Places for all pieces, given how many there are of each length; and the number of bins.

    A place is a row (first rank, pieces per bin, first bin, offset): the pieces
    of that length from the first rank on fill consecutive bins.
    """
    bins, used, places = OpenBins(capacity), 0, defaultdict(list)
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            room = bins.tightest(length)
            first, count = bins.take(room) if room else (used, max(1, left // (capacity // length)))
            if not room:
                room, used = capacity, used + count
            # The bin just filled stays the tightest while another piece fits.
            each = min(room // length, left)
            filled = min(count, left // each)
            places[length].append((rank, each, first, capacity - room))
            bins.add(room, first + filled, count - filled)
            bins.add(room - each * length, first, filled)
            rank, left = rank + filled * each, left - filled * each
    return {k: np.array(v, np.int64) for k, v in places.items()}, used


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` tokens.

    Every piece but the first of a cut document is full. A null or empty text
    gives one piece with the end id alone; repeated rows are packed as often as
    they occur. ``rank`` numbers a task's pieces of each length. ``with_ids``
    adds the ids as little-endian unsigned 32-bit integers.
    """

    def pieces(batches):
        encoder, task, seen = piece_encoder(tokenizer), uuid.uuid4().hex, defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = memoryview(encoder.encode(text) + end)
                n = len(ids) // 4
                first = n % capacity or capacity
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[4 * start:4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), task, seen[stop - start])
                                + ((bytes(part),) if with_ids else ()))
                    seen[stop - start] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
            names = [f.split()[0] for f in PIECES.split(", ")] + ["ids"] * with_ids
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = PIECES + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
         with_ids: bool = False) -> DataFrame:
    """Place every document's tokens into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset (and
    the ids on demand), a row for each piece. An empty table gives no rows.
    """
    run = Scratch(docs.sparkSession, "packing")
    pieces = run.save(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces")
    counts = pieces.groupBy("length", "task").agg((F.max("rank") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = run.save(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, _ = best_fit_decreasing(totals, capacity)

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "place"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for size in np.unique(length):
                mine = np.flatnonzero(length == size)
                rows = places[size]
                first, each, sequence0, offset0 = rows[np.searchsorted(rows[:, 0], rank[mine], "right") - 1].T
                sequence[mine] = sequence0 + (rank[mine] - first) // each
                offset[mine] = offset0 + (rank[mine] - first) % each * size
            kept = batch.drop_columns(["place"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    ranked = (pieces.join(counts.select("length", "task", "before"), ["length", "task"])
              .withColumn("place", F.col("rank") + F.col("before")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = ", ".join(f"{c} {t}" for c, t in ranked.select(*columns).dtypes)
    return ranked.select(*columns, "place").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, joined in order; ``packed`` must hold the ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in packed sequences of 1,024 tokens."""
    packed = pack(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file(), with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
