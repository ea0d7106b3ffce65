"""Log probabilities of texts: prediction by partial matching, beside a plain word-frequency model.

A text is read as its lower-case words, joined by single spaces and closed by an
end mark. The matching model predicts each byte from the longest context of up to
five bytes seen in training. Where the byte never followed a context, the model
pays for an escape and goes on with the next shorter one, leaving out all bytes
that the longer one would have offered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch
from dimforge.llm.words import mix, word_hashes, words

ORDER = 5
#: A context seen less often predicts worse than a shorter one, so the model starts below it.
SUPPORT = 8
END = b"\n"
#: The largest number that two bytes make.
PAIR = 0xFFFF
#: Bytes and hashes handled at once, so that memory does not follow the length of a text.
SLICE = 1 << 20
END_WORD = word_hashes([END])[0]


class Lookup:
    """Positions of 64-bit keys in a table, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.known = keys
        bits = max(4, (4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys, self.place = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.place[slot] < 0
            taken, first = np.unique(slot[free], return_index=True)
            mine = left[free][first]
            self.keys[taken], self.place[taken] = keys[mine], mine
            again = self.place[slot] != left
            left, slot = left[again], (slot[again] + 1) & self.mask

    def __reduce__(self):
        return Lookup, (self.known,)  # small on the wire; each process lays out the table again

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for keys that the table lacks."""
        slot = self._slot(keys)
        found = self.place[slot]
        open_ = np.flatnonzero((self.keys[slot] != keys) & (found >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found[open_] = self.place[slot[open_]]
            open_ = open_[(self.keys[slot[open_]] != keys[open_]) & (found[open_] >= 0)]
        return found


class Tally:
    """Counts of 64-bit values, merged whenever many wait."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, values: np.ndarray) -> None:
        self.parts.append(np.unique(values, return_counts=True))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > 4 * SLICE:
            self.parts = [self.total()]
            self.waiting = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        values, place = np.unique(np.concatenate([p[0] for p in self.parts]), return_inverse=True)
        return values, np.bincount(place, np.concatenate([p[1] for p in self.parts])).astype(np.int64)


def stream(tokens: list[bytes]) -> bytes:
    """A text as the model reads it, after as many end marks as a context holds."""
    return END * ORDER + b" ".join(tokens) + END


def gram_slices(data: bytes) -> Iterator[np.ndarray]:
    """For each byte after the first ``ORDER``: its context and the byte itself as one number."""
    values = np.frombuffer(data, np.uint8)
    for at in range(ORDER, len(values), SLICE):
        upto = min(len(values), at + SLICE)
        codes = np.zeros(upto - at, np.uint64)
        for i in range(ORDER, -1, -1):
            codes = codes << np.uint64(8) | values[at - i:upto - i]
        yield codes


def document_streams(texts: list[list[bytes]]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Streams of several texts joined up to a slice's size, and the length of each."""
    parts, lengths = [], []
    for tokens in texts:
        parts.append(stream(tokens))
        lengths.append(len(parts[-1]))
        if sum(lengths[-1:]) > SLICE or len(parts) >= 512:
            yield b"".join(parts), np.array(lengths)
            parts, lengths = [], []
    if parts:
        yield b"".join(parts), np.array(lengths)


class MatchingModel:
    """Contexts of zero to ``ORDER`` bytes with the bytes that followed them.

    An escape costs half a count for each different byte, which those bytes give
    up. ``grams`` are full contexts with the following byte, as numbers.

    A model can be one part of a larger one: then it has all grams whose context
    ends with a pair of bytes from ``first`` to ``last``, scores nothing else, and
    takes the counts of single bytes after single bytes from ``short``, which
    covers the whole.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, first: int = 0, last: int = PAIR,
                 short: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels, self.first, self.last, self.short = [], first, last, short
        for order in range(ORDER, -1, -1):
            context, place, kinds = np.unique(grams >> np.uint64(8), return_inverse=True, return_counts=True)
            self.levels.append({"grams": grams, "counts": counts, "context": context, "place": place, "kinds": kinds,
                                "total": np.bincount(place, counts, len(context))})
            if order:
                grams, shorter = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_inverse=True)
                self.levels[-1]["shorter"] = shorter
                counts = np.bincount(shorter, counts, len(grams)).astype(np.int64)
                if order == 2 and short is not None:
                    self.levels[-1]["shorter"] = np.searchsorted(short[0], grams)[shorter]
                    grams, counts = short
        for longer, level in zip(self.levels, self.levels[1:]):
            # What is left of the shorter context without the bytes that the longer one has.
            mine = level["place"][longer["shorter"]]
            suffix = np.zeros(len(longer["context"]), np.int64)
            suffix[longer["place"]] = mine
            seen = np.bincount(longer["place"], level["counts"][longer["shorter"]], len(suffix))
            longer["left"] = level["total"][suffix] - seen if len(suffix) else np.zeros(0)
            longer["kinds_left"] = level["kinds"][suffix] - longer["kinds"] if len(suffix) else np.zeros(0)
        top = self.levels[0]
        firm = top["total"][top["place"]] >= SUPPORT
        self.lookup = Lookup(top["grams"][firm])
        self.top = np.log10((top["counts"] - 0.5) / top["total"][top["place"]])[firm].astype(np.float32)
        self.top = np.append(self.top, np.float32(0))

    def __reduce__(self):
        return MatchingModel, (self.levels[0]["grams"], self.levels[0]["counts"], self.first, self.last, self.short)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        if self.short is None:
            return self._log10(codes)
        pair = codes >> np.uint64(8) & np.uint64(PAIR)
        mine, value = (pair >= self.first) & (pair <= self.last), np.zeros(len(codes))
        value[mine] = self._log10(codes[mine])
        return value

    def _log10(self, codes: np.ndarray) -> np.ndarray:
        found = self.lookup.find(codes)
        value = self.top[found].astype(np.float64)
        missed = np.flatnonzero(found < 0)
        if len(missed):
            value[missed] = self._escaped(codes[missed])
        return value

    def _escaped(self, codes: np.ndarray) -> np.ndarray:
        value, done = np.zeros(len(codes)), np.zeros(len(codes), bool)
        total, kinds = np.zeros(len(codes)), np.zeros(len(codes))  # of the next context, if a longer one was left
        for order, level in zip(range(ORDER, -1, -1), self.levels):
            gram = codes & np.uint64((1 << 8 * (order + 1)) - 1)
            context, at = gram >> np.uint64(8), np.zeros(len(codes), np.int64)
            known = np.zeros(len(codes), bool)
            if len(level["context"]):
                at = np.minimum(np.searchsorted(level["context"], context), len(level["context"]) - 1)
                known = (level["context"][at] == context) & ((level["total"][at] >= SUPPORT) | (order == 0))
                fresh = known & (total == 0) & (kinds == 0)
                total, kinds = np.where(fresh, level["total"][at], total), np.where(fresh, level["kinds"][at], kinds)
                g = np.minimum(np.searchsorted(level["grams"], gram), len(level["grams"]) - 1)
                hit = known & ~done & (level["grams"][g] == gram)
                value[hit] += np.log10((level["counts"][g[hit]] - 0.5) / total[hit])
                done |= hit
            leave = known & ~done & (total > 0)
            value[leave] += np.log10(0.5 * kinds[leave] / total[leave])
            if order and len(level["context"]):
                total, kinds = np.where(known, level["left"][at], 0), np.where(known, level["kinds_left"][at], 0)
        unseen = 256 - len(self.levels[-1]["grams"])
        value[~done] -= np.log10(max(1, unseen))
        return value

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """log10 probability of each text, given by its words."""
        out = []
        for data, lengths in document_streams(texts):
            value = np.concatenate([np.zeros(ORDER), *map(self.log10, gram_slices(data))])
            starts = np.cumsum(lengths) - lengths
            value[(starts[:, None] + np.arange(ORDER)).ravel()] = 0
            out.append(np.add.reduceat(value, starts))
        return np.concatenate(out) if out else np.zeros(0)


def _counts(texts: DataFrame, values: Callable[[list[list[bytes]]], Iterator[np.ndarray]], run: Scratch, name: str):
    """(value, count) over all texts."""

    def count(batches):
        tally = Tally()
        for batch in batches:
            for found in values([words(t) for t in batch.column(0).to_pylist()]):
                tally.add(found)
        value, number = tally.total()
        for at in range(0, len(value), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array(value[at:at + SLICE].view(np.int64)),
                                              pa.array(number[at:at + SLICE])], ["value", "number"])

    rows = texts.mapInArrow(count, "value long, number long")
    return run.save(rows.groupBy("value").agg(F.sum("number").alias("number")), name)


def _word_values(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), 512):
        part = texts[at:at + 512]
        yield np.append(word_hashes([w for t in part for w in t]), np.full(len(part), END_WORD))


def _gram_values(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    for data, lengths in document_streams(texts):
        inner = np.ones(len(data), bool)
        inner[((np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER)).ravel()] = False
        at = ORDER
        for codes in gram_slices(data):
            yield codes[inner[at:at + len(codes)]]
            at += len(codes)


def matching_models(grams: DataFrame, nodes: int) -> Iterator[MatchingModel]:
    """The model of all counted grams, in parts of about ``nodes`` entries; a text's score is the sum over the parts.

    Grams are dealt by the last two bytes of their context, so a part has every
    context of two bytes and more that its scores need.
    """
    pair = F.shiftright("value", 8).bitwiseAND(PAIR)
    sizes = grams.groupBy(pair.alias("pair")).count().orderBy("pair").collect()  # at most 65,536 rows
    parts, room = [], 0
    for row in sizes:
        if not parts or row["count"] > room:
            parts.append(row.pair)
            room = nodes
        room -= row["count"]
    short = None
    if len(parts) > 1:
        short = _sorted_counts(grams.groupBy(F.col("value").bitwiseAND(PAIR).alias("value")).agg(F.sum("number").alias("number")))
    bounds = [0, *parts[1:], PAIR + 1]
    for first, after in zip(bounds, bounds[1:]):
        part = grams if short is None else grams.where(pair.between(first, after - 1))
        yield MatchingModel(*_sorted_counts(part), first, after - 1, short)


def _sorted_counts(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = grams.select("value", "number").toArrow()
    codes = table.column("value").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table.column("number").to_numpy()[order]


def score_texts(docs: DataFrame, training: F.Column, common_words: int = 1 << 19,
                nodes: int = 4_000_000) -> DataFrame:
    """Both models' log10 probability of every text, learnt from the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score for
    every row. Null and empty texts consist of the end mark alone. Counts of the
    ``common_words`` most frequent words go to every task; the other words of
    each text meet their counts in a join. A matching model of more than
    ``nodes`` entries goes to the tasks in parts, each of which reads all texts.
    """
    spark, run = docs.sparkSession, Scratch(docs.sparkSession, "text-probability")
    taught = docs.where(training).select(F.col("text").cast("binary"))
    vocabulary = _counts(taught, _word_values, run, "words")
    grams = _counts(taught, _gram_values, run, "grams")
    model, *others = [spark.sparkContext.broadcast(part) for part in matching_models(grams, nodes)]
    n, v = vocabulary.agg(F.coalesce(F.sum("number"), F.lit(0)), F.count("*")).first()
    whole = np.log10(n + 0.5 * (v + 1))
    top = vocabulary.orderBy(F.desc("number"), "value").limit(common_words).toArrow()
    common = spark.sparkContext.broadcast((Lookup(top.column(0).to_numpy().view(np.uint64)),
                                           np.append(np.log10(top.column(1).to_numpy() + 0.5), 0.0)))

    def score(batches):
        lookup, logs = common.value
        for batch in batches:
            texts = [words(t) for t in batch.column(2).to_pylist()]
            rows = []
            for at in range(0, len(texts), 512):
                part = texts[at:at + 512]
                sizes = np.array([len(t) + 1 for t in part])
                hashes = np.insert(word_hashes([w for t in part for w in t]), np.cumsum(sizes - 1), END_WORD)
                found, starts = lookup.find(hashes), np.cumsum(sizes) - sizes
                base, known = np.add.reduceat(logs[found], starts), np.add.reduceat((found >= 0).astype(np.int64), starts)
                other, ends = hashes[found < 0].view(np.int64), np.cumsum(sizes - known)
                rows += zip(sizes.tolist(), known.tolist(), base.tolist(), np.split(other, ends[:-1]))
            tokens, known, base, other = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(other, pa.list_(pa.int64())),
                 pa.array(model.value.scores(texts), pa.float64())],
                ["row", "doc_id", "n_tokens", "known", "base", "other", "score"])

    def score_part(part):
        def score(batches):
            for batch in batches:
                value = part.value.scores([words(t) for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value, pa.float64())], ["row", "part"])

        return score

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                         F.col("text").cast("binary"))
    if others:
        source = run.save(source, "texts")  # every part must meet the same row numbers
    scored = run.save(source.mapInArrow(score, "row long, doc_id long, n_tokens long, known long, base double, "
                                               "other array<long>, score double"), "scored")
    if others:
        parts = [source.select("row", "text").mapInArrow(score_part(p), "row long, part double") for p in others]
        more = run.save(reduce(DataFrame.union, parts).groupBy("row").agg(F.sum("part").alias("part")), "parts")
        scored = scored.join(more, "row").withColumn("score", F.col("score") + F.col("part"))
    rare = (scored.select("row", F.explode("other").alias("value")).join(vocabulary, "value", "left")
            .groupBy("row").agg(F.count("number").alias("more"),
                                F.sum(F.log10(F.coalesce("number", F.lit(0)) + 0.5)).alias("rest")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(whole)).alias("base_score"), "score")


def text_probability_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both models' scores of every document, learnt without the fold that is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs, ~out).withColumn("held_out", out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
