"""Benchmark decontamination by template: finds questions whose numbers, names or units were changed.

Texts become templates: numbers, names and units give way to typed placeholders.
Documents and benchmark items meet in a join on hashes of five-word template
windows. What filled the placeholders must then fit: one value of the item always
stands for one value of the document.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.scratch import Scratch
from dimforge.llm.words import window_hashes

NUMBER, UNIT, NAME, END = (np.uint64(1 << i) for i in range(4))
FLAGS = np.uint64(15)
UNITS = frozenset(b"""mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs pound pounds oz
    ounce ounces ton tons tonne tonnes ml l liter liters litre litres gallon gallons s sec second seconds min minute
    minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur
    gbp percent % degree degrees mph kmh km/h w kw kwh v j kj cal kcal hz khz mhz ghz kb mb gb tb""".split())
_EDGE = b"""!"#&'()*+,-./:;<=>?@[\\]^_`{|}~"""
_NUMBER = re.compile(rb"[$+-]?\d[\d.,:/]*(?:st|nd|rd|th|%|[a-zA-Z]{1,3})?|(?:" + b"|".join(
    b"one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
    .split()) + rb")", re.I)
_FILTER_BITS = 22
WINDOW = 5


def folded(word: bytes) -> str:
    """A word without case, in any script."""
    return word.decode("utf-8", "replace").casefold()


class WordCodes(dict):
    """A word's hash without outer punctuation and case; its lowest bits tell numbers, units, names and ends."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        bare = word.strip(_EDGE)
        shown, lower = bare.decode("utf-8", "replace"), folded(bare)
        flags = int(END) if word.rstrip(b"\"')]")[-1:] in b".!?:" else 0
        if _NUMBER.fullmatch(bare):
            flags |= int(NUMBER)
        elif bare.lower() in UNITS:
            flags |= int(UNIT)
        if shown[:1].isupper() and not shown.isupper():
            flags |= int(NAME)
        code = self[word] = xxhash.xxh3_64_intdigest(lower) & ~15 | flags
        return code


def template(text: bytes | None, codes: WordCodes) -> tuple[list[bytes], list[tuple[np.ndarray, np.ndarray]]]:
    """Words, and the readings of the text: word hashes with placeholders put in, and which words gave way to one.

    A unit counts after a number only, and a capital marks a name only where no
    sentence starts. Copies in lower case or in capitals do not show their names,
    so a text with names has a second reading, in which names stay words.
    """
    words = text.split() if text else []
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    if not words:
        return words, []
    before = np.append(END, coded[:-1])
    number = coded & NUMBER > 0
    unit = (coded & UNIT > 0) & (before & NUMBER > 0)
    measure = number | unit
    name = ~measure & (coded & NAME > 0) & (before & END == 0)
    plain = np.where(measure, number * NUMBER + unit * UNIT, coded & ~FLAGS)
    return words, [(np.where(name, NAME, plain), measure | name)] + [(plain, measure)] * bool(name.any())


def _filled(slots: np.ndarray, size: int) -> np.ndarray:
    """How many words of each window are placeholders."""
    upto = np.concatenate([[0], np.cumsum(slots)])
    return upto[size:] - upto[:-size]


def template_windows(table: DataFrame, id_col: str, filter_words: np.ndarray | None = None,
                     short: tuple[int, ...] = ()) -> DataFrame:
    """The template windows of whole texts: id, reading, window hash, position and what fills its placeholders.

    Texts under five words are one window; windows of placeholders alone are
    left out, for they would match any list of numbers or names. ``filter_words``
    holds a bit for each hash prefix that the other side has; with it, windows
    that are the same in both readings come once. Longer texts are also cut into
    windows of the ``short`` sizes, to meet texts under five words.
    """

    def cut(batches):
        codes = WordCodes()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, readings = template(text, codes)
                sizes = {min(WINDOW, len(words)), *(n for n in short if n < len(words))}
                for size, (reading, (coded, slots)) in product(sizes, enumerate(readings)):
                    filled = _filled(slots, size)
                    wanted = filled < size
                    if reading and filter_words is not None:
                        wanted &= filled < _filled(readings[0][1], size)
                    starts = np.flatnonzero(wanted)
                    found = window_hashes(coded, size, starts)
                    if filter_words is not None:
                        place = found >> np.uint64(64 - _FILTER_BITS)
                        met = filter_words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0
                        starts, found = starts[met], found[met]
                    for at, window in zip(starts.tolist(), found.view(np.int64).tolist()):
                        values = [folded(words[i].strip(_EDGE)) for i in range(at, at + size) if slots[i]] if filled[at] else []
                        rows.append((key, reading, window, at, values))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [id_col, "reading", "window", "at", "slots"])

    source = table.select(F.col(id_col).cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(cut, f"{id_col} long, reading int, window long, at int, slots array<string>")


def _passages(matches: DataFrame) -> DataFrame:
    """Each match once for every passage of its document that could be a copy of the item.

    In a copy, document and item positions keep their distance. A passage takes
    in one distance, or distances that lie within a quarter of the item's length,
    for words put in or left out; or else it is the whole document, for an item
    whose parts lie far apart.
    """
    apart, room = F.col("at") - F.col("item_at"), F.greatest(F.lit(2), F.floor(F.col("windows") / 4)).cast("int")
    near = F.floor(apart / room).cast("int")
    kinds = [("exact", apart), ("near", near), ("near", near - 1), ("whole", F.lit(0))]
    return matches.withColumn("passage", F.explode(F.array(*(
        F.struct(F.lit(kind).alias("kind"), place.alias("place")) for kind, place in kinds))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, agreement: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units.

    A row for each (doc_id, item_id) where a passage of the document has at least
    ``similarity`` of the item's template windows and at least ``agreement`` of
    the item's placeholder values stand for one value of the passage each.
    Names count as placeholders or as words, whichever fits.
    ``similarity``, ``agreement`` and ``reworded`` (placeholder values that
    differ) describe the passage closest to the item. Null or empty texts and
    rows without an id match nothing; repeated rows count once.
    """
    run = Scratch(docs.sparkSession, "decontaminate")
    items = run.save(template_windows(benchmark.where("item_id IS NOT NULL"), "item_id").distinct(), "items")
    place = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    bits = (items.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - _FILTER_BITS}) & 63 as int))"))
                 .alias("bits")).collect())  # at most 65,536 rows, however many items there are
    filter_words = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
    for row in bits:
        filter_words[row.word] = np.int64(row.bits).astype(np.uint64)
    sizes = items.groupBy("item_id", "reading").agg(F.countDistinct("window").alias("windows"))
    words = F.size(F.expr(r"regexp_extract_all(text, '[^ \\t-\\r]+', 0)"))
    short = benchmark.select(words.alias("n")).where(F.col("n").between(1, WINDOW - 1)).distinct().collect()
    met = run.save(template_windows(docs.where("doc_id IS NOT NULL"), "doc_id", filter_words, tuple(r.n for r in short)).drop("reading"), "windows").join(
        items.select("item_id", "reading", "window", F.col("at").alias("item_at"), F.col("slots").alias("asked")), "window")
    # No passage has more of an item than its whole document.
    both = ["doc_id", "item_id", "reading"]
    likely = (met.groupBy(*both).agg(F.countDistinct("window").alias("found")).join(sizes, ["item_id", "reading"])
              .where(F.col("found") / F.col("windows") >= similarity).select(*both, "windows"))
    passages = run.save(_passages(met.join(likely, both)), "passages")
    key = [*both, "passage"]
    found = (passages.groupBy(*key).agg((F.countDistinct("window") / F.first("windows")).alias("similarity"))
             .where(F.col("similarity") >= similarity))
    pair = F.explode(F.arrays_zip("asked", "slots"))
    values = (passages.select(*key, pair.alias("v")).groupBy(*key, "v.asked", "v.slots").count()
              .groupBy(*key, "asked").agg(F.max("count").alias("most"), F.sum("count").alias("all"),
                                          F.max_by("slots", "count").alias("told"))
              .groupBy(*key).agg((F.sum("most") / F.sum("all")).alias("agreement"),
                                 F.sum((F.col("asked") != F.col("told")).cast("long")).alias("reworded")))
    closest = F.max(F.struct("similarity", "agreement", (-F.col("reworded")).alias("kept"))).alias("best")
    return (found.join(values, key, "left").fillna({"agreement": 1.0, "reworded": 0})
            .where(F.col("agreement") >= agreement).groupBy("doc_id", "item_id").agg(closest)
            .select("doc_id", "item_id", "best.similarity", "best.agreement", (-F.col("best.kept")).alias("reworded")))


def benchmark_leaks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return find_leaks(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
