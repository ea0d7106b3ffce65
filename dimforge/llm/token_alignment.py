"""Which tokens of two vocabularies cover the same bytes of a text.

Tokens are ranges of bytes. ``pandas.merge_asof`` finds, for the start of each
token, the other side's token that covers it; both directions together give all
pairs that overlap. Where the two tokens of a pair end together, a group ends:
the smallest runs of tokens on both sides that stand for the same bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dimforge.llm.packing import tokenizer_file
from dimforge.llm.scratch import Scratch
from dimforge.llm.tokens import piece_encoder, text_slices

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
#: Words kept for each vocabulary and worker process, and bytes of text aligned at once: they bound a worker's memory.
WORDS, SLICE = 250_000, 1 << 17
#: A space after one character and before another; no entry of a piece vocabulary reaches across it.
_WORD_GAP = re.compile(rb"(?<=[^ ])(?= [^ ])")


class WordPieces(dict):
    """Encodes texts by a piece vocabulary word by word, remembering each word's ids as bytes.

    Merges happen inside vocabulary entries only. If none holds a space after
    another character, joining the words' ids gives the ids of the whole text.
    """

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.whole = any("▁" in p.lstrip("▁") for p in pieces)

    def __missing__(self, word: bytes) -> bytes:
        """Ids of ``word`` behind a space, which the model adds."""
        if len(self) >= WORDS:
            self.clear()
        ids = array("I", self.model.encode(word.decode("utf-8", "replace"))).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if self.whole or not text:
            return self[text]
        words = text.split(b" ")
        if b"" in words:  # runs of spaces belong to the word before them
            words = [w[1:] if i else w for i, w in enumerate(_WORD_GAP.split(text))]
        return b"".join(map(self.__getitem__, words))


class Aligner:
    """Aligns a byte-level vocabulary (A) with a piece vocabulary (B)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = piece_encoder(byte_level, plain=True), WordPieces(pieces)
        self.a.entries = WORDS
        letters = {c: b for b, c in self.a.letters.items()}
        vocabulary = self.a.tokenizer.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
        self.bytes = a_bytes, self.b.bytes
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in self.bytes]
        # Every id as text, followed by what separates it from the next one: inside a run of tokens, or after its end.
        self.words = [f"{i}{mark}" for side, marks in zip(self.bytes, (",|", ",;")) for mark in marks
                      for i in range(len(side))]

    def ids(self, text: bytes) -> tuple[bytes, bytes]:
        """Both sides' ids of a space and ``text``; none if a side's tokens don't spell exactly that."""
        spelled = b" " + text
        ids = self.a.encode(spelled), self.b.encode(text)
        same = text and all(b"".join(map(side.__getitem__, memoryview(i).cast("I"))) == spelled
                            for side, i in zip(self.bytes, ids))
        return ids if same else (b"", b"")

    def align(self, texts: list[bytes]) -> pa.RecordBatch:
        """A row for each text: numbers of tokens, groups and links, the groups as text, the links' id pairs."""
        pairs = [self.ids(t) for t in texts]
        counts = [np.array([len(p[side]) // 4 for p in pairs], np.int64) for side in (0, 1)]
        ids = [np.frombuffer(b"".join(p[side] for p in pairs), np.uint32).astype(np.int64) for side in (0, 1)]
        # Places count on from text to text, so each place names its text too and no pair joins two texts.
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        link = self.linked(*ends)
        a = np.flatnonzero(link >= 0)  # in order of their common ends
        b = link[a]
        # A token's group is the number of common ends before its own end.
        groups = [np.searchsorted(ends[0][a], e) for e in ends]
        last = [np.zeros(len(i), np.int64) for i in ids]
        last[0][a] = last[1][b] = 1
        # In the text, a group's A tokens stand after all earlier B tokens, its B tokens after its A tokens.
        place = [np.arange(len(i)) for i in ids]
        written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        shift = 0
        for own, other, upto in ((0, b, 0), (1, a, 1)):
            before = np.concatenate([[0], other + 1])[groups[own] + upto]
            written[place[own] + before] = ids[own] + shift + last[own] * len(self.bytes[own])
            shift += 2 * len(self.bytes[own])
        words = list(map(self.words.__getitem__, written.tolist()))
        stops = np.cumsum(counts[0] + counts[1]).tolist()
        text = ["".join(words[i:j])[:-1] for i, j in zip([0, *stops], stops)]
        codes = ids[0][a] * len(self.bytes[1]) + ids[1][b]
        links = np.diff(np.searchsorted(a, np.concatenate([[0], np.cumsum(counts[0])])))
        own = [c.tobytes() for c in np.split(codes, np.cumsum(links)[:-1])]
        columns = [*counts, links, links, text, own]
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = [f.split()[0] for f in ALIGNED.split(", ")][1:]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    @staticmethod
    def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
        """For each A token the B token that ends where it ends, or -1."""
        pairs = overlaps(a_ends, b_ends)
        together = a_ends[pairs.a] == b_ends[pairs.b]
        link = np.full(len(a_ends), -1)
        link[pairs.a[together]] = pairs.b[together]
        return link


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> pd.DataFrame:
    """All pairs (a, b) of tokens that share bytes, given where each side's consecutive tokens end."""
    sides = [pd.DataFrame({"start": np.concatenate([[0], e])[:-1].astype(np.int64), name: np.arange(len(e))})
             for name, e in (("a", a_ends), ("b", b_ends))]
    a, b = (pd.merge_asof(own, other, on="start") for own, other in (sides, sides[::-1]))
    starts = sides[0].start.to_numpy()
    b = b[starts[b.a.to_numpy()] != b.start] if len(starts) else b  # equal starts were found from the other side
    return pd.concat([a[["a", "b"]], b[["a", "b"]]], ignore_index=True)


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per worker process and pair of vocabulary files."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align both vocabularies' tokens of every text.

    ``byte_level`` encodes a space and the text, ``pieces`` the text, before
    which it puts a space itself; special tokens' strings are plain text.
    Returns doc_id, n_a, n_b, n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``:
    ids of A and B) and links (for each pair of tokens that end together
    ``a * size of B + b`` as a signed 64-bit integer). Null and empty texts, and
    those that a vocabulary changes, have no tokens. Repeated rows count each.
    """

    def align(batches):
        both = aligner(byte_level, pieces)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for part in text_slices(texts, SLICE):
                found = both.align(texts[part])
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], *found.columns], ["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair and n: how often each id pair is linked in the whole table.

    One of two tokens that end together ends with the other's bytes. So there
    are fewer different pairs than the vocabularies' tokens have bytes, however
    large the table.
    """

    def count(batches):
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            pair, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add n_best and count_sum to a stored table of alignments, in place of its links.

    A link's count is that of its pair in the whole table. n_best counts the
    links whose B id is linked with no A id more often, count_sum adds all counts.
    """
    known = count_pairs(aligned).toArrow().sort_by("pair")
    pair, n = (known.column(c).to_numpy() for c in ("pair", "n"))
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, pair % size_b, n)
    is_best = n == best[pair % size_b]
    kept = [c for c in aligned.columns if c != "links"]

    def score(batches):
        for batch in batches:
            own = batch.column("links").to_pylist()
            at = np.searchsorted(pair, np.frombuffer(b"".join(own), np.int64))
            stops = np.concatenate([[0], np.cumsum([len(o) // 8 for o in own])]).astype(np.int64)
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[stops]) for v in (is_best.astype(np.int64), n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)],
                                             [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"{c} {t}" for c, t in aligned.select(kept).dtypes)
    return aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long")


def piece_file(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_alignment_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well two vocabularies' tokens agree in each document, with a checksum of the groups."""
    aligned = align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    stored = Scratch(spark, "alignment").save(aligned.withColumn("groups", digest), "documents")
    size_b = SentencePieceProcessor(model_file=piece_file()).get_piece_size()
    return score_links(stored, size_b).withColumnRenamed("groups", "groups_sha256")
