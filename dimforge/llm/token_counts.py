"""Exact token counts of whole texts, however long, in bounded memory.

The encoding of a text takes many times the text's size. A huge document is
therefore encoded in overlapping chunks, one at a time. A byte-level vocabulary
splits a text into words from left to right without looking back, so two chunks
that both start a word at the same place agree from there on: the chunks are
spliced at such a place in their overlap.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from dimforge.llm.packing import tokenizer_file
from dimforge.llm.tokens import piece_encoder

COUNTS = "doc_id long, n_bytes long, n_tokens long"


class ChunkCounter:
    """Counts a long text's tokens over chunks of ``chunk`` characters that overlap by ``overlap`` at first."""

    def __init__(self, path: str, chunk: int, overlap: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.chunk, self.overlap = chunk, overlap
        # Text that a chunk's end cuts off can move a word's start only this near to it: by a cut special token,
        # the white space before it, or a clitic such as 're.
        self.margin = 2 + max([2, *(len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])

    def _encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    @staticmethod
    def _word_start(part: Encoding, at: int) -> int | None:
        """The token that starts a word at character ``at`` of the part, if one does."""
        token = part.char_to_token(at)
        if token is None or part.token_to_chars(token)[0] != at:
            return None
        first = token == 0 or part.token_to_word(token - 1) != part.token_to_word(token)
        return token if first else None

    def count(self, text: str) -> int:
        """As many tokens as the library finds in the whole text.

        If no word starts in an overlap, it is doubled until one does or the
        text ends, so even a text without any white space is counted right.
        """
        size, wide, begin, counted, skip = len(text), self.overlap, 0, 0, 0
        end = min(size, self.chunk + wide)
        left = self._encode(text[:end])
        while end < size:
            start = end - wide
            after = min(size, start + self.chunk + wide)
            right = self._encode(text[start:after])
            for at in range(min(end, after) - self.margin, start - 1, -1):
                here, there = self._word_start(left, at - begin), self._word_start(right, at - start)
                if here is not None and there is not None:
                    counted += here - skip
                    left, begin, end, skip, wide = right, start, after, there, self.overlap
                    break
            else:
                wide *= 2
                end = min(size, end + wide)
                left = self._encode(text[begin:end])
        return counted + len(left) - skip


@lru_cache(maxsize=2)
def chunk_counter(path: str, chunk: int, overlap: int) -> ChunkCounter:
    """One counter per worker process and setting."""
    return ChunkCounter(path, chunk, overlap)


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; a null text counts as an empty one.

    ``tokenizer`` is a byte-level vocabulary file of the tokenizers library.
    Its special tokens inside texts count as such; none are added. Texts of more
    than ``chunk`` bytes are counted chunk by chunk. Repeated rows and rows
    without an id are counted like all others; bytes that are not UTF-8 count as
    replacement characters.
    """

    def count(batches):
        words, long = piece_encoder(tokenizer), chunk_counter(tokenizer, chunk, overlap)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            found = [len(words.encode(t)) // 4 if len(t) <= chunk else long.count(t.decode("utf-8", "replace"))
                     for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, COUNTS)


def token_counts_query(spark: SparkSession, source_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether it has more than ``limit``."""
    counts = count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
