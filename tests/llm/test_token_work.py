"""Token counts and alignments against the libraries themselves; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dimforge.llm.packing import tokenizer_file
from dimforge.llm.token_alignment import align_tokens, aligner, overlaps, piece_file, score_links
from dimforge.llm.token_counts import ChunkCounter, count_tokens
from dimforge.llm.scratch import Scratch

ODD = [None, "", " ", "a", "   lead", "trail   ", "a  b\n\n c \t\x00 x", "it're he'll", "日本 語 é ▁x", "<|endoftext|> <s> a<|endoftext|>",
       "a" * 3000, " \n" * 700 + "b", "x <|endoftext|>" * 90, "  <|endoftext|>" * 50 + "!!" * 300, "日本語テキスト" * 90, "'re" * 500]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(2)
    letters = ["e", "t", "s", "'", " ", " ", "\n", ",", "7", "ü", "語", "<|endoftext|>", "Re"]
    return ODD + ["".join(pick.choices(letters, k=pick.randint(1, 900))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").repartition(3)


@pytest.mark.parametrize("chunk,overlap", [(40, 2), (64, 30), (500, 64)])
def test_spliced_chunks_hold_the_tokens_of_the_whole_text(texts, chunk, overlap):
    whole, counter = Tokenizer.from_file(tokenizer_file()), ChunkCounter(tokenizer_file(), chunk, overlap)
    for t in filter(None, texts):
        assert counter.count(t) == len(whole.encode(t, add_special_tokens=False).ids), t[:80]


def test_counts_of_a_table(docs):
    whole = Tokenizer.from_file(tokenizer_file())
    want = Counter((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False).ids))
                   for r in docs.collect())
    assert Counter(map(tuple, count_tokens(docs, tokenizer_file(), 300, 16).collect())) == want
    assert count_tokens(docs.limit(0), tokenizer_file()).count() == 0


def test_counts_take_bytes_that_are_not_utf8(spark):
    table = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert [r.n_bytes for r in count_tokens(table, tokenizer_file()).collect()] == [3]
    assert [r.n_a for r in align_tokens(table, tokenizer_file(), piece_file()).collect()] == [0]


def test_overlaps_are_all_pairs_that_share_bytes():
    a, b = [2, 3, 7, 9], [1, 3, 8, 9]
    ranges = [list(zip([0, *e], e)) for e in (a, b)]
    want = {(i, j) for i, x in enumerate(ranges[0]) for j, y in enumerate(ranges[1]) if max(x[0], y[0]) < min(x[1], y[1])}
    found = overlaps(np.array(a), np.array(b))
    assert len(found) == len(want) and set(found.itertuples(index=False, name=None)) == want


def aligned_by_hand(text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, token by token."""
    plain, pieces, known = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=piece_file()), \
        aligner(tokenizer_file(), piece_file()).bytes
    plain.encode_special_tokens = True
    sides = plain.encode(f" {text or ''}", add_special_tokens=False).ids, pieces.encode(text or "")
    if not text or any(b"".join(k[i] for i in s) != f" {text}".encode() for k, s in zip(known, sides)):
        return []
    groups, own, sizes, left = [], ([], []), [0, 0], [list(s) for s in sides]
    while left[0] or left[1]:
        side = 0 if sizes[0] <= sizes[1] and left[0] else 1
        own[side].append(left[side].pop(0))
        sizes[side] += len(known[side][own[side][-1]])
        if sizes[0] == sizes[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_alignment_equals_a_walk_over_both_sides(spark, docs):
    rows = [(r.doc_id, aligned_by_hand(r.text)) for r in docs.collect()]
    pairs = Counter((a[-1], b[-1]) for _, groups in rows for a, b in groups)
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    want = Counter()
    for doc, groups in rows:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want[doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), text,
             sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links)] += 1
    stored = Scratch(spark, "test").save(align_tokens(docs, tokenizer_file(), piece_file()), "aligned")
    assert Counter(map(tuple, score_links(stored, 32000).collect())) == want
    none = Scratch(spark, "test").save(align_tokens(docs.limit(0), tokenizer_file(), piece_file()), "aligned")
    assert score_links(none, 32000).count() == 0
