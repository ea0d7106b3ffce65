"""Training-data operators against brute force, round trips and held-out rows; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimforge.llm import archives, decontaminate, line_quality, near_duplicates, packing
from dimforge.llm import text_probability, token_files, transcripts
from dimforge.llm.main_text import Page
from dimforge.llm.scratch import Scratch
from dimforge.llm.words import shingle_set

DOCS = "doc_id long, text string, start string"  # the last column clashes with a name in results


def text(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(size))


def changed(source: str, seed: int, times: int) -> str:
    words, pick = source.split(), random.Random(seed)
    for i in range(times):
        words[pick.randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = [text(i, 120) for i in range(12)]
    texts = [*base, *(changed(base[i % 4], 100 + i, 1 + i % 6) for i in range(60)), base[0], base[0].upper(),
             None, "", "  \n ", "one", "one", "two words", "a  b\n\n c \t d", text(99, 5000), "<|endoftext|> 12,5 %"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, base[3], "x"), (None, base[5], "x")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: set(shingle_set((r.text or "").encode(), 3).tolist()) for r in rows}
    low = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = min(low[i], low[j])
    found = near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == low
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_common_shingles_agree_for_few_and_many_pairs():
    pick = np.random.default_rng(1)
    one, other = ([np.unique(pick.integers(0, 300, 90).astype(np.uint64)) for _ in range(n)] for n in (12, 9))
    want = np.array([[len(np.intersect1d(a, b)) for b in other] for a in one])
    some = want > np.median(want) + 6
    assert (near_duplicates.common_shingles(one, other, want > 0) == want).all()
    assert (near_duplicates.common_shingles(one, other, some) == want * some).all()


def test_token_files_and_packing_keep_every_token(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.tokenizer_file())
    ids = lambda t: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    want = Counter((r.doc_id, zlib.crc32(ids(r.text))) for r in docs.collect())
    stored = tmp_path / "list"
    token_files.write_token_files(docs, packing.tokenizer_file(), f"file://{tmp_path}/ids", file_tokens=5000,
                                  block_tokens=1500).write.parquet(str(stored))
    files = spark.read.parquet(str(stored))
    read = token_files.read_token_files(files, with_ids=True).orderBy("start").collect()
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in read) == want
    assert [r.start for r in read] == np.cumsum([0, *(r.n_tokens for r in read)])[:-1].tolist()
    known = [r.doc_id for r in read if r.doc_id is not None]
    assert known == sorted(known)

    packed = packing.pack(docs, packing.tokenizer_file(), capacity=256, with_ids=True)
    whole = packing.packed_sequences(packed).collect()
    assert all(len(r.ids) <= 4 * 256 for r in whole)
    assert sum(len(r.ids) for r in whole) == sum(4 * r.n_tokens for r in read)


def test_pipeline_ends_with_token_ids(spark, docs):
    rows = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_best_fit_decreasing_uses_as_many_bins_as_one_by_one():
    for seed in range(40):
        pick = random.Random(seed)
        lengths = {n: pick.randint(1, 30) for n in pick.sample(range(1, 101), 12)}
        bins: list[int] = []
        for n in sorted(lengths, reverse=True):
            for _ in range(lengths[n]):
                fits = [(room, i) for i, room in enumerate(bins) if room >= n]
                if fits:
                    bins[min(fits)[1]] -= n
                else:
                    bins.append(100 - n)
        assert packing.best_fit_decreasing(lengths, 100)[1] == len(bins)


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "If Anna buys 12 apples for 30 dollars, how much does Anna pay for 24 apples at the same price?"
    other = "Well. If Boris buys 7 apples for 21 euros, how much does Boris pay for 14 apples at the same price? Yes."
    rows = [(1, item, ""), (2, other, ""), (3, text(1, 200), ""), (4, None, ""), (5, "", ""), (None, item, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded > 0) for r in found.collect()} == {(1, 9, False), (2, 9, True)}


def test_leaks_are_found_where_names_lost_their_capitals(spark):
    item = "If Anna buys 12 apples for 30 dollars, how much does Anna pay for 24 apples at the same price?"
    rows = [(1, item.lower(), ""), (2, item.upper(), ""), (3, item.title(), ""), (4, item.replace("Anna", "Boris"), "")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.similarity, r.reworded) for r in found.collect()} == {(1, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0), (4, 1.0, 1)}


def test_leaks_of_short_items_are_found_in_longer_documents(spark):
    rows = [(1, "He asked: who painted\tGuernica? Nobody knew.", ""), (2, "Who painted the house next door?", "")]
    items = spark.createDataFrame([(9, "Who painted\nGuernica?"), (8, text(4, 30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), items).collect()] == [(1, 9)]


def test_leaks_are_found_beside_variants_of_the_same_item(spark):
    item = "If Anna buys 12 apples for 30 dollars, how much does Anna pay for 24 apples at the same price?"
    names = ["Boris", "Carla", "Dario", "Elena"]
    variants = [item.replace("Anna", n).replace("12", str(i + 2)).replace("30", str(i + 41)).replace("24", str(i + 67))
                for i, n in enumerate(names)]
    inserted = variants[0].replace("at the same price", "at exactly the same price")
    rows = [(1, " ".join([item, *variants]), ""), (2, " ".join(variants), ""), (3, " ".join([*variants[1:], inserted]), "")]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.agreement, r.reworded > 0) for r in found.collect()} == {(1, 1.0, False), (2, 1.0, True), (3, 1.0, True)}


def test_leaks_are_found_in_capitals_with_accents(spark):
    item = "El avión de la región llevó 12 cajones más al camión según decía la última relación de aquí"
    docs = spark.createDataFrame([(1, item.upper(), ""), (2, text(1, 200), "")], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert [(r.doc_id, r.similarity) for r in found.collect()] == [(1, 1.0)]


def test_line_model_tells_held_out_texts_apart():
    good = ["\n".join(text(i * 9 + j, 12).capitalize() + "." for j in range(1 + i % 5)) for i in range(120)]
    bad = ["\n".join(text(i * 9 + j, 12).upper().replace(" ", "!! ") for j in range(1 + i % 4)) for i in range(120)]
    model = line_quality.fit_line_model([*map(str.encode, good[:80] + bad[:80])], np.repeat([1, 0], 80), rounds=60)
    assert (model.score([*map(str.encode, good[80:])]) > 0.5).all() and (model.score([*map(str.encode, bad[80:])]) < 0.5).all()
    assert 0 <= model.score([b""])[0] <= 1


def test_probabilities_of_all_next_bytes_sum_to_one_and_base_is_exact(docs):
    data = text_probability.stream(text(5, 300).encode().split())
    model = text_probability.MatchingModel(*np.unique(np.concatenate([*text_probability.gram_slices(data)]), return_counts=True))
    for context in (data[50:55], b"zzzzz", b"abcab"):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** model.log10(codes)).sum() == pytest.approx(1, abs=1e-6)
    rows = docs.collect()
    tokens = [[*(r.text or "").encode().lower().split(), b"\n"] for r in rows]
    seen = Counter(t for r, own in zip(rows, tokens) for t in own if r.doc_id is not None and r.doc_id % 2)
    n, v = sum(seen.values()), len(seen)
    want = sorted(sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own) for own in tokens)
    found = text_probability.score_texts(docs, F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False)), common_words=50).collect()
    assert sorted(r.base_score for r in found) == pytest.approx(want)
    assert all(r.train_tokens == n and r.score < 0 for r in found)


def test_probabilities_do_not_depend_on_the_room_for_a_model(docs):
    taught = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    whole, parts = (sorted((r.doc_id or -1, r.n_tokens, r.score) for r in text_probability.score_texts(docs, taught, nodes=n).collect())
                    for n in (4_000_000, 4000))
    assert [r[:2] for r in parts] == [r[:2] for r in whole]
    assert [r[2] for r in parts] == pytest.approx([r[2] for r in whole])


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title></head><body class="with-sidebar"><header>Site</header><nav><a>Menu</a></nav>
      <article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text.<p>Second<br>part.<form><input>Sign up</form>
      <div class="comments"><p>Nice post!</p></div></article><aside>Other</aside><div id="cookie-notice">OK?</div>
      <script>var x = "</p>";</script><footer>End</footer>"""
    assert Page(page).text() == "Head & line\n\nFirst bold text.\n\nSecond part."
    assert Page("plain text").text() == "plain text" and Page("<p").text() in ("", "<p")


def test_archives_give_back_pages_and_find_urls(spark, tmp_path):
    pages = [(1, "http://b.example.com/x?y=1", "same"), (2, "http://a.example.com/", "same"), (3, None, None), (4, "no url", ""), (5, "http://a.example.com/", "other")]
    directory = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                        f"file://{tmp_path}/warc", block_captures=2)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.read_archives(directory).collect()}
    assert found == {1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), 5: ("response", None, 5)}
    assert sorted(p for _, p in archives.find_capture(directory, "http://a.example.com/")) == [b"other", b"same"]


def test_transcripts_get_their_roles_back(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], f"{('User', 'Assistant')[t % 2]}: {text(c * 7 + t, 9)}.") for c in range(40) for t in range(4)]
    model = transcripts.fit_turn_model(spark.createDataFrame(rows, "conv_id long, turn long, role string, raw string"))
    assert model.turns("Human: hello there.\nand more.\nBot: good day.\nUser: bye.") == [
        ("user", "hello there.\nand more."), ("assistant", "good day."), ("user", "bye.")]
    odd = spark.createDataFrame([(1, None), (2, " \n")], "conv_id long, text string")
    assert [(r.n_turns, r.chat) for r in transcripts.format_transcripts(odd, model).collect()] == [(0, ""), (0, "")]


def test_saved_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before, run = shuffled(), Scratch(spark, "shuffle-files")
    saved = run.save(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 10  # executors remove files in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert saved.count() == 1000
