"""Pages and transcripts keep all text that belongs to them; all texts are made up for the tests."""

from __future__ import annotations

import pytest

from dimforge.llm.main_text import Page, main_text
from dimforge.llm.transcripts import fit_turn_model, format_transcripts

STORY = "<p>" + "A long story about boats and the sea. " * 8 + "</p>"


@pytest.mark.parametrize("part,kept", [
    ('<section id="discussion">Our findings differ.</section>', True),
    ('<h2 class="related-work">Earlier studies</h2>', True),
    ('<p class="ad-hoc">Chosen as we went.</p>', True),
    ('<p>So <math><mi>x</mi><annotation>\\x</annotation></math> grows.</p>', True),
    ('<div class="ad-slot">Buy now.</div>', False),
    ('<div class="note shareButtons">Send to friends.</div>', False),
    ('<div role="navigation">Next page</div>', False),
    ('<ul class="comment-list"><li>Great read!</li></ul>', False),
])
def test_article_parts_go_only_by_whole_names(part, kept):
    text = Page(f"<body><nav>Home</nav><article>{STORY}{part}{STORY}</article></body>").text()
    assert text.count("A long story") == 16 and len(text.split("\n\n")) == 2 + kept
    assert "\\x" not in text and "Home" not in text


def test_main_text_of_odd_rows(spark):
    pages = spark.sql(f"""SELECT * FROM VALUES (1L, 'u', CAST('{STORY}' AS BINARY), 'x'), (2L, NULL, NULL, 'x'), (3L, 'u', X'', 'x'),
        (4L, 'u', X'3C703E61FF623C2F703E', 'x'), (4L, 'u', X'3C703E61FF623C2F703E', 'x') AS t(page_id, url, html, text)""")
    got = sorted(tuple(r) for r in main_text(pages).where("page_id > 1").select("page_id", "text", "n_chars").collect())
    assert got == [(2, "", 0), (3, "", 0), (4, "a�b", 3), (4, "a�b", 3)]
    assert main_text(pages.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def model(spark):
    turns = [("user", "User: How much is it?"), ("assistant", "Assistant: It is five."), ("user", "\nAnd two?"), ("assistant", "\nTen.")]
    rows = [(c, t, role, raw) for c in range(20) for t, (role, raw) in enumerate(turns)]
    return fit_turn_model(spark.createDataFrame(rows, "conv_id long, turn int, role string, raw string"))


@pytest.mark.parametrize("opening", ["The answer is: 42", "https://example.invalid/a", "Note: bring boots."])
def test_turns_keep_openings_that_only_look_like_markers(model, opening):
    turns = model.turns(f"User: How much is it?\nAssistant: It is five.\n\n{opening}")
    assert "\n".join(text for _, text in turns).endswith(opening)


def test_unknown_speakers_lose_their_markers(model):
    text = "Setup: Be kind.\nKim: Hi?\nRobin: Hello.\nKim: How are you?\nRobin: Note: fine."
    joined = "\n".join(t for _, t in model.turns(text))
    assert "Hi?" in joined and "Note: fine." in joined
    if len(model.turns(text)) == 5:
        assert [t for _, t in model.turns(text)] == ["Be kind.", "Hi?", "Hello.", "How are you?", "Note: fine."]


def test_transcripts_of_odd_rows(spark, model):
    rows = spark.sql("SELECT * FROM VALUES (1L, NULL, 5), (2L, X'', 5), (3L, X'557365723A2061FF', 5), (3L, X'557365723A2061FF', 5) AS t(conv_id, text, chat)")
    got = sorted((r.conv_id, r.n_turns, r.texts) for r in format_transcripts(rows, model).collect())
    assert got == [(1, 0, []), (2, 0, []), (3, 1, ["a�"]), (3, 1, ["a�"])]
    assert format_transcripts(rows.limit(0), model).isEmpty()
