"""Page, URL, conversation, vector and token-file operators on small made-up rows."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pytest

from linklag.llm import chat
from linklag.llm.html_blocks import leaf_blocks
from linklag.llm.labelled_pages import labelled_pages
from linklag.llm.main_text import MainTextModel, block_features, extract_main_text, main_blocks, page_blocks
from linklag.llm.near_vectors import near_duplicate_vectors
from linklag.llm.token_counts import count_document_tokens
from linklag.llm.url_rules import judge_urls


@pytest.fixture(scope="module")
def page_model():
    return MainTextModel.train(labelled_pages(400))


def test_main_text_on_held_out_pages(page_model):
    right = total = 0
    for page in labelled_pages(150, seed=77):
        blocks = page_blocks(page_model.weights, page)
        kept = set(map(id, main_blocks(page_model.weights, page_model.steps, blocks)))
        right += sum((id(b) in kept) == b.inside.main for b in blocks)
        total += len(blocks)
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark, page_model):
    # Made up: an article between page furniture, cut off inside a script.
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A &amp; B</h1>"
        "<p>First  part,<br>it <b>goes</b>\non and on.<p>Second &lt;part&gt; ends here.</article>"
        "<div class='comments'><p>I liked it a lot.</p></div><footer>&copy; Site</footer><script>var x = '<p>no</p>'"
    )
    rows = [(1, "u", page, "clash"), (2, None, None, None), (3, "u", "", None), (4, "u", "<p", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"), page_model)
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in got.collect()}
    text = "A & B\n\nFirst part, it goes on and on.\n\nSecond <part> ends here."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_a_quote_opens_a_value_only_after_the_equals_sign():
    # Made up: quotes inside unquoted values and between attributes.
    page = (
        "<p title=it's>First words here.</p><p>Second part.</p><p>It's the third.</p><p ' \">Fourth.</p>"
        "<p title = 'a > b' class=\"x>y\">Fifth.</p><p title=>Sixth.</p><p title='>Last."
    )
    texts = [b.text for b in leaf_blocks(page)]
    assert texts == ["First words here.", "Second part.", "It's the third.", "Fourth.", "Fifth.", "Sixth.", "Last."]


def test_deep_pages_need_memory_in_proportion(page_model):
    """Elements that are never closed, each with words of its own, and stray end tags."""

    def peak(depth):
        page = "".join(f"<div class='c{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}'><font>text {i}</b>" for i in range(depth))
        tracemalloc.start()
        assert len(page_blocks(page_model.weights, page)) == depth
        found = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found

    assert peak(25_000) < 3 * peak(12_500)


def test_the_best_of_all_label_paths_is_found(page_model):
    rng = random.Random(3)
    for page in labelled_pages(20, seed=5):
        blocks = page_blocks(page_model.weights, page)
        blocks = rng.sample(blocks, min(9, len(blocks)))
        scores = [[sum(page_model.weights.get(f, (0, 0))[y] for f in block_features(b)) for y in (0, 1)] for b in blocks]

        def total(path):
            steps = sum(page_model.steps[a][b] for a, b in itertools.pairwise(path))
            return steps + sum(s[y] for s, y in zip(scores, path))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
        kept = main_blocks(page_model.weights, page_model.steps, blocks)
        assert kept == [b for b, y in zip(blocks, best) if y]


def test_longest_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "a.com/x/y/")]
    expected = {
        "http://b.org/": ("b.org", "/", "org/", "allow"),
        "http://b.org": ("b.org", "", None, "allow"),
        "HTTP://www.EXAMPLE.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://example.org/en/12#f": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/x/y/z": ("a.com", "/x/y/z", "a.com/x/y/", "block"),
        "http://a.com/x/yz": ("a.com", "/x/yz", None, "allow"),
        "b.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in expected], "url string, host string")
    got = judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_conversations_read_back_unchanged(spark):
    # Made-up turns of control strings in every order, plain and already escaped.
    pieces = ["</s>", "[INST] ", " [/INST]", r"[\INST]", r"<\\/s>", "[ANS] ", "<s>", "[TURN] tool: ", "ok", "\n", ""]
    rng = random.Random(1)
    roles = ("user", "assistant", "system", "tool: x%3A", "")
    for _ in range(3000):
        turns = [(rng.choice(roles), "".join(rng.choices(pieces, k=rng.randint(0, 5)))) for _ in range(rng.randint(0, 5))]
        text, spans = chat.format_turns(turns)
        assert chat.parse(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn int, role string, text string, id string")
    got = {r["conv_id"]: chat.parse(r["formatted"]) for r in chat.format_conversations(frame).collect()}
    assert got == {1: [("user", ""), ("assistant", "b"), ("assistant", "b")], None: [("", "x")]}


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, np.float32(v))) for v in rng.standard_normal((150, 16))]
    for scale in (0.0, 0.05, 0.1, 0.15):
        vectors += [list(map(float, np.float32(np.array(v) + scale * rng.standard_normal(16)))) for v in vectors[:40]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 0.0], [2.0, 0.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<float>, links int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(frame, 0.9).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.99 * linked.sum()
    n = len(vectors)
    assert [(got[n + i]["n_links"], got[n + i]["component_id"] - n) for i in range(7)] == [(0, i) for i in range(5)] + [(1, 5), (1, 5)]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_tokens_are_counted_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("linklag.llm.token_counts.BLOCK_BYTES", 14)
    rng = random.Random(4)
    expected = set()
    for name, closed in itertools.product(range(6), (True, False)):
        lengths = [rng.choice((0, 1, 3, 8, 40)) for _ in range(rng.randint(0, 9))] + [5]
        ids = [t for n in lengths for t in [*rng.choices(range(3, 60000), k=n), 2]]
        np.array(ids if closed else ids[:-1], "<u2").tofile(tmp_path / f"{name}{closed}.bin")
        expected |= {(f"{name}{closed}.bin", i, n) for i, n in enumerate(lengths)}
    (tmp_path / "empty.bin").touch()
    got = count_document_tokens(spark, str(tmp_path), separator=2).collect()
    assert {(r["file"].rsplit("/", 1)[1], r["document"], r["tokens"]) for r in got} == expected and len(got) == len(expected)
