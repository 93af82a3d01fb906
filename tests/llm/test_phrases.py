"""Collocations against a count of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linklag.llm import fm_index, phrases
from linklag.llm.phrases import mine_phrases

DOCUMENTS = "doc_id bigint, text string, lang string, times string, phrase string, n string"


def counted(rows, longest):
    """By language, how often every phrase occurs, and the number of words."""
    times, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", plain):
            words = re.findall(r"[^ \t]+", piece)
            size[lang] += len(words)
            for n in range(1, longest + 1):
                times[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return times, size


def expected(rows, least, top=2000, longest=5):
    out = []
    times, size = counted(rows, longest)
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if f[p[i : i + n]] == a
        }
        scored = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * size[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, size[lang], -score))
    return sorted(out)


def mined(spark, rows, **options):
    made = [(i, text, lang, "clash", "clash", "clash") for i, (lang, text) in enumerate(rows)]
    return sorted(tuple(r) for r in mine_phrases(spark.createDataFrame(made, DOCUMENTS).repartition(3), **options).collect())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["a", "B", "b", "De", "é", "f1", "g|", "the"]
    marks = ["", "", "", "", ".", "\t", ", ", "\n", "\x0b", "  "]
    made = [
        (rng.choice(["en", "de", None]), " ".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randrange(60))))
        for _ in range(200)
    ]
    # One passage in many copies, texts without words, and a long text without any sentence mark.
    made += [("en", "one two three four five six seven")] * 9
    made += [("en", None), ("en", ""), ("fr", " . \n")]
    return made + [("en", " ".join(rng.choices(vocabulary, k=40_000)))]


@pytest.mark.parametrize("least", [5, 60])
def test_equals_a_full_count(spark, texts, least):
    assert mined(spark, texts, least=least) == expected(texts, least)


def test_equal_with_many_shards_and_a_full_filter(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    monkeypatch.setattr(phrases, "OPEN_WORDS", 900)
    monkeypatch.setattr(phrases, "FILTER_BITS", 6)
    assert mined(spark, texts, least=9, top=20) == expected(texts, 9, top=20)


def test_tables_without_phrases(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", None), (None, "a b c")], least=2) == []


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([(4 * 10**12, 3 * 10**13, 5 * 10**12, 6 * 10**12)], "a bigint, n bigint, l bigint, r bigint")
    assert counts.select(phrases.cut_score()).first()[0] == 1000 * 4 * 10**12 * 3 * 10**13 // (5 * 10**12 * 6 * 10**12)


def test_index_lists_phrases_with_their_only_neighbours():
    rng = np.random.default_rng(2)
    text = np.append(0, rng.choice([0, 3, 5, 9], 300))
    listed = list(text) + [0]
    for found in fm_index.phrases(text, 4):
        n = found.words.shape[1]
        places = defaultdict(list)
        for i in range(1, len(text) - n + 1):
            if all(listed[i : i + n]):
                places[tuple(listed[i : i + n])].append((listed[i - 1], listed[i + n]))
        got = {tuple(w): (c, a, b) for w, c, a, b in zip(found.words, found.count, found.left, found.right)}
        only = lambda side: side[0] if len(set(side)) == 1 else 0
        assert got == {w: (len(at), only([a for a, _ in at]), only([b for _, b in at])) for w, at in places.items()}
