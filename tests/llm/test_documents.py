"""Document operators against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from linklag.llm import mixing, ngram_join
from linklag.llm.decontamination import find_leaks
from linklag.llm.kd_shards import shard_by_metadata
from linklag.llm.language_mixture import LanguageModel, identify_languages
from linklag.llm.mixing import mix_sources, take_mix
from linklag.llm.ngram_join import join_near_duplicates

DOCUMENTS = "doc_id bigint, text string, lang string, source string, size string, component string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, rows):
    """Documents with two columns that clash with names the operators use."""
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies of rising distance, a shared passage, and empty, null and tiny texts."""
    rng = random.Random(3)
    passage = words(rng, 60)
    made = [None, "", " \n\t ", "one", "One", "one two", "é x"]
    for _ in range(12):
        base = words(rng, rng.choice((8, 40, 200))).split()
        made += [" ".join(base)] * rng.randint(1, 3)
        for edits in (1, 2, 4, 8):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = words(rng, 1)
            made.append("\n".join(near))
        made.append(f"{words(rng, 150)} {passage} {words(rng, 20)}")
    made.append(words(rng, 30000))
    return made


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def check_join(spark, texts, width, percent):
    """Compare the join with one over all pairs."""
    got = join_near_duplicates(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), width, percent).collect()
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), root[i]) for i in range(len(texts))]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_join_finds_every_component(spark, texts, width, percent):
    check_join(spark, texts, width, percent)


def test_join_of_crowds_that_fill_many_groups(spark, texts, monkeypatch):
    monkeypatch.setattr("linklag.llm.ngram_join.GROUP_SHINGLES", 400)
    rng = random.Random(13)
    crowds = []
    for _ in range(2):
        base = words(rng, 150).split()
        for edits in [1] * 40 + [3] * 40 + [7] * 10:
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = words(rng, 1)
            crowds.append(" ".join(near))
    rng.shuffle(crowds)
    check_join(spark, texts[:40] + crowds, 5, 80)


def test_join_of_groups_with_many_queries(spark, texts, monkeypatch):
    monkeypatch.setattr("linklag.llm.ngram_join.GROUP_SHINGLES", 400)
    monkeypatch.setattr("linklag.llm.ngram_join.QUERIES", 3)
    seen = []
    dealt = ngram_join._shared_out
    monkeypatch.setattr(ngram_join, "_shared_out", lambda visits: seen.append((visits, dealt(visits))) or seen[-1][1])
    rng = random.Random(29)
    # One template, with a part of its own in every text: alike, but most pairs are below the threshold.
    template = words(rng, 100)
    alike = [f"{template} {words(rng, 16 + i % 3)}" for i in range(60)]
    check_join(spark, texts[:30] + alike, 5, 80)
    most = [max(r["count"] for r in visits.where("asks").groupBy("grp").count().collect()) for visits in seen[-1]]
    assert most[0] > 20 and most[1] < 12


def test_queries_pass_a_group_without_being_held():
    rng = random.Random(31)
    text, taken = words(rng, 50), []

    def batches():
        for i in range(9):
            taken.append(i)
            yield pa.RecordBatch.from_pydict({"doc_id": [i], "grp": [1], "asks": [i > 0], "text": [text]})

    found = ngram_join._open_groups(5, 80)(batches())
    assert next(found).to_pydict() == {"a": [1], "b": [0]} and len(taken) < 4
    assert [link["a"] for part in found for link in part.to_pylist()] == list(range(2, 9))


def test_join_of_no_documents_is_empty(spark):
    assert join_near_duplicates(frame(spark, [])).count() == 0


def test_documents_stay_when_none_has_a_language_label(spark):
    rows = [(1, "some words", None), (2, "ñ", None), (3, "12 ?!", None), (4, "", None), (5, None, "en")]
    docs = spark.createDataFrame([(*row, "s", 0) for row in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"], r["lang"]) for r in got) == rows[:2]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(17)
    a, b, c = (words(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, f"{b} x"), (4, b), (5, c), (5, c), (6, None), (None, c)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, c), (1, a), (3, f"{b} x"), (5, c), (6, None)]


def test_leaks_survive_replaced_words_and_punctuation(spark):
    rng = random.Random(5)
    item, other = words(rng, 30).split(), words(rng, 30)
    changed = [w if i % 9 else "zzz" for i, w in enumerate(item)]
    docs = [
        (1, f"{words(rng, 50)} {' '.join(item)} {words(rng, 9)}", None, None),
        (2, f"{words(rng, 50)}. {', '.join(changed).upper()}!", None, None),
        (3, words(rng, 400), None, None),
        (4, f"{' '.join(item[:10])} {words(rng, 50)}", None, None),
        (5, None, None, None),
        (6, " ".join(item[12:]), None, None),
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, None), (10, "too short")], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(1, 7): 30, (2, 7): sum(a == b for a, b in zip(item, changed)), (6, 7): 18}


def leaks(spark, docs, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = find_leaks(frame(spark, [(i, d, None, None) for i, d in enumerate(docs)]), benchmark).collect()
    return {(r["doc_id"], r["item_id"]): r["matched_words"] for r in got}


def test_leaks_of_long_passages_and_of_copies_with_added_or_missing_words(spark):
    rng = random.Random(19)
    long, short = words(rng, 300, "abcdefghijkl").split(), words(rng, 40, "abcdefghijkl").split()
    added = [w for i, w in enumerate(short) for w in ([w, "zzz"] if i % 8 == 7 else [w])]
    missing = [w for i, w in enumerate(short) if i % 10 != 9]
    around = lambda part: f"{words(rng, 60, 'mnopq')} {' '.join(part)} {words(rng, 60, 'mnopq')}"
    passage = long[100:120]
    replaced = [w if i % 7 else "zzz" for i, w in enumerate(passage)]
    docs = [around(part) for part in (added, missing, passage, replaced, long[50:60], short[:10])]
    assert leaks(spark, docs, [" ".join(long), " ".join(short)]) == {(0, 1): 40, (1, 1): 36, (2, 0): 20, (3, 0): 17}


def test_leaks_with_any_half_of_the_words_replaced(spark):
    rng = random.Random(23)
    items = [words(rng, n, "abcdefghijkl").split() for n in (8, 9, 10, 11, 13, 15, 20, 31, 59)]
    docs, expected = [], {}
    for i, item in enumerate(items):
        # Every other word, every fourth word, and random halves.
        kept = [set(range(0, len(item), 2)), {k for k in range(len(item)) if k % 4}]
        kept += [set(rng.sample(range(len(item)), (len(item) + 1) // 2)) for _ in range(30)]
        for keep in kept:
            expected[len(docs), i] = len(keep)
            docs.append(" ".join(["before", *(w if k in keep else f"z{k}" for k, w in enumerate(item)), "after"]))
    assert leaks(spark, docs, [" ".join(item) for item in items]) == expected


def test_leaks_of_short_items_need_all_words_in_a_row(spark):
    items = ["Who wrote it?", "Lisbon", "two plus", "這是一個問題。答案是什麼", "a b c d e f g", None, "!"]
    docs = ["so who wrote it then", "who wrote of it", "in Lisbon, two and plus", "two plus", "這是一個問題，答案是什麼？", "a b c d x f g", "x a b c d e f g", ""]
    assert leaks(spark, docs, items) == {(0, 0): 3, (2, 1): 1, (3, 2): 2, (4, 3): 2, (6, 4): 7}


def test_documents_with_a_common_word_of_the_benchmark_stay(spark, tmp_path):
    rng = random.Random(37)
    question = "who first crossed it alone"
    texts = [f"{words(rng, 40)} lisbon {words(rng, 40)}" for _ in range(20)] + [f"{words(rng, 40)} {question}", None]
    items = [(0, "Lisbon"), (1, f"{question}?"), (2, words(rng, 30)), (3, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [*range(20), 21]


def test_mix_reaches_targets_in_whole_documents(spark):
    rng = random.Random(7)
    sources = {"a": 400, "b": 300, "É": 8, None: 300}
    rows = [(i, words(rng, rng.randint(1, 20)), None, s) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(9000, None, None, "a"), (9001, "", None, "empty")]
    got = mix_sources(frame(spark, rows)).collect()
    assert sorted(got) == sorted(mix_sources(frame(spark, rows)).collect())
    times = {r["doc_id"]: r["taken"] // r["size"] for r in got if r["taken"]}
    copies = take_mix(frame(spark, rows)).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in copies} == times
    by_source, source = defaultdict(list), {r[0]: r[3] for r in rows}
    for r in got:
        by_source[source[r["doc_id"]]].append(r)
        assert r["taken"] in {r["size"] * k for k in range(4)}
    total = sum(r["size"] for r in got)
    # In code point order: a, b, empty, É, null weigh 1, 2, 3, 1, 2; empty and É stop at three times their size.
    small = 3 * sum(r["size"] for r in by_source["É"])
    share = (total - small) / 5
    for name, target in {"a": share, "b": 2 * share, "empty": 0, "É": small, None: 2 * share}.items():
        assert by_source[name][0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in by_source[name]) - target) <= 10


def test_mix_cuts_sources_of_low_quality_into_even_slices(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 50)
    seen = []
    total = mixing.running_total
    monkeypatch.setattr(mixing, "running_total", lambda df, *rest: seen.append(df) or total(df, *rest))
    # Made up: one source of prose, one of digits, one of both.
    text = {"prose": lambda i: "a b c", "digits": lambda i: "1234567 89", "both": lambda i: ("a b c", "1234567 89")[i % 2]}
    rows = [(i, text[s](i), None, s) for i, s in enumerate(s for s in text for _ in range(2000))]
    assert mix_sources(frame(spark, rows)).count() == 6000
    slices = seen[0].groupBy("source_key", "slice").count().collect()
    assert max(r["count"] for r in slices) < 100 and sum(r["count"] for r in slices) == 6000


def test_shards_balance_bytes_and_keep_copies_together(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, rng.randint(1, 60)), rng.choice(("en", "de", None)), f"s{i % 5}") for i in range(1500)]
    rows += [(2000 + i, rows[0][1], "fr", "s9") for i in range(4)] + [(3000, None, None, None), (3000, None, None, None)]
    got = shard_by_metadata(frame(spark, rows)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    total, shards, placed = 0, defaultdict(list), defaultdict(set)
    for r in got:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shards[r["shard"]].append(r)
        placed[text].add(r["shard"])
        total += r["size"]
    assert sorted(shards) == list(range(8)) and len(got) == len(rows)
    assert all(abs(sum(r["size"] for r in s) - total / 8) < total / 8 * 0.04 for s in shards.values())
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    assert all(len(s) == 1 for s in placed.values())


def test_shards_part_sources_that_begin_alike(spark):
    """Texts of one length and language can only be cut by source."""
    rows = [(i, f"{i:06}", "en", f"source-{i % 4}") for i in range(800)]
    got = shard_by_metadata(frame(spark, rows), shards=4).collect()
    assert sorted({(r["doc_id"] % 4, r["shard"]) for r in got}) == [(i, i) for i in range(4)]


def test_shards_split_a_group_of_copies_too_large_for_one(spark):
    got = shard_by_metadata(frame(spark, [(i, "same text", "en", "s") for i in range(800)]), shards=4)
    assert [r["count"] for r in got.groupBy("shard").count().collect()] == pytest.approx([200] * 4, abs=8)
    assert shard_by_metadata(frame(spark, [])).count() == 0


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(11)
    letters = {"xx": "abcdefg", "yy": "qrstuvw", "zz": "éñßü"}
    known = [(i, words(rng, 60, letters[lang]), lang, None) for i, lang in enumerate(list(letters) * 30)]
    model = LanguageModel.train(frame(spark, [*known, (99, None, "xx", None), (98, "abc", None, None)]))
    assert model.languages == ["xx", "yy", "zz"]
    new = [(i, words(rng, 25, letters[lang]), None, None) for i, lang in enumerate(letters)]
    new += [(3, f"{words(rng, 60, letters['yy'])} {words(rng, 30, letters['zz'])}", None, None)]
    new += [(4, None, None, None), (5, " 12 ?!", None, None), (6, "q", None, None), (7, "", None, None)]
    got = {r["doc_id"]: r for r in identify_languages(frame(spark, new), model).collect()}
    assert [got[i]["lang_pred"] for i in range(8)] == ["xx", "yy", "zz", "yy", "und", "und", got[6]["lang_pred"], "und"]
    assert set(got[0]["languages"]) == {"xx"} and set(got[3]["languages"]) == {"yy", "zz"}
    assert 0.5 < got[3]["score"] < 0.8 and got[6]["lang_pred"] in letters
    untrained = identify_languages(frame(spark, new), LanguageModel.train(frame(spark, [])))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_a_crowd_of_near_copies_asks_in_proportion(spark, monkeypatch):
    """Near copies of one text form few full groups, and those that link through one of them ask nothing more."""
    asked = []

    def counted(df, purpose):
        kept = original(df, purpose)
        if purpose == "queries":
            asked.append(kept.count())
        return kept

    original = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", counted)
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 1 << 13)
    rng = random.Random(9)
    base = words(rng, 120).split()
    for size in (150, 300):
        crowd = []
        for i in range(size):
            near = list(base)
            for at in rng.sample(range(120), 1):
                near[at] = words(rng, 1)
            crowd.append((i, " ".join(near), None, None))
        join_near_duplicates(frame(spark, crowd), 3, 90).count()
    assert asked[1] <= 2.5 * max(asked[0], 150)
