"""Token alignment against a plain comparison of all token ends, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from linklag.llm import token_alignment
from linklag.llm.token_alignment import align_tokenizers
from linklag.llm.tokenizers import ByteLevelTokenizer, PieceTokenizer

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def expected(rows):
    """Each row's result by the tokenizers' own libraries, one text at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    coder, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    coder.encode_special_tokens = True
    visible = {chr(b) for b in range(256)} & set(ByteLevel.alphabet())
    hidden = [b for b in range(256) if chr(b) not in visible]
    letter = {c: ord(c) for c in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}

    def piece_bytes(piece):
        return bytes.fromhex(piece[3:5]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    texts, holders = [], Counter()
    for _, text in rows:
        a = coder.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        parts = [[bytes(letter[c] for c in coder.id_to_token(i)) for i in a], [piece_bytes(pieces.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            texts.append(None)
            continue
        ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in parts]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, end in zip(ids, e) if start < end <= cut] for ids, e in zip((a, b), ends)])
            start = cut
        links = [(i, j) for left, right in groups for i in left for j in right]
        holders.update(set(links))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        texts.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
    top = Counter()
    for (i, _), n in holders.items():
        top[i] = max(top[i], n)
    out = []
    for (doc_id, _), found in zip(rows, texts):
        if found is None:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        *counts, links, digest = found
        out.append((doc_id, *counts, len(links), sum(holders[x] == top[x[0]] for x in links), sum(holders[x] for x in links), digest))
    return sorted(out, key=str)


def aligned(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id bigint, text string, block string, pair string")
    return sorted((tuple(r) for r in align_tokenizers(docs.repartition(3), BYTES, PIECES).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [None, "", " ", "  ", "a", "  a  b \n  c\t d ", "▁x", "<|endoftext|> hi <s> </s>", "日本語のテキスト 漢字", "\r\n a"]
    texts += ["a" * 500, "😀😀 👩‍👩‍👧", "é́   x　y z", "x" * 300 + " y", "\n\n\n", "\x00b", "ﬁ Å ½", " " * 300, "it's we'll"]
    texts += ["".join(rng.choices(" abé\n漢😀1.▁", k=rng.randint(1, 80))) for _ in range(100)]
    texts += ["the same text, twice"] * 2 + [" ".join(rng.choices(["word", "other", "naïve", "x1"], k=600))]
    return list(enumerate(texts)) + [(3, "a repeated id"), (None, "no id")]


def test_equals_a_plain_comparison(spark, rows):
    assert aligned(spark, rows) == expected(rows)


def test_equal_in_small_blocks_and_lanes(spark, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    monkeypatch.setattr(token_alignment, "LANE_BYTES", 7)
    assert aligned(spark, rows) == expected(rows)


def test_tables_without_tokens(spark):
    assert aligned(spark, []) == []
    assert aligned(spark, [(1, None), (2, "")]) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_slices_of_a_block_give_the_same_links_in_less_memory(monkeypatch):
    with open(BYTES, "rb") as a, open(PIECES, "rb") as b:
        coders = ByteLevelTokenizer(a.read()), PieceTokenizer(b.read())
    rng = random.Random(3)
    texts = [None, *(" ".join(rng.choices(["word", "other", "naïve", "x1"], k=2000)) for _ in range(300)), ""]
    rows = pa.record_batch({"text": texts})

    def run(size):
        monkeypatch.setattr(token_alignment, "SLICE_BYTES", size)
        tracemalloc.start()
        found = token_alignment.align_rows(rows, *coders)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return [list(part) if isinstance(part, list) else part.tolist() for part in found], peak

    kept = token_alignment.SLICE_BYTES
    (whole, much), (sliced, little) = run(1 << 30), run(kept)
    assert sliced == whole
    assert little < much / 2
