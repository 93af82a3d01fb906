"""Collocations: word sequences that occur together far more often than their parts suggest.

The texts of each language are dealt out to shards of about half a million words.
Every shard is indexed on its own (:mod:`linklag.llm.fm_index`) and lists its
phrases with their counts and their neighbours; Spark adds the shards up.

Most sequences of a corpus occur once, and none of them can matter. Before the
shards are indexed, Spark therefore counts hashes of all word pairs, then of
all triples made of frequent pairs, and marks the frequent ones in a filter of
fixed size. A filter may let rare phrases through, never hold frequent ones
back: the counts decide in the end. With more frequent runs than bits it
saves less work and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linklag.llm import fm_index
from linklag.llm.shingles import combine, mix, word_hashes
from linklag.llm.tables import stored
from linklag.llm.word_text import split_words

# A shard is closed once it holds so many words and breaks.
SHARD_WORDS = 1 << 19
# A task holds at most so many words of unfinished shards, in all languages together.
OPEN_WORDS = 4 * SHARD_WORDS
# log2 of the bits in the filter of frequent pairs and triples (8 MB).
FILTER_BITS = 26
# Hashes are counted by so many of their bits, which makes them cheaper to shuffle; those that
# then fall together only let more through the filter.
COUNTED_BITS = 40

_SHARDS = "lang string, n_words bigint, words array<string>, length bigint, text binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to shards: distinct words, and the text as their numbers with 0 for breaks."""
    held: dict[str, list] = {}
    size: dict[str, int] = {}

    def close(lang: str) -> pa.RecordBatch:
        parts = held.pop(lang)
        del size[lang]
        coded = pa.chunked_array([words for words, _ in parts]).combine_chunks().dictionary_encode()
        follows = np.concatenate([f for _, f in parts])
        ids = coded.indices.to_numpy().astype(np.int32) + 1
        text = np.insert(ids, np.flatnonzero(~follows), 0)
        words = coded.dictionary.cast(pa.string())
        packed = pa.compress(text.tobytes(), "zstd", asbytes=True)
        columns = [[lang], [len(ids)], pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), [len(text)], [packed]]
        return pa.record_batch(columns, names=["lang", "n_words", "words", "length", "text"])

    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            texts = batch.column("text").filter(pc.equal(langs, lang))
            for words, follows in split_words(texts):
                if not len(words):
                    continue
                held.setdefault(lang, []).append((words, follows))
                size[lang] = size.get(lang, 0) + 2 * len(words) - int(follows.sum())
                if size[lang] >= SHARD_WORDS:
                    yield close(lang)
            while sum(size.values()) > OPEN_WORDS:
                yield close(max(size, key=size.get))
    for lang in list(held):
        yield close(lang)


class _Shard:
    """One stored shard with the hashes of its words."""

    def __init__(self, row: dict):
        self.lang, self.words = row["lang"], row["words"]
        text = pa.decompress(row["text"], 4 * row["length"], "zstd", asbytes=True)
        self.text = np.frombuffer(text, np.int32).astype(np.int64)
        names = pa.array(["", *self.words], pa.large_string())
        data = np.frombuffer(b"\n".join(w.encode() for w in self.words), np.uint8)
        self.names = names
        # A language's words have hashes of their own.
        salt = np.uint64(zlib.crc32(self.lang.encode()))
        self.hashes = np.append(np.uint64(0), mix(word_hashes(data, np.array([0]))[0] ^ salt))

    def grams(self, width: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and which runs hold no break and only frequent shorter runs."""
        keys = combine(self.hashes[self.text], width)
        whole = np.ones(len(keys), bool)
        for k in range(width):
            whole &= self.text[k : k + len(keys)] > 0
        if width > 2:
            known = marked(frequent, combine(self.hashes[self.text], width - 1))
            whole &= known[:-1] & known[1:]
        return keys, whole


def marked(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which hashes the filter has marked."""
    bit = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (frequent[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Shard(batch.slice(i, 1).to_pylist()[0])


def _mark_frequent(shards: DataFrame, width: int, frequent: np.ndarray, least: int) -> np.ndarray:
    """``frequent`` with the hashes of all runs of ``width`` words that occur at least ``least`` times."""
    known = shards.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            keys, whole = shard.grams(width, known.value)
            keys = np.sort(keys[whole] & np.uint64((1 << COUNTED_BITS) - 1))
            if len(keys):
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                times = np.diff(np.append(first, len(keys)))
                yield pa.record_batch([keys[first].view(np.int64), times], names=["gram", "times"])

    counted = shards.mapInArrow(count, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))
    bit = F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    flag = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    marks = (
        counted.where(F.col("times") >= least)
        .groupBy(F.shiftright(bit, 6).alias("slot"))
        .agg(F.bit_or(flag).alias("flags"))
        .toArrow()
    )
    out = frequent.copy()
    out[marks["slot"].to_numpy()] |= marks["flags"].to_numpy().view(np.uint64)
    return out


def count_phrases(documents: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang, phrase, times, inside`` and the number of all words by
    language, ``lang, n``. ``inside`` is true when every occurrence lies within
    one and the same longer phrase of at most ``longest`` words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = stored(texts.mapInArrow(_encode, _SHARDS), "phrase-shards")
    frequent = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for width in (2, 3):
        frequent = _mark_frequent(shards, width, frequent, least)
    known = shards.sparkSession.sparkContext.broadcast(frequent)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "times", "before", "after"]
        for shard in _rows(batches):
            times = np.bincount(shard.text, minlength=len(shard.names))[1:]
            none = np.zeros(len(times), np.int64)
            yield pa.record_batch([[shard.lang] * len(times), shard.names[1:].cast(pa.string()), times, none, none], names=names)

            pairs, whole = shard.grams(2, known.value)
            linked = whole & marked(known.value, pairs)
            after = np.append(linked, False)
            before = np.append(False, linked)
            keep = np.flatnonzero(after | before)
            # Words in no frequent pair leave the text; a break stands wherever a pair is rare.
            text = np.insert(shard.text[keep], np.flatnonzero(~before[keep]), 0)

            def worth(words: np.ndarray) -> np.ndarray:
                if words.shape[1] < 3:
                    return np.ones(len(words), bool)
                keys = np.zeros(len(words), np.uint64)
                first = shard.hashes[words[:, :3]]
                for row in range(0, len(words), 1 << 18):
                    part = first[row : row + (1 << 18)]
                    keys[row : row + len(part)] = combine(part.reshape(-1), 3)[::3]
                return marked(known.value, keys)

            for found in fm_index.phrases(text, longest, worth):
                words = [shard.names.take(pa.array(column)) for column in found.words.T]
                phrase = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())
                if found.words.shape[1] == longest:
                    found.left = found.right = np.zeros(len(phrase), np.int64)
                sides = [shard.hashes[side].view(np.int64) for side in (found.left, found.right)]
                yield pa.record_batch([[shard.lang] * len(phrase), phrase, found.count, *sides], names=names)

    mined = shards.select("lang", "words", "length", "text").mapInArrow(
        mine, "lang string, phrase string, times bigint, before bigint, after bigint"
    )
    sides = [f(side).alias(f"{side}_{name}") for side in ("before", "after") for name, f in (("low", F.min), ("high", F.max))]
    summed = mined.groupBy("lang", "phrase").agg(F.sum("times").alias("times"), *sides).where(F.col("times") >= least)
    inside = F.lit(False)
    for side in ("before", "after"):
        inside |= (F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0)
    counts = stored(summed.select("lang", "phrase", "times", inside.alias("inside")), "phrase-counts")
    return counts, shards.groupBy("lang").agg(F.sum("n_words").alias("n"))


def cut_score() -> Column:
    """``floor(1000 * a * n / (l * r))``, exact where the products pass 64 bits."""
    return F.expr(
        "(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
        " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    )


def mine_phrases(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` needs ``text`` and ``lang`` (null: ``und``); other columns
    play no part. A phrase of 2 to ``longest`` words that occurs ``a >= least``
    times is cut in two after each of its words. With ``l`` and ``r``
    occurrences of the parts and ``n`` words in the language, the cut scores
    ``floor(1000 * a * n / (l * r))``, and the phrase scores as its worst cut (the
    earliest of several). Phrases that occur only inside one longer phrase are
    left out. Ranks go by score, then ``a``, then the phrase's UTF-8 bytes.
    Null and empty texts add nothing; repeated rows count each time; a language
    without frequent phrases has no rows.
    """
    counts, sizes = count_phrases(documents, longest, least)
    words = F.split("phrase", " ")
    candidates = counts.where(~F.col("inside")).select("lang", "phrase", F.col("times").alias("a"), words.alias("_words"))
    cuts = candidates.where(F.size("_words") > 1).select(
        "lang", "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("_cut")
    )
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "_cut",
        F.array_join(F.slice("_words", F.lit(1), F.col("_cut")), " ").alias("_first"),
        F.array_join(F.slice("_words", F.col("_cut") + 1, F.size("_words")), " ").alias("_rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("_first"), F.col("times").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("_rest"), F.col("times").alias("r"))
    # One row per language.
    parts = cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).join(F.broadcast(sizes), "lang")
    worst = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(cut_score().alias("score"), "_cut", "l", "r")).alias("_worst"))
    scored = worst.select("lang", "phrase", "a", "_worst.l", "_worst.r", "n", "_worst.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
