"""Finding benchmark passages in documents with spaced-seed hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklag.llm.tables import stored

# Word positions that each mask compares; those left out may differ. Of SPAN or more words in
# a row, no half can agree, however it is spread, without all words of some mask agreeing.
MASKS = ((0, 1, 2), (0, 1, 3), (0, 1, 7), (0, 2, 3), (0, 2, 4), (0, 3, 4), (0, 3, 5), (0, 4, 5))
SPAN = 8
# Benchmark hashes that are sent to every task at once (16 MB of them); more go in turns.
HASHES_AT_ONCE = 1 << 20
# Agreeing words that make a passage of an item count, however long the item is.
PASSAGE = 13


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashed(texts: DataFrame, key: str) -> DataFrame:
    """``key, <key>_text, hashes``: the words of every text that has an id, and a hash of them all."""
    hashes = F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    return texts.where(F.col(key).isNotNull()).select(key, hashes).select("*", F.xxhash64("hashes").alias(f"{key}_text"))


def _seeds(hashed: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """``hashed`` with ``at, seed`` for every word and every mask laid there that ends within the text."""
    windows = hashed.select("*", F.explode(F.sequence(F.lit(0), F.size("hashes"))).alias("at"))
    word = lambda k: F.get("hashes", F.col("at") + k)
    name = lambda mask: F.lit(sum(1 << k for k in mask))
    seeds = [F.when(word(mask[-1]).isNotNull(), F.xxhash64(name(mask), *map(word, mask))) for mask in masks]
    return windows.select("*", F.explode(F.array(*seeds)).alias("seed"))


def _places_by_chance(items: DataFrame, documents: DataFrame) -> DataFrame:
    """``item_id_text, by_chance`` for items of fewer than ``SPAN`` words.

    ``by_chance`` is how often the item would stand in the documents if their
    words came in random order: about 1 or more for common words and phrases.
    """
    words = items.where(F.size("hashes") < SPAN).select("item_id_text", "hashes").distinct()
    words = words.select("item_id_text", F.explode("hashes").alias("word"))
    if words.isEmpty():
        return words.select("item_id_text", F.lit(0.0).alias("by_chance"))
    spoken = _hashed(documents, "doc_id").select(F.explode("hashes").alias("word"))
    counts = stored(spoken.groupBy("word").agg(F.count(F.lit(1)).alias("times")), "word-counts")
    total = float(counts.agg(F.sum("times")).first()[0] or 1)
    chance = F.exp(F.sum(F.log(F.col("times") / total))) * total
    return words.join(counts, "word").groupBy("item_id_text").agg(chance.alias("by_chance"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, matched_words, item_words, share, by_chance``: one row per document and item it holds.

    Takes ``documents(doc_id, text)`` and ``benchmark(item_id, text)``. Words
    are compared in lower case without punctuation. Wherever a mask's words
    agree in a document and an item, the two are laid side by side and all
    their words compared, so single words may be replaced. Where words were
    added or left out, the item agrees piece by piece at several shifts; the
    pieces count together if the shifts differ by no more than the item's
    length. The document holds the item if at least ``least_share`` of its
    words agree, or ``PASSAGE`` words of a stretch in which that share agrees.

    Of items of fewer than ``SPAN`` words, all words must agree in a row. Such a
    short item may be a common word or phrase: ``by_chance`` tells how often it
    would stand in the documents if their words came in random order, and is
    null for longer items. Where it is 1 or more, the match proves nothing. Texts
    without words match nothing. Rows that repeat an id count as texts of their
    own and give one result row, the best match; rows without an id give none.
    """
    items = stored(_hashed(benchmark, "item_id").distinct(), "benchmark")
    seeds = _seeds(items, MASKS)
    # Items too short for any mask are masks of their own; documents are searched for those lengths that occur.
    tiny = items.where(F.size("hashes").isin(1, 2)).select(F.size("hashes").alias("n")).distinct().collect()
    whole = tuple(tuple(range(row["n"])) for row in tiny)
    for mask in whole:
        seeds = seeds.unionByName(_seeds(items.where(F.size("hashes") == len(mask)), (mask,)))
    seeds = seeds.where("seed is not null")
    seeds = seeds.select("item_id", "item_id_text", F.col("at").alias("item_at"), F.size("hashes").alias("item_words"), "seed")
    seeds = stored(seeds, "seeds")
    turns = seeds.count() // HASHES_AT_ONCE + 1
    found = None
    for turn in range(turns):
        part = seeds.where(F.pmod("seed", F.lit(turns)) == turn) if turns > 1 else seeds
        hits = _seeds(_hashed(documents, "doc_id"), MASKS + whole).join(F.broadcast(part), "seed")
        hits = hits.withColumn("shift", F.col("at") - F.col("item_at"))
        # The document's words beside the item; those before its first word are missing.
        missing = F.greatest(-F.col("shift"), F.lit(0))
        beside = F.slice("hashes", F.col("shift") + missing + 1, F.col("item_words") - missing)
        hits = hits.select(
            "doc_id", "doc_id_text", "item_id", "item_id_text", "item_at", "item_words", "shift", missing.alias("missing"), beside.alias("beside")
        )
        found = hits if found is None else found.unionByName(hits)
    agreeing = F.array_compact(
        F.transform("hashes", lambda word, i: F.when(F.get("beside", i - F.col("missing")) == word, i))
    )
    laid = found.join(items, ["item_id", "item_id_text"]).withColumn("agreeing", agreeing)
    # Far from the hit, single words of another shift agree by chance.
    near = F.filter("agreeing", lambda i: (i >= F.col("item_at")) & (i < F.col("item_at") + SPAN))
    # Shifts that differ by up to the item's length share one of two overlapping areas.
    areas = F.array(*(F.floor((F.col("shift") / F.col("item_words") + k) / 2) * 2 + k for k in (0, 1)))
    pieces = laid.select(
        "doc_id", "doc_id_text", "item_id", "item_id_text", "item_words", F.size("agreeing").alias("whole"), near.alias("near"), F.explode(areas).alias("area")
    )
    united = pieces.groupBy("doc_id", "doc_id_text", "item_id", "item_id_text", "item_words", "area").agg(
        F.max("whole").alias("whole"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("near")))).alias("united")
    )
    stretch = lambda i, k: F.get("united", k + PASSAGE - 1) - i < PASSAGE / least_share
    passage = F.exists(F.transform("united", stretch), lambda dense: F.coalesce(dense, F.lit(False)))
    short = F.col("item_words") < SPAN
    matched = F.when(short, F.col("whole")).otherwise(F.greatest("whole", F.size("united")))
    return (
        united.join(_places_by_chance(items, documents), "item_id_text", "left")
        .select("doc_id", "item_id", "item_words", "by_chance", matched.alias("matched_words"), passage.alias("passage"))
        .withColumn("share", F.col("matched_words") / F.col("item_words"))
        .where((F.col("share") >= F.when(short, 1.0).otherwise(least_share)) | F.col("passage"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", "matched_words", "item_words", "by_chance")).alias("best"))
        .select("doc_id", "item_id", "best.matched_words", "best.item_words", "best.share", "best.by_chance")
    )
