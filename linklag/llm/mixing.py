"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linklag.llm.running import ROWS_PER_BUCKET, running_total
from linklag.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """``source_key, source_size, target`` per source of ``sizes(source, source_key, size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share the total size. No target exceeds ``most_epochs`` times its source;
    what that cuts off goes to the others by weight. All capped sources have
    the smallest ratios of cap to weight, so one pass in that order finds the
    common level. The windows see one row per source.
    """
    per = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    per = per.withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source_key"))
    whole = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("level", (F.sum("source_size").over(whole) - capped) / sharing)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # Levels that fit only grow less; the first that fits, the smallest ratio's, is the common one.
    rank = F.row_number().over(by_ratio)
    per = per.withColumn("first", F.when(fits.isNotNull(), F.struct(rank.alias("rank"), F.col("level"))))
    level = F.min("first").over(whole)["level"]
    return per.select(
        "source_key",
        "source_size",
        F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def text_quality(text: Column) -> Column:
    """Share of letters and white space in a text, from 0.1 to 1: symbol soup counts a tenth of prose."""
    clean = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.greatest(F.coalesce(clean, F.lit(0.0)), F.lit(0.1))


def _drawing(documents: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    """``documents`` with ``_source``, a name for the source that is never null, ``_quality`` and ``_key``, the drawn key."""
    # u lies strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    source = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source"))
    quality = text_quality(F.col("text")) if quality is None else quality
    drawn = documents.withColumns({"_source": source, "_quality": quality.cast("double")})
    return drawn.withColumn("_key", -F.log(uniform) / F.col("_quality"))


def _quality_levels(sizes: DataFrame) -> DataFrame:
    """``source_key, levels``: each source's documents counted by quality, in steps of half a doubling."""
    step = F.round(2 * F.log2("quality")).alias("step")
    levels = sizes.where("quality > 0").groupBy("source_key", step)
    levels = levels.agg(F.avg("quality").alias("rate"), F.count(F.lit(1)).alias("docs"))
    return levels.groupBy("source_key").agg(F.sort_array(F.collect_list(F.struct("rate", "docs"))).alias("levels"))


def _plan(drawn: DataFrame, weights: tuple[int, ...], most_epochs: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and keys, and for each source its target, whole passes and the last key taken."""
    sizes = stored(
        drawn.select(
            "doc_id",
            "source",
            F.col("_source").alias("source_key"),
            F.col("_quality").alias("quality"),
            F.col("_key").alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, most_epochs).withColumn("epochs", epochs.cast("long"))
    targets = stored(targets.join(_quality_levels(sizes), "source_key", "left"), "targets")
    # How many documents of the source are expected to have a smaller key: slices are even at any quality.
    below = lambda level: level["docs"] * (F.lit(1.0) - F.exp(-level["rate"] * F.col("key")))
    place = F.aggregate("levels", F.lit(0.0), lambda total, level: total + below(level)) / ROWS_PER_BUCKET
    rows = sizes.join(targets, "source_key").withColumn("slice", F.floor(place).cast("long")).drop("levels", "quality")
    rows = running_total(rows, "source_key", "slice", [F.col("key"), F.col("doc_id")], F.col("size"), "before")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    cuts = rows.where(F.col("before") + F.col("size") / 2 <= rest).groupBy("source_key").agg(F.max("key").alias("last"))
    return sizes, stored(targets.drop("levels").join(cuts, "source_key", "left"), "mix")


def mix_sources(
    documents: DataFrame,
    quality: Column | None = None,
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    A document's size is its number of words (runs of characters other than
    space, tab to carriage return); null and empty texts have size 0. Each
    source first gives as many whole passes over its documents as fit its
    target. For the rest, every document draws an exponential key divided by
    its ``quality``, a positive number (default :func:`text_quality`), and
    documents are taken in key order until the next one would not bring the
    source nearer to its target. Documents are taken whole, so a source misses
    its target by at most half of one document. Keys depend on ``doc_id``,
    quality and ``seed`` only, so reruns agree; rows that repeat a document
    are taken together.
    """
    sizes, plan = _plan(_drawing(documents, quality, seed), weights, most_epochs)
    times = F.col("epochs") + F.coalesce((F.col("key") <= F.col("last")).cast("long"), F.lit(0))
    return sizes.join(plan, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def take_mix(
    documents: DataFrame,
    quality: Column | None = None,
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``documents``, each row as often as the mix of :func:`mix_sources` takes it.

    Only the sources' last keys, one row each, are joined to the documents, so
    texts need not be shuffled. Documents without words are left out.
    """
    drawn = _drawing(documents, quality, seed)
    _, plan = _plan(drawn, weights, most_epochs)
    plan = plan.select(F.col("source_key").alias("_source"), F.col("epochs").alias("_epochs"), F.col("last").alias("_last"))
    times = F.col("_epochs") + F.coalesce((F.col("_key") <= F.col("_last")).cast("long"), F.lit(0))
    rows = drawn.where(F.coalesce(F.col("text").rlike(WORD), F.lit(False))).join(plan, "_source")
    copies = F.explode(F.when(times > 0, F.sequence(F.lit(1).cast("long"), times)))
    return rows.withColumn("_copy", copies).select(*(documents[c] for c in documents.columns))
