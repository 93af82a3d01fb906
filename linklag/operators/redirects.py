"""Redirects followed to their final page, and the link graph without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklag.session import checkpoint_root


def named_pages(page: DataFrame) -> DataFrame:
    """``namespace, title, page_id``: the page each name stands for, the lowest id if several."""
    return page.groupBy(F.col("page_namespace").alias("namespace"), F.col("page_title").alias("title")).agg(
        F.min("page_id").alias("page_id")
    )


def final_targets(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Where each redirect's chain ends: ``rd_from, target_page_id, target_namespace, target_title, hops``.

    ``target_page_id`` is null when the last redirect names no page; all four
    are null when the chain runs into a loop. Each round joins the unfinished
    chains with all chains and so doubles their reach: a chain of ``n``
    redirects takes ``log2(n)`` rounds. As every unfinished chain that ends
    has a shorter one inside it, a round that finishes none leaves only loops.
    """
    checkpoint_root(page.sparkSession)
    names = named_pages(page).withColumnRenamed("page_id", "target_page_id")
    direct = redirect.select(
        "rd_from", F.col("rd_namespace").alias("namespace"), F.col("rd_title").alias("title")
    ).join(names, ["namespace", "title"], "left")
    onward = redirect.select(F.col("rd_from").alias("target_page_id"), F.lit(True).alias("onward"))
    chains = (
        direct.join(onward, "target_page_id", "left")
        .select(
            "rd_from",
            "target_page_id",
            F.col("namespace").alias("target_namespace"),
            F.col("title").alias("target_title"),
            F.lit(1).cast("long").alias("hops"),
            F.col("onward").isNull().alias("ended"),
        )
        .checkpoint()
    )
    left = chains.where(~F.col("ended")).count()
    while left:
        rest = chains.select(
            F.col("rd_from").alias("via"), *(F.col(c).alias(f"_{c}") for c in chains.columns if c != "rd_from")
        )
        longer = chains.where(~F.col("ended")).join(rest, F.col("target_page_id") == F.col("via"))
        longer = longer.select(
            "rd_from",
            F.col("_target_page_id").alias("target_page_id"),
            F.col("_target_namespace").alias("target_namespace"),
            F.col("_target_title").alias("target_title"),
            (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_ended").alias("ended"),
        )
        chains = chains.where("ended").unionByName(longer).checkpoint()
        before, left = left, chains.where(~F.col("ended")).count()
        if left == before:
            break
    found = ("target_page_id", "target_namespace", "target_title", "hops")
    return chains.select("rd_from", *(F.when(F.col("ended"), F.col(c)).alias(c) for c in found))


def repaired_title(title: Column) -> Column:
    """A title by the wiki's convention: underscores for spaces, the first letter in upper case."""
    spaced = F.replace(title, F.lit(" "), F.lit("_"))
    first = F.upper(F.substring(spaced, 1, 1))
    # A few letters have no single upper-case character; they stay.
    return F.when(F.length(first) == 1, F.concat(first, F.substring(spaced, F.lit(2), F.length(spaced)))).otherwise(spaced)


def resolved_links(page: DataFrame, pagelinks: DataFrame, redirect: DataFrame) -> DataFrame:
    """The link graph between final pages: ``source_page_id, target_page_id, links``.

    A link whose title names no page is tried again with its title repaired;
    redirects are followed to their end. Links that end at no page are left
    out, as are those from deleted pages. ``links`` counts the distinct names
    that lead from one page to the other. Names are resolved once each, not
    once per link.
    """
    sources = page.select(F.col("page_id").alias("pl_from"))
    links = pagelinks.select("pl_from", "pl_namespace", "pl_title").distinct().join(sources, "pl_from", "left_semi")
    spellings = F.array_distinct(F.array("pl_title", repaired_title(F.col("pl_title"))))
    tried = (
        pagelinks.select("pl_namespace", "pl_title")
        .distinct()
        .select("pl_namespace", "pl_title", F.posexplode(spellings).alias("attempt", "title"))
        .withColumn("namespace", F.col("pl_namespace"))
    )
    named = (
        tried.join(named_pages(page), ["namespace", "title"])
        .groupBy("pl_namespace", "pl_title")
        .agg(F.min_by("page_id", "attempt").alias("page_id"))
    )
    ends = final_targets(page, redirect).select(
        F.col("rd_from").alias("page_id"), F.lit(True).alias("redirected"), "target_page_id"
    )
    final = F.when(F.col("redirected"), F.col("target_page_id")).otherwise(F.col("page_id"))
    targets = (
        named.join(ends, "page_id", "left")
        .select("pl_namespace", "pl_title", final.alias("target_page_id"))
        .where(F.col("target_page_id").isNotNull())
    )
    return (
        links.join(targets, ["pl_namespace", "pl_title"])
        .groupBy(F.col("pl_from").alias("source_page_id"), "target_page_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
