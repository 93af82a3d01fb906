"""Categories filed in other categories: their depth and all that lies beneath them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklag.operators.graph import breadth_first
from linklag.session import checkpoint_root, spread


def filings(category: DataFrame, subcatlinks: DataFrame) -> DataFrame:
    """Distinct ``child, parent`` category ids; rows that match no category, or file one in itself, are left out."""
    parents = category.select(F.col("cat_id").alias("parent"), F.col("cat_title").alias("sl_to"))
    children = category.select(F.col("cat_id").alias("sl_from"))
    return (
        subcatlinks.join(children, "sl_from", "left_semi")
        .join(parents, "sl_to")
        .select(F.col("sl_from").alias("child"), "parent")
        .where(F.col("child") != F.col("parent"))
        .distinct()
    )


def hierarchy_depth(category: DataFrame, subcatlinks: DataFrame) -> DataFrame:
    """Steps from each category up to its nearest root: ``cat_id, cat_title, depth``.

    A root is filed in no other category. ``depth`` is null where loops keep
    every root out of reach.
    """
    checkpoint_root(category.sparkSession)
    filed = filings(category, subcatlinks).checkpoint()
    roots = category.join(filed, F.col("cat_id") == F.col("child"), "left_anti").select(F.col("cat_id").alias("node"))
    down = filed.select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    depths = breadth_first(down, roots).select(F.col("node").alias("cat_id"), F.col("hops").alias("depth"))
    return category.join(depths, "cat_id", "left").select("cat_id", "cat_title", "depth")


def ancestors(filed: DataFrame) -> DataFrame:
    """Every category above each category: ``child, parent, steps`` with the fewest steps.

    Each round extends the longest known paths by all known ones and so
    doubles the reach; a tree ``n`` levels deep takes ``log2(n)`` rounds.
    """
    checkpoint_root(filed.sparkSession)
    known = filed.withColumn("steps", F.lit(1).cast("long")).checkpoint()
    reach = 1
    while True:
        upper = known.select(F.col("child").alias("via"), F.col("parent").alias("top"), F.col("steps").alias("more"))
        longer = (
            known.where(F.col("steps") == reach)
            .join(upper, F.col("parent") == F.col("via"))
            .where(F.col("child") != F.col("top"))
            .select("child", F.col("top").alias("parent"), (F.col("steps") + F.col("more")).alias("steps"))
        )
        found = (
            spread(longer, "child", "parent")
            .groupBy("child", "parent")
            .agg(F.min("steps").alias("steps"))
            .join(known.select("child", "parent"), ["child", "parent"], "left_anti")
            .checkpoint()
        )
        if found.isEmpty():
            return known
        known = known.unionByName(found)
        reach *= 2


def tree_pages(category: DataFrame, categorylinks: DataFrame, subcatlinks: DataFrame) -> DataFrame:
    """Pages filed in each category and beneath it: ``cat_id, cat_title, own_pages, subcategories, tree_pages``.

    A page counts once per tree, however many of its categories hold it.
    Pages filed in exactly the same categories are counted together: one of
    them is carried up the tree with their number, so that the work follows
    the distinct combinations of categories and not the pages.
    """
    above = ancestors(filings(category, subcatlinks))
    titles = category.select("cat_id", F.col("cat_title").alias("cl_to"))
    members = (
        spread(categorylinks.where(F.col("cl_type") == "page").select("cl_from", "cl_to"), "cl_from", "cl_to")
        .distinct()
        .join(titles, "cl_to")
        .select("cl_from", "cat_id")
        .checkpoint()
    )
    # 128 bits that stand for a page's set of categories, whatever their order.
    combination = [F.bit_xor(F.xxhash64("cat_id", F.lit(seed))).alias(f"_set{seed}") for seed in (0, 1)]
    alike = (
        members.groupBy("cl_from")
        .agg(*combination)
        .groupBy("_set0", "_set1")
        .agg(F.min("cl_from").alias("cl_from"), F.count(F.lit(1)).alias("pages"))
    )
    filed = members.join(alike.select("cl_from", "pages"), "cl_from")
    lifted = filed.join(above, F.col("cat_id") == F.col("child")).select("cl_from", F.col("parent").alias("cat_id"), "pages")
    in_tree = spread(filed.select("cl_from", "cat_id", "pages").unionByName(lifted), "cl_from", "cat_id").distinct()
    own = members.groupBy("cat_id").agg(F.count(F.lit(1)).alias("own_pages"))
    beneath = above.groupBy(F.col("parent").alias("cat_id")).agg(F.count(F.lit(1)).alias("subcategories"))
    total = in_tree.groupBy("cat_id").agg(F.sum("pages").alias("tree_pages"))
    counted = category.select("cat_id", "cat_title")
    for counts in (own, beneath, total):
        counted = counted.join(counts, "cat_id", "left")
    return counted.na.fill(0, ["own_pages", "subcategories", "tree_pages"])
