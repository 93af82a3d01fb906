"""Pages, categories and memberships.

The ten largest categories are chosen once by their stored size (ties to the
lower id) and broadcast: their number is the parameter ``k``, not the data.
Memberships are filtered against them before the join with ``page``, so the
large tables meet only on the rows that can matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklag.functions.dates import parse_touched


def top_categories(category: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` categories with the largest stored ``cat_pages``, ties to the lower ``cat_id``.

    ``k=None`` keeps every category row. Output: ``cat_id, cat_title, cat_pages``.
    """
    cats = category.select("cat_id", "cat_title", "cat_pages")
    if k is None:
        return cats
    return cats.orderBy(F.col("cat_pages").desc(), F.col("cat_id").asc()).limit(k)


def _category_side(top: DataFrame, k: int | None) -> DataFrame:
    side = top.select(
        F.col("cat_id").alias("category_id"),
        F.col("cat_title").alias("category_title"),
        F.col("cat_pages").alias("category_num_pages"),
    )
    # A top-k table has k rows, so broadcasting it is always safe. The full
    # category table grows with the data and is left to the planner.
    return F.broadcast(side) if k is not None else side


def memberships(categorylinks: DataFrame, top: DataFrame, k: int | None = 10) -> DataFrame:
    """Distinct (page id, category) pairs of the chosen categories.

    Membership is an exact match of ``cl_to`` and ``cat_title``; repeated
    categorylinks rows count once. Output: ``page_id, category_id,
    category_title, category_num_pages``.
    """
    links = categorylinks.select(F.col("cl_from").alias("page_id"), F.col("cl_to"))
    return (
        links.join(_category_side(top, k), F.col("cl_to") == F.col("category_title"))
        .select("page_id", "category_id", "category_title", "category_num_pages")
        .dropDuplicates(["page_id", "category_id"])
    )


def dated_pages(page: DataFrame) -> DataFrame:
    """``page_id, page_title, page_namespace, page_last_modified`` of every page."""
    return page.select(
        "page_id",
        "page_title",
        "page_namespace",
        parse_touched("page_touched").alias("page_last_modified"),
    )
