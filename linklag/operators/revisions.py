"""Outdatedness measured from the content revisions of pages instead of ``page_touched``.

``page_touched`` also moves when a template or a category changes;
revisions date the text itself, and give its past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklag.functions.dates import parse_touched
from linklag.operators import pages as P
from linklag.operators.outdatedness import analyse
from linklag.session import checkpoint_root, spread


def dated_revisions(revision: DataFrame) -> DataFrame:
    """``page_id, revised`` of every revision with a real date."""
    return revision.select(F.col("rev_page").alias("page_id"), parse_touched("rev_timestamp").alias("revised")).where(
        F.col("revised").isNotNull()
    )


def revision_lag(tables) -> DataFrame:
    """How far each top-category page lags behind its links: ``page_id, page_title, last_revision, days_outdated``.

    This is the per-page analysis over pages dated by their latest revision,
    which need not be the one with the highest id.
    """
    latest = dated_revisions(tables.revision).groupBy("page_id").agg(F.max("revised").alias("last_revision"))
    stamp = F.date_format("last_revision", "yyyyMMdd")
    page = tables.page.drop("page_touched").join(latest, "page_id", "left").withColumn("page_touched", stamp)
    gaps = analyse(tables.with_tables(page=page)).page_outdatedness
    return gaps.join(latest, F.col("source_page_id") == F.col("page_id")).select(
        "page_id", F.col("source_page_title").alias("page_title"), "last_revision", "days_outdated"
    )


def _month(date: Column | str) -> Column:
    """The month of a date, counted from year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def category_lag_history(tables, k: int = 10) -> DataFrame:
    """The lag of each top category's pages at the end of every month with a revision.

    Output: ``month, category_id, members, outdated, avg_days, max_days``.
    Today's links and memberships are used throughout. A page's gap changes
    only in months in which the page or one it links to was revised. So the
    gaps are found for those months alone and hold until the next such month;
    they are spread over the months between only after pages with the same
    span have been added up.

    A link carries the months of its title as one array until all links of a page
    are together. So the task that holds the most linked title only copies arrays.
    """
    member_of = P.memberships(tables.categorylinks, P.top_categories(tables.category, k), k).select(
        "page_id", "category_id"
    )
    members = tables.page.select("page_id", "page_title").join(member_of.select("page_id").distinct(), "page_id")
    revision = tables.revision.select(F.col("rev_page").alias("page_id"), F.substring("rev_timestamp", 1, 8).alias("stamp"))
    checkpoint_root(tables.revision.sparkSession)
    # Each day is parsed once; there are no more of them than the calendar has.
    days = (
        revision.select("stamp")
        .distinct()
        .withColumn("revised", parse_touched("stamp"))
        .where(F.col("revised").isNotNull())
        .withColumn("month", _month("revised"))
        .checkpoint()
    )
    months = days.select("month").distinct()
    last = months.agg(F.max("month")).first()[0]

    dated = revision.join(F.broadcast(days), "stamp")
    own = members.join(dated, "page_id").groupBy("page_id", "page_title", "month").agg(F.max("revised").alias("own"))
    titles = (
        own.groupBy(F.col("page_title").alias("pl_title"), "month")
        .agg(F.max("own").alias("newest"))
        .groupBy("pl_title")
        .agg(F.collect_list("newest").alias("linked"))
    )
    links = tables.pagelinks.select(F.col("pl_from").alias("page_id"), "pl_title").join(
        members.select("page_id"), "page_id", "left_semi"
    )
    linked = links.join(titles, "pl_title").select("page_id", F.lit(None).cast("date").alias("own"), "linked")
    dates = own.select("page_id", "own", F.lit(None).cast("array<date>").alias("linked")).unionByName(linked)

    so_far = Window.partitionBy("page_id").orderBy("month")
    spans = (
        spread(dates, "page_id")
        .select("page_id", "own", F.explode_outer("linked").alias("linked"))
        .groupBy("page_id", _month(F.coalesce("own", "linked")).alias("month"))
        .agg(F.max("own").alias("own"), F.max("linked").alias("linked"))
        .select(
            "page_id",
            F.col("month").alias("first"),
            F.coalesce(F.lead("month").over(so_far) - 1, F.lit(last)).alias("last"),
            F.max("own").over(so_far).alias("own"),
            F.max("linked").over(so_far).alias("linked"),
        )
        .where(F.col("own").isNotNull())
        .withColumn("days", F.when(F.col("linked") > F.col("own"), F.datediff("linked", "own").cast("long")))
    )
    per_span = (
        spans.join(member_of, "page_id")
        .groupBy("category_id", "first", "last")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("days").alias("outdated"),
            F.sum("days").alias("days"),
            F.max("days").alias("max_days"),
        )
    )
    return (
        per_span.withColumn("month", F.explode(F.sequence("first", "last")))
        .join(months, "month", "left_semi")
        .groupBy("month", "category_id")
        .agg(
            F.sum("members").alias("members"),
            F.sum("outdated").alias("outdated"),
            (F.sum("days") / F.sum("outdated")).alias("avg_days"),
            F.max("max_days").alias("max_days"),
        )
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
            "category_id",
            "members",
            "outdated",
            "avg_days",
            "max_days",
        )
    )
