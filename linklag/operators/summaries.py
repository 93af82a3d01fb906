"""Summaries over the category report's derived tables.

All of them aggregate per category, per page or per bucket; Spark combines the
partial aggregates map-side, so a category holding a third of all memberships
costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linklag.functions.dates import month_text
from linklag.operators.outdatedness import Outdatedness

# Gap ranges of the histogram, in days: label, lowest, highest (None: open).
GAP_BUCKETS = [
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("366+", 366, None),
]


def outdatedness_histogram(spark: SparkSession, analysis: Outdatedness) -> DataFrame:
    """Outdated pages per gap range; every range appears, empty ones with 0."""
    gaps = analysis.page_outdatedness
    label = None
    for name, low, high in GAP_BUCKETS:
        cond = F.col("days_outdated") >= low
        if high is not None:
            cond = cond & (F.col("days_outdated") <= high)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counts = gaps.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("pages"))
    schema = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("_order", T.IntegerType())])
    buckets = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(GAP_BUCKETS)], schema)
    return (
        buckets.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def approx_outdatedness_quantiles(analysis: Outdatedness, accuracy: int = 10_000) -> DataFrame:
    """Per top category: the number of outdated members and the 50th, 90th and 99th percentile gap."""
    q = F.percentile_approx("days_outdated", [0.5, 0.9, 0.99], accuracy)
    return (
        analysis.category_pages.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "category_id",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def _existing_memberships(analysis: Outdatedness) -> DataFrame:
    """Memberships of top categories whose member is an existing page, with its date."""
    return analysis.memberships.join(
        analysis.members.select("page_id", "page_last_modified"), "page_id"
    )


def category_outdatedness_summary(analysis: Outdatedness) -> DataFrame:
    """Per top category: members, outdated members, mean and largest gap."""
    gaps = analysis.page_gaps.select(F.col("source_page_id").alias("page_id"), "days_outdated")
    per_member = _existing_memberships(analysis).join(gaps, "page_id", "left")
    stats = per_member.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("days_outdated").alias("outdated"),
        F.avg("days_outdated").alias("avg_days"),
        F.max("days_outdated").alias("max_days"),
    )
    top = F.broadcast(analysis.top.select(F.col("cat_id").alias("category_id")))
    return top.join(stats, "category_id", "left").select(
        "category_id",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("outdated", F.lit(0)).cast("long").alias("outdated"),
        F.col("avg_days").cast("double").alias("avg_days"),
        F.col("max_days").cast("long").alias("max_days"),
    )


def category_freshness(analysis: Outdatedness) -> DataFrame:
    """Per top category with members: members, dated members, oldest and newest dates."""
    return _existing_memberships(analysis).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("page_last_modified").alias("dated"),
        F.min("page_last_modified").alias("oldest"),
        F.max("page_last_modified").alias("newest"),
    )


def target_lag_counts(analysis: Outdatedness) -> DataFrame:
    """Per newer target page: how many member pages lag behind it and the largest gap."""
    return analysis.link_outdatedness.groupBy("target_page_id").agg(
        F.countDistinct("source_page_id").alias("lagging_pages"),
        F.max("days_outdated").alias("max_days"),
    )


def category_overlap(analysis: Outdatedness) -> DataFrame:
    """Pages shared by each pair of top categories.

    A page belongs to at most ``k`` top categories, so the pairs per page are
    bounded by the parameter, not by the data.
    """
    existing = _existing_memberships(analysis).select("page_id", "category_id")
    a = existing.select("page_id", F.col("category_id").alias("category_id_a"))
    b = existing.select("page_id", F.col("category_id").alias("category_id_b"))
    return (
        a.join(b, "page_id")
        .where(F.col("category_id_a") < F.col("category_id_b"))
        .groupBy("category_id_a", "category_id_b")
        .agg(F.countDistinct("page_id").alias("shared_pages"))
    )


def category_growth_monthly(analysis: Outdatedness) -> DataFrame:
    """Per top category and month of ``cl_timestamp``: distinct pages filed that month."""
    tops = analysis.top.select(F.col("cat_id").alias("category_id"), F.col("cat_title").alias("cl_to"))
    if analysis.options.k is not None:
        tops = F.broadcast(tops)
    utc = F.to_utc_timestamp(F.col("cl_timestamp"), F.current_timezone())
    rows = (
        analysis.categorylinks.where(F.col("cl_timestamp").isNotNull())
        .select("cl_to", "cl_from", month_text(utc).alias("month"))
        .join(tops, "cl_to")
    )
    return rows.groupBy("category_id", "month").agg(F.countDistinct("cl_from").alias("added"))
