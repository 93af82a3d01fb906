"""Audits of the link and category tables.

Links resolve to pages by exact ``(namespace, title)``. Where a question is
about targets, links are first aggregated per target (Spark combines partial
counts map-side), so the most linked title, about a tenth of all rows, reaches
the join as a single row instead of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklag.functions.dates import parse_stamp, parse_touched, stamp_problem
from linklag.operators.links import distinct_links
from linklag.session import spread

TARGET = ["pl_namespace", "pl_title"]


def _page_keys(page: DataFrame) -> DataFrame:
    return page.select(
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
        "page_id",
        "page_is_redirect",
    )


def _articles(page: DataFrame) -> DataFrame:
    return page.where((F.col("page_namespace") == 0) & (F.col("page_is_redirect") == 0))


def red_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Distinct links whose ``(pl_namespace, pl_title)`` names no page."""
    links = pagelinks.select("pl_from", *TARGET).distinct()
    return links.join(_page_keys(page).select(*TARGET), TARGET, "left_anti").select("pl_from", *TARGET)


def target_demand(pagelinks: DataFrame) -> DataFrame:
    """Per link target, the number of distinct pages linking to it."""
    return (
        pagelinks.select("pl_from", *TARGET)
        .distinct()
        .groupBy(*TARGET)
        .agg(F.count(F.lit(1)).alias("linking_pages"))
    )


def wanted_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Missing targets with the number of distinct pages linking to each."""
    return target_demand(pagelinks).join(_page_keys(page).select(*TARGET), TARGET, "left_anti").select(
        *TARGET, "linking_pages"
    )


def most_linked_titles(page: DataFrame, pagelinks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most linked targets, ties by namespace then title; with whether the page exists."""
    order = [F.col("linking_pages").desc(), F.col("pl_namespace").asc(), F.col("pl_title").asc()]
    top = target_demand(pagelinks).orderBy(*order).limit(n)
    # ``top`` has at most n rows: broadcasting it lets the page scan stream.
    existing = (
        _page_keys(page)
        .select(*TARGET)
        .join(F.broadcast(top.select(*TARGET)), TARGET, "left_semi")
        .distinct()
        .withColumn("target_exists", F.lit(True))
    )
    return (
        top.join(existing, TARGET, "left")
        .withColumn("target_exists", F.coalesce("target_exists", F.lit(False)))
        .withColumn("link_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        .select("link_rank", *TARGET, "linking_pages", "target_exists")
    )


def page_link_degrees(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Per page, distinct targets it links to and distinct sources linking to it."""
    links = pagelinks.select("pl_from", *TARGET).distinct()
    out_links = links.groupBy(F.col("pl_from").alias("page_id")).agg(F.count(F.lit(1)).alias("out_links"))
    in_links = links.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("in_links"))
    pages = page.select(
        "page_id", F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")
    )
    return (
        pages.join(out_links, "page_id", "left")
        .join(in_links, TARGET, "left")
        .select(
            "page_id",
            F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links"),
            F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
        )
    )


def orphan_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Articles no other page links to.

    Per namespace-0 title, the smallest and largest linking id tell whether a
    source other than the page itself exists, so the check is one row per
    title rather than an anti join holding every link of a popular title.
    """
    sources = (
        pagelinks.where(F.col("pl_namespace") == 0)
        .groupBy(F.col("pl_title").alias("page_title"))
        .agg(F.min("pl_from").alias("first_from"), F.max("pl_from").alias("last_from"))
    )
    linked_by_other = F.col("first_from").isNotNull() & (
        (F.col("first_from") != F.col("page_id")) | (F.col("last_from") != F.col("page_id"))
    )
    return (
        _articles(page)
        .select("page_id", "page_title")
        .join(sources, "page_title", "left")
        .where(~linked_by_other)
        .select("page_id", "page_title")
    )


def dead_end_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Articles that are the source of no link."""
    sources = pagelinks.select(F.col("pl_from").alias("page_id")).distinct()
    return _articles(page).join(sources, "page_id", "left_anti").select("page_id", "page_title")


def uncategorized_pages(page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Articles filed under no category title at all."""
    filed = categorylinks.select(F.col("cl_from").alias("page_id")).distinct()
    return _articles(page).join(filed, "page_id", "left_anti").select("page_id", "page_title")


def self_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Distinct links from a page to its own namespace and title."""
    links = pagelinks.select("pl_from", *TARGET).distinct()
    own = page.select(
        F.col("page_id").alias("pl_from"),
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
    )
    return links.join(own, ["pl_from", *TARGET]).select("pl_from", *TARGET)


def shared_titles(page: DataFrame) -> DataFrame:
    """Titles held by pages of two or more namespaces.

    The collected set holds namespaces, whose number is fixed by the wiki,
    so it stays small whatever the number of pages.
    """
    return (
        page.groupBy("page_title")
        .agg(
            F.array_sort(F.collect_set("page_namespace")).alias("namespaces"),
            F.count(F.lit(1)).alias("pages"),
        )
        .where(F.size("namespaces") >= 2)
        .select("page_title", "namespaces", "pages")
    )


def links_to_redirects(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Distinct links that resolve to a redirect page, with that page's id."""
    redirects = _page_keys(page).where(F.col("page_is_redirect") == 1).select(
        *TARGET, F.col("page_id").alias("redirect_page_id")
    )
    # Few links land on redirects: copies are removed from these alone.
    landing = pagelinks.select("pl_from", *TARGET).join(redirects, TARGET, "left_semi")
    links = spread(landing, "pl_from", *TARGET).distinct()
    return links.join(redirects, TARGET).select("pl_from", *TARGET, "redirect_page_id")


def dangling_link_sources(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Link sources that are no page, with their number of distinct targets."""
    links = pagelinks.select("pl_from", *TARGET).distinct()
    per_source = links.groupBy("pl_from").agg(F.count(F.lit(1)).alias("links"))
    pages = page.select(F.col("page_id").alias("pl_from"))
    return per_source.join(pages, "pl_from", "left_anti").select("pl_from", "links")


def link_namespace_mismatch(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Sources whose copied namespace differs from the page's own."""
    per_source = (
        pagelinks.select("pl_from", "pl_from_namespace", *TARGET)
        .distinct()
        .groupBy("pl_from", "pl_from_namespace")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    pages = page.select(F.col("page_id").alias("pl_from"), "page_namespace")
    return (
        per_source.join(pages, "pl_from")
        .where(F.col("page_namespace") != F.col("pl_from_namespace"))
        .select("pl_from", "pl_from_namespace", "page_namespace", "links")
    )


def duplicate_link_rows(pagelinks: DataFrame) -> DataFrame:
    """Link rows occurring more than once, with their number of copies."""
    return (
        spread(pagelinks, "pl_from", *TARGET)
        .groupBy("pl_from", "pl_namespace", "pl_title", "pl_from_namespace")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_membership_rows(categorylinks: DataFrame) -> DataFrame:
    """``(cl_from, cl_to)`` pairs occurring in two or more rows."""
    return (
        categorylinks.groupBy("cl_from", "cl_to")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _title_members(categorylinks: DataFrame) -> DataFrame:
    """Per membership title, the number of distinct member ids."""
    return (
        categorylinks.select("cl_to", "cl_from")
        .distinct()
        .groupBy("cl_to")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def missing_category_rows(category: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Membership titles with no category row of exactly that title."""
    titles = category.select(F.col("cat_title").alias("cl_to"))
    return _title_members(categorylinks).join(titles, "cl_to", "left_anti").select("cl_to", "members")


def category_case_variants(category: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Titles without an exact category row paired with categories equal after lower-casing."""
    missing = missing_category_rows(category, categorylinks).withColumn("_folded", F.lower("cl_to"))
    cats = category.select("cat_id", "cat_title", F.lower("cat_title").alias("_folded"))
    return missing.join(cats, "_folded").select("cl_to", "cat_id", "cat_title", "members")


def category_count_drift(category: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Stored category sizes against a recount of member pages."""
    recount = (
        categorylinks.where(F.col("cl_type") == "page")
        .select(F.col("cl_to").alias("cat_title"), "cl_from")
        .distinct()
        .groupBy("cat_title")
        .agg(F.count(F.lit(1)).alias("member_pages"))
    )
    return (
        category.select("cat_id", "cat_title", "cat_pages")
        .join(recount, "cat_title", "left")
        .withColumn("member_pages", F.coalesce("member_pages", F.lit(0)).cast("long"))
        .select("cat_id", "cat_title", "cat_pages", "member_pages", (F.col("cat_pages") - F.col("member_pages")).alias("drift"))
    )


def malformed_link_titles(pagelinks: DataFrame) -> DataFrame:
    """Distinct links whose title has a space or starts with a lower-case letter."""
    links = pagelinks.select("pl_from", *TARGET).distinct()
    reason = F.when(F.col("pl_title").contains(" "), F.lit("space")).when(
        F.col("pl_title").rlike(r"^\p{Ll}"), F.lit("lowercase")
    )
    return links.withColumn("reason", reason).where(F.col("reason").isNotNull())


def empty_categories(category: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """Category rows no membership names."""
    used = categorylinks.select(F.col("cl_to").alias("cat_title")).distinct()
    return category.join(used, "cat_title", "left_anti").select("cat_id", "cat_title", "cat_pages")


def category_recount(categorylinks: DataFrame) -> DataFrame:
    """Per membership title, distinct members of each type."""
    rows = categorylinks.select("cl_to", "cl_type", "cl_from").distinct()

    def typed(kind: str):
        return F.count(F.when(F.col("cl_type") == kind, F.lit(1))).alias(
            {"page": "pages", "subcat": "subcats", "file": "files"}[kind]
        )

    return rows.groupBy("cl_to").agg(typed("page"), typed("subcat"), typed("file"))


def link_namespace_mix(pagelinks: DataFrame) -> DataFrame:
    """Distinct links and targets per (source namespace, target namespace)."""
    links = distinct_links(pagelinks)
    return links.groupBy("pl_from_namespace", "pl_namespace").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("pl_title").alias("targets")
    )


def invalid_touched_pages(page: DataFrame) -> DataFrame:
    """Pages whose ``page_touched`` is no valid stamp, with the reason."""
    return (
        page.select("page_id", "page_touched", stamp_problem("page_touched").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def future_touched_pages(page: DataFrame, dump_time: str = "2020-07-01 00:00:00") -> DataFrame:
    """Pages stamped later than the time of the dump they came from."""
    limit = F.to_timestamp(F.lit(dump_time.replace(" ", "T") + "Z"), "yyyy-MM-dd'T'HH:mm:ssX")
    touched = parse_stamp("page_touched")
    return page.select("page_id", "page_title", touched.alias("touched")).where(F.col("touched") > limit)


def touched_month_rollup(page: DataFrame) -> DataFrame:
    """Dated pages per month and namespace, with month subtotals and a grand total."""
    dated = page.select(
        F.date_format(parse_touched("page_touched"), "yyyy-MM").alias("month"), "page_namespace"
    ).where(F.col("month").isNotNull())
    return dated.rollup("month", "page_namespace").agg(F.count(F.lit(1)).alias("pages"))
