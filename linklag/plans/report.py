"""The category report and the derived tables it is built from.

The report answers one question: in each of the ten largest categories, which
member page is most out of date relative to the newer member pages it links
to? :func:`publish_report` writes its five tables as a set; the functions
taking ``(spark, root)`` read the input tables of ``root`` and return one
result each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linklag.operators import links as L
from linklag.operators import revisions as R
from linklag.operators import summaries as S
from linklag.operators.outdatedness import LITERAL, Options, analyse
from linklag.session import new_work_dir
from linklag.sources.store import TableStore, new_version
from linklag.sources.tables import Tables

# The five published tables, with the second name each is also readable as.
REPORT_TABLES = {
    "page_metadata": "tbl_1a",
    "page_links": "tbl_1b",
    "page_outdatedness": "s1_page_od",
    "category_pages": "s2_top10",
    "category_report": "tbl_2b",
}


def publish_report(
    store: TableStore,
    tables,
    options: Options = Options(),
    version: str | None = None,
    extra: dict[str, DataFrame] | None = None,
) -> dict[str, str]:
    """Write the five report tables (and ``extra`` ones) and make them current together.

    Nothing becomes current until every table is written; the commit
    written last switches them all at once.
    """
    version = version or new_version()
    paths = write_report(store, tables, options, version)
    for name, df in (extra or {}).items():
        paths[name] = store.write(name, df, version)
    return store.publish(paths)


def write_report(store: TableStore, tables, options: Options = Options(), version: str | None = None) -> dict[str, str]:
    """Write new versions of the five report tables without publishing them.

    Each table is read back from its written files for the steps after it,
    so the membership join and the per-page gaps are computed once.
    """
    version = version or new_version()
    spark = store.spark
    paths: dict[str, str] = {}
    stored: dict[str, DataFrame] = {}
    for name in ("page_metadata", "page_outdatedness", "category_pages", "category_report"):
        frame = getattr(analyse(tables, options, stored), name)
        paths[name] = store.write(name, frame, version)
        stored[name] = spark.read.parquet(paths[name])
    paths["page_links"] = store.write("page_links", L.page_links(tables.pagelinks), version)
    return paths


def register_views(spark: SparkSession, store: TableStore | None, tables=None) -> list[str]:
    """Register every published table, under both of its names, and the input tables as views."""
    names = []
    if tables is not None:
        for name in ("page", "pagelinks", "category", "categorylinks", "table_dates"):
            tables[name].createOrReplaceTempView(name)
            names.append(name)
    for name, path in (store.current() if store else {}).items():
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        names.append(name)
        if name in REPORT_TABLES:
            df.createOrReplaceTempView(REPORT_TABLES[name])
            names.append(REPORT_TABLES[name])
    return names


# -- queries over a folder of input tables ----------------------------------------


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the five report tables; return the published report."""
    store = TableStore(spark, new_work_dir(spark, "category-report"))
    publish_report(store, Tables(spark, root))
    register_views(spark, store)
    return store.read("category_report")


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root)).page_metadata


def page_links(spark: SparkSession, root: str) -> DataFrame:
    return L.page_links(Tables(spark, root).pagelinks)


def page_links_capped(spark: SparkSession, root: str) -> DataFrame:
    return L.page_links_capped(Tables(spark, root).pagelinks, n=100_000)


def link_outdatedness(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root)).link_outdatedness


def page_outdatedness(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root)).page_outdatedness


def category_pages(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root)).category_pages


def category_report_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal report: dates subtracted as yyyymmdd numbers, tied rows kept."""
    return analyse(Tables(spark, root), LITERAL).category_report


def category_report_all_categories(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root), Options(k=None)).category_report


def category_report_namespace_match(spark: SparkSession, root: str) -> DataFrame:
    return analyse(Tables(spark, root), Options(match_namespace=True)).category_report


def most_outdated_pages(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` member pages with the largest gap, ties to the higher page id."""
    gaps = analyse(Tables(spark, root)).page_outdatedness
    top = gaps.orderBy(F.col("days_outdated").desc(), F.col("source_page_id").desc()).limit(n)
    ranked = top.withColumn(
        "outdated_rank",
        F.row_number().over(Window.orderBy(F.col("days_outdated").desc(), F.col("source_page_id").desc())).cast("long"),
    )
    return ranked.select(
        "outdated_rank",
        F.col("source_page_id").alias("page_id"),
        F.col("source_page_title").alias("page_title"),
        "days_outdated",
    )


def outdatedness_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.outdatedness_histogram(spark, analyse(Tables(spark, root)))


def approx_outdatedness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_outdatedness_quantiles(analyse(Tables(spark, root)))


def category_outdatedness_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.category_outdatedness_summary(analyse(Tables(spark, root)))


def category_freshness(spark: SparkSession, root: str) -> DataFrame:
    return S.category_freshness(analyse(Tables(spark, root)))


def target_lag_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.target_lag_counts(analyse(Tables(spark, root)))


def category_overlap(spark: SparkSession, root: str) -> DataFrame:
    return S.category_overlap(analyse(Tables(spark, root)))


def category_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return S.category_growth_monthly(analyse(Tables(spark, root)))


def revision_lag(spark: SparkSession, root: str) -> DataFrame:
    return R.revision_lag(Tables(spark, root))


def category_lag_history(spark: SparkSession, root: str) -> DataFrame:
    return R.category_lag_history(Tables(spark, root))
