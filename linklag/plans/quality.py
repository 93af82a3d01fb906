"""Data-quality audits of the loaded wiki tables, one job per question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklag.operators import quality as Q
from linklag.sources.tables import Tables


def red_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.red_links(t.page, t.pagelinks)


def wanted_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.wanted_pages(t.page, t.pagelinks)


def most_linked_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.most_linked_titles(t.page, t.pagelinks, n=100)


def page_link_degrees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.page_link_degrees(t.page, t.pagelinks)


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.orphan_pages(t.page, t.pagelinks)


def dead_end_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.dead_end_pages(t.page, t.pagelinks)


def uncategorized_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.uncategorized_pages(t.page, t.categorylinks)


def self_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.self_links(t.page, t.pagelinks)


def shared_titles(spark: SparkSession, root: str) -> DataFrame:
    return Q.shared_titles(Tables(spark, root).page)


def links_to_redirects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.links_to_redirects(t.page, t.pagelinks)


def dangling_link_sources(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.dangling_link_sources(t.page, t.pagelinks)


def link_namespace_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.link_namespace_mismatch(t.page, t.pagelinks)


def duplicate_link_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_link_rows(Tables(spark, root).pagelinks)


def duplicate_membership_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_membership_rows(Tables(spark, root).categorylinks)


def missing_category_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.missing_category_rows(t.category, t.categorylinks)


def category_case_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.category_case_variants(t.category, t.categorylinks)


def category_count_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.category_count_drift(t.category, t.categorylinks)


def malformed_link_titles(spark: SparkSession, root: str) -> DataFrame:
    return Q.malformed_link_titles(Tables(spark, root).pagelinks)


def empty_categories(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.empty_categories(t.category, t.categorylinks)


def category_recount(spark: SparkSession, root: str) -> DataFrame:
    return Q.category_recount(Tables(spark, root).categorylinks)


def link_namespace_mix(spark: SparkSession, root: str) -> DataFrame:
    return Q.link_namespace_mix(Tables(spark, root).pagelinks)


def invalid_touched_pages(spark: SparkSession, root: str) -> DataFrame:
    return Q.invalid_touched_pages(Tables(spark, root).page)


def future_touched_pages(spark: SparkSession, root: str) -> DataFrame:
    return Q.future_touched_pages(Tables(spark, root).page, dump_time="2020-07-01 00:00:00")


def touched_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Q.touched_month_rollup(Tables(spark, root).page)
