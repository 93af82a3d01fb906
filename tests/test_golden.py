"""The category report and its derived tables on the hand-worked wiki, in both modes."""

from __future__ import annotations

import datetime as dt

import pytest

from linklag import schemas
from linklag.operators.outdatedness import LITERAL, Options, analyse
from linklag.sources.tables import Tables
from tests.golden import golden_tables

DEFAULT = Options(k=3)
LITERAL3 = Options(k=3, day_arithmetic=LITERAL.day_arithmetic, keep_ties=True)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def test_page_metadata_has_nine_rows(tables):
    md = analyse(tables, DEFAULT).page_metadata
    got = rows(md, "page_id", "category_id", "page_last_modified")
    assert len(got) == 9
    assert [r[0] for r in got].count(3) == 2
    assert 7 not in [r[0] for r in got]
    assert (9, 1, None) in got


def test_link_outdatedness_both_modes(tables):
    calendar = rows(analyse(tables, DEFAULT).link_outdatedness, "source_page_id", "target_page_id", "days_outdated")
    assert calendar == [(1, 2, 1), (1, 6, 10), (3, 4, 28), (8, 4, 28), (8, 5, 28)]
    numbers = rows(analyse(tables, LITERAL3).link_outdatedness, "source_page_id", "target_page_id", "days_outdated")
    assert numbers == [(1, 2, 71), (1, 6, 80), (3, 4, 28), (8, 4, 28), (8, 5, 28)]
    matched = rows(analyse(tables, Options(k=3, match_namespace=True)).link_outdatedness, "source_page_id", "target_page_id")
    assert (1, 6) not in matched


def test_page_outdatedness(tables):
    assert rows(analyse(tables, DEFAULT).page_outdatedness, "source_page_id", "source_page_title", "days_outdated") == [
        (1, "A", 10), (3, "C", 28), (8, "G", 28)
    ]
    assert rows(analyse(tables, LITERAL3).page_outdatedness, "source_page_id", "source_page_title", "days_outdated") == [
        (1, "A", 80), (3, "C", 28), (8, "G", 28), (8, "G", 28)
    ]


def test_category_pages_counts(tables):
    assert analyse(tables, DEFAULT).category_pages.count() == 4
    assert analyse(tables, LITERAL3).category_pages.count() == 5


def test_category_report_default(tables):
    got = rows(analyse(tables, DEFAULT).category_report, "category_id", "category_title", "category_num_pages",
               "category_rank", "most_outdated_page_id", "most_outdated_page_title", "days_outdated")
    assert got == [(1, "Big", 50, 1, 3, "C", 28), (2, "Mid", 30, 2, 8, "G", 28)]


def test_category_report_literal(tables):
    got = rows(analyse(tables, LITERAL3).category_report, "category_id", "category_title", "category_num_pages",
               "category_rank", "most_outdated_page_id", "most_outdated_page_title", "days_outdated")
    assert got == [(1, "Big", 50, 1, 1, "A", 80), (2, "Mid", 30, 2, 8, "G", 28), (2, "Mid", 30, 3, 8, "G", 28)]


def test_stored_count_tie_goes_to_lower_id(spark, tables):
    from linklag import schemas
    from linklag.operators.pages import top_categories

    cats = spark.createDataFrame([(5, "X", 10, 0, 0), (3, "Y", 10, 0, 0), (9, "Z", 11, 0, 0)], schemas.CATEGORY)
    assert [r.cat_id for r in top_categories(cats, 2).collect()] == [9, 3]


def test_input_order_and_partitions_do_not_matter(spark, tables):
    base = rows(analyse(tables, DEFAULT).category_report, "category_id", "most_outdated_page_id", "category_rank")
    shuffled = tables.with_tables(
        pagelinks=tables.pagelinks.repartition(7).orderBy("pl_title"),
        categorylinks=tables.categorylinks.repartition(3),
        page=tables.page.orderBy(tables.page.page_id.desc()),
    )
    assert rows(analyse(shuffled, DEFAULT).category_report, "category_id", "most_outdated_page_id", "category_rank") == base


def test_dates_parse_only_real_days(spark):
    from pyspark.sql import functions as F
    from linklag.functions.dates import parse_touched

    # Made-up stamps for the test, including impossible and malformed ones.
    values = ["20200631000000", "20200229120000", "00000000000000", "2020-06-01T12:00", "202006", None, "words"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(parse_touched("t").alias("d")).collect()]
    assert got == [None, dt.date(2020, 2, 29), None, None, None, None, None]


def test_adaptive_execution_splits_the_links_of_a_hot_title(spark):
    # Made-up links: one title draws nearly all of them.
    low = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    n = 20000
    page = [(i, 0, "Hot" if i == 0 else f"P{i}", 0, "20200601000000" if i else "20200630000000", 1, 1) for i in range(n)]
    links = [(i, 0, "Hot", 0) for i in range(1, n)] + [(0, 0, f"P{i}", 0) for i in range(1, 50)]
    frames = {
        "page": spark.createDataFrame(page, schemas.PAGE),
        "pagelinks": spark.createDataFrame(links, schemas.PAGELINKS).repartition(8),
        "category": spark.createDataFrame([(1, "C", n, 0, 0)], schemas.CATEGORY),
        "categorylinks": spark.createDataFrame([(i, "C", None, None, "page") for i in range(n)], schemas.CATEGORYLINKS),
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        found = analyse(Tables(spark, "", frames)).page_outdatedness
        assert found.count() == n - 1
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
