"""The audit jobs on a small made-up wiki whose faults were counted by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from linklag import schemas
from linklag.plans import quality, state

# (id, namespace, title, redirect, touched): a shared title, a redirect, and stamps that are
# missing, malformed, impossible and later than the dump.
PAGES = [
    (1, 0, "Home", 0, "20200101000000"),
    (2, 0, "Old_name", 1, "20200102000000"),
    (3, 1, "Home", 0, "2020-06-01T12:00"),
    (4, 0, "Lonely", 0, None),
    (5, 0, "Éclair", 0, "20200231120000"),
    (6, 0, "Later", 0, "20200701000001"),
]
# (from, namespace, title, namespace of from): copies, a deleted source (9), a wrong copied
# namespace (3 is a talk page), a link to itself, and titles against the convention.
LINKS = [
    (1, 0, "Old_name", 0),
    (1, 0, "Old_name", 0),
    (1, 0, "home", 0),
    (1, 0, "Home", 0),
    (3, 0, "Home", 0),
    (9, 0, "Home", 0),
    (9, 0, "No page", 0),
    (5, 1, "Home", 0),
    (5, 0, "éclair", 0),
    (6, 0, "No page", 0),
]
CATEGORIES = [(1, "Food", 5, 0, 0), (2, "Österreich", -1, 0, 0), (3, "Empty", 7, 0, 0)]
MEMBERS = [(1, "Food", "page"), (1, "Food", "page"), (5, "Food", "page"), (7, "Food", "file"),
           (3, "ÖSTERREICH", "page"), (8, "Gone", "subcat")]
LOADS = [("w", "page", dt.date(2020, 1, 1)), ("w", "page", dt.date(2020, 1, 1)), ("w", "page", dt.date(2020, 3, 1)),
         ("w", "category", dt.date(2020, 2, 1))]

EXPECTED = {
    "red_links": [(1, 0, "home"), (5, 0, "éclair"), (6, 0, "No page"), (9, 0, "No page")],
    "wanted_pages": [(0, "No page", 2), (0, "home", 1), (0, "éclair", 1)],
    "most_linked_titles": [
        (1, 0, "Home", 3, True), (2, 0, "No page", 2, False), (3, 0, "Old_name", 1, True), (4, 0, "home", 1, False),
        (5, 0, "éclair", 1, False), (6, 1, "Home", 1, True),
    ],
    "page_link_degrees": [(1, 3, 3), (2, 0, 1), (3, 1, 1), (4, 0, 0), (5, 2, 0), (6, 1, 0)],
    "orphan_pages": [(4, "Lonely"), (5, "Éclair"), (6, "Later")],
    "dead_end_pages": [(4, "Lonely")],
    "uncategorized_pages": [(4, "Lonely"), (6, "Later")],
    "self_links": [(1, 0, "Home")],
    "shared_titles": [("Home", [0, 1], 2)],
    "links_to_redirects": [(1, 0, "Old_name", 2)],
    "dangling_link_sources": [(9, 2)],
    "link_namespace_mismatch": [(3, 0, 1, 1)],
    "duplicate_link_rows": [(1, 0, "Old_name", 0, 2)],
    "duplicate_membership_rows": [(1, "Food", 2)],
    "missing_category_rows": [("Gone", 1), ("ÖSTERREICH", 1)],
    "category_case_variants": [("ÖSTERREICH", 2, "Österreich", 1)],
    "category_count_drift": [(1, "Food", 5, 2, 3), (2, "Österreich", -1, 0, -1), (3, "Empty", 7, 0, 7)],
    "malformed_link_titles": [
        (1, 0, "home", "lowercase"), (5, 0, "éclair", "lowercase"), (6, 0, "No page", "space"), (9, 0, "No page", "space"),
    ],
    "empty_categories": [(2, "Österreich", -1), (3, "Empty", 7)],
    "category_recount": [("Food", 2, 0, 1), ("Gone", 0, 1, 0), ("ÖSTERREICH", 1, 0, 0)],
    "link_namespace_mix": [(0, 0, 8, 5), (0, 1, 1, 1)],
    "invalid_touched_pages": [(3, "2020-06-01T12:00", "format"), (4, None, "null"), (5, "20200231120000", "value")],
    "future_touched_pages": [(6, "Later", dt.datetime(2020, 7, 1, 0, 0, 1))],
    "touched_month_rollup": [
        ("2020-01", 0, 2), ("2020-01", None, 2), ("2020-07", 0, 1), ("2020-07", None, 1), (None, None, 3),
    ],
    "load_intervals": [
        ("w", "category", dt.date(2020, 2, 1), None, None),
        ("w", "page", dt.date(2020, 1, 1), None, None),
        ("w", "page", dt.date(2020, 3, 1), dt.date(2020, 1, 1), 60),
    ],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("faulty-wiki"))
    tables = {
        "page": ([(*p, 1, 1) for p in PAGES], schemas.PAGE),
        "pagelinks": (LINKS, schemas.PAGELINKS),
        "category": (CATEGORIES, schemas.CATEGORY),
        "categorylinks": ([(f, t, None, None, kind) for f, t, kind in MEMBERS], schemas.CATEGORYLINKS),
        "table_dates": (LOADS, schemas.TABLE_DATES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_audit(spark, root, name):
    job = getattr(quality, name, None) or getattr(state, name)
    assert sorted(map(repr, map(tuple, job(spark, root).collect()))) == sorted(map(repr, EXPECTED[name]))
