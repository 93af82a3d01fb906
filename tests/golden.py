"""A nine-page wiki worked by hand, small enough to check every number."""

from __future__ import annotations

from linklag import schemas
from linklag.sources.tables import Tables

PAGES = [
    (1, 0, "A", 0, "20200630120000", 1, 10),
    (2, 0, "B", 0, "20200701080000", 2, 10),
    (3, 0, "C", 0, "20200601000000", 3, 10),
    (4, 0, "D", 0, "20200629000001", 4, 10),
    (5, 0, "E", 0, "20200629235959", 5, 10),
    (6, 1, "B", 0, "20200710000000", 6, 10),
    (7, 0, "F", 0, "20200801000000", 7, 10),
    (8, 0, "G", 0, "20200601000000", 8, 10),
    (9, 0, "H", 0, "not-a-date", 9, 10),
]
CATEGORIES = [(1, "Big", 50, 0, 0), (2, "Mid", 30, 0, 0), (3, "Quiet", 40, 0, 0), (4, "Small", 5, 0, 0)]
MEMBERS = [(1, "Big"), (2, "Big"), (3, "Big"), (3, "Mid"), (4, "Quiet"), (5, "Quiet"), (6, "Quiet"), (7, "Small"), (8, "Mid"), (9, "Big")]
LINKS = [(1, "B"), (1, "Missing"), (2, "A"), (3, "D"), (3, "F"), (4, "E"), (8, "D"), (8, "E"), (9, "B")]


def golden_tables(spark) -> Tables:
    page = spark.createDataFrame(PAGES, schemas.PAGE)
    category = spark.createDataFrame(CATEGORIES, schemas.CATEGORY)
    categorylinks = spark.createDataFrame(
        [(f, t, t.upper(), None, "page") for f, t in MEMBERS], schemas.CATEGORYLINKS
    )
    pagelinks = spark.createDataFrame([(f, 0, t, 0) for f, t in LINKS], schemas.PAGELINKS)
    return Tables(spark, "/nonexistent", {
        "page": page, "category": category, "categorylinks": categorylinks, "pagelinks": pagelinks,
    })
