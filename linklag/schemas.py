"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across dump releases and
lets the Parquet reader prune columns without touching file footers twice.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_namespace", T.IntegerType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_is_redirect", T.IntegerType()),
        T.StructField("page_touched", T.StringType()),
        T.StructField("page_latest", T.LongType()),
        T.StructField("page_len", T.IntegerType()),
    ]
)

PAGELINKS = T.StructType(
    [
        T.StructField("pl_from", T.LongType()),
        T.StructField("pl_namespace", T.IntegerType()),
        T.StructField("pl_title", T.StringType()),
        T.StructField("pl_from_namespace", T.IntegerType()),
    ]
)

CATEGORY = T.StructType(
    [
        T.StructField("cat_id", T.LongType()),
        T.StructField("cat_title", T.StringType()),
        T.StructField("cat_pages", T.LongType()),
        T.StructField("cat_subcats", T.LongType()),
        T.StructField("cat_files", T.LongType()),
    ]
)

CATEGORYLINKS = T.StructType(
    [
        T.StructField("cl_from", T.LongType()),
        T.StructField("cl_to", T.StringType()),
        T.StructField("cl_sortkey", T.StringType()),
        T.StructField("cl_timestamp", T.TimestampType()),
        T.StructField("cl_type", T.StringType()),
    ]
)

DUMP_LISTING = T.StructType(
    [
        T.StructField("wiki", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLE_DATES = T.StructType(
    [
        T.StructField("wiki", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("date_inserted", T.DateType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns a categorylinks dump carries beyond the loaded table.
CATEGORYLINKS_DUMP = T.StructType(
    [
        T.StructField("cl_from", T.LongType()),
        T.StructField("cl_to", T.StringType()),
        T.StructField("cl_sortkey", T.StringType()),
        T.StructField("cl_timestamp", T.TimestampType()),
        T.StructField("cl_sortkey_prefix", T.StringType()),
        T.StructField("cl_collation", T.StringType()),
        T.StructField("cl_type", T.StringType()),
    ]
)

REDIRECT = T.StructType(
    [
        T.StructField("rd_from", T.LongType()),
        T.StructField("rd_namespace", T.IntegerType()),
        T.StructField("rd_title", T.StringType()),
    ]
)

REVISION = T.StructType(
    [
        T.StructField("rev_id", T.LongType()),
        T.StructField("rev_page", T.LongType()),
        T.StructField("rev_timestamp", T.StringType()),
    ]
)

SUBCATLINKS = T.StructType(
    [
        T.StructField("sl_from", T.LongType()),
        T.StructField("sl_to", T.StringType()),
    ]
)

BY_NAME = {
    "page": PAGE,
    "pagelinks": PAGELINKS,
    "category": CATEGORY,
    "categorylinks": CATEGORYLINKS,
    "dump_listing": DUMP_LISTING,
    "table_dates": TABLE_DATES,
    "dump_lines": DUMP_LINES,
    "redirect": REDIRECT,
    "revision": REVISION,
    "subcatlinks": SUBCATLINKS,
}

# The four dump tables the refresh tracks and reloads.
TRACKED_TABLES = ("page", "pagelinks", "category", "categorylinks")
