"""Jobs over landed dump files: typed rows, parse errors, file facts and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklag import schemas
from linklag.operators import diffs as D
from linklag.sources import dumps as DS
from linklag.sources.tables import Tables

ANALYSED_WIKI = "plainwiki"


def dump_rows_category(spark: SparkSession, root: str) -> DataFrame:
    return DS.dump_rows(Tables(spark, root).dump_lines, schemas.CATEGORY, table="category")


def dump_rows_categorylinks(spark: SparkSession, root: str) -> DataFrame:
    return DS.dump_rows(Tables(spark, root).dump_lines, schemas.CATEGORYLINKS_DUMP, table="categorylinks")


def dump_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    return DS.parse_errors(Tables(spark, root).dump_lines)


def dump_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return DS.file_summary(Tables(spark, root).dump_lines)


def category_dump_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    new = D.newest_dump_rows(t.dump_lines, ANALYSED_WIKI, "category", schemas.CATEGORY)
    return D.category_diff(t.category, new)


def categorylinks_dump_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    new = D.newest_dump_rows(t.dump_lines, ANALYSED_WIKI, "categorylinks", schemas.CATEGORYLINKS_DUMP)
    return D.membership_diff(t.categorylinks, new)
