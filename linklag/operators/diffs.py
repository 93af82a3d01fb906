"""What a newer dump would change in a loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linklag.session import spread
from linklag.sources import dumps as DS


def newest_dump_path(dump_lines: DataFrame, wiki: str, table: str) -> str | None:
    """The landed file of ``wiki``'s ``table`` with the latest dump date, or None.

    The distinct paths are one row per landed file, so they are collected.
    """
    parts = DS.path_parts("path")
    files = (
        dump_lines.select("path")
        .distinct()
        .where((parts["wiki"] == wiki) & (parts["table_name"] == table))
        .select("path", parts["dump_date"].alias("dump_date"))
        .where(F.col("dump_date").isNotNull())
        .orderBy(F.col("dump_date").desc(), F.col("path").desc())
        .limit(1)
        .collect()
    )
    return files[0]["path"] if files else None


def newest_dump_rows(dump_lines: DataFrame, wiki: str, table: str, schema: T.StructType) -> DataFrame:
    """Typed rows of the newest landed dump of ``wiki``'s ``table`` (empty when none landed)."""
    path = newest_dump_path(dump_lines, wiki, table)
    lines = dump_lines.where(F.col("path") == F.lit(path)) if path else dump_lines.limit(0)
    return DS.dump_rows(lines, schema)


def category_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per category id, whether the new rows add, remove or change it.

    Text compares exactly; unchanged ids give no row.
    """
    cols = ["cat_title", "cat_pages", "cat_subcats", "cat_files"]
    o = old.select("cat_id", *[F.col(c).alias(f"o_{c}") for c in cols]).withColumn("_o", F.lit(True))
    n = new.select("cat_id", *[F.col(c).alias(f"n_{c}") for c in cols]).withColumn("_n", F.lit(True))
    joined = o.join(n, "cat_id", "full_outer")
    differs = None
    for c in cols:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "cat_id",
        "change",
        F.col("o_cat_title").alias("old_title"),
        F.col("n_cat_title").alias("new_title"),
        F.col("o_cat_pages").alias("old_pages"),
        F.col("n_cat_pages").alias("new_pages"),
    )


def membership_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct (cl_from, cl_to) pairs present on exactly one side."""
    sides = [side.select("cl_from", "cl_to", F.lit(change).alias("change")) for side, change in ((new, "added"), (old, "removed"))]
    both = spread(sides[0].unionByName(sides[1]), "cl_from", "cl_to")
    found = both.groupBy("cl_from", "cl_to").agg(F.min("change").alias("change"), F.max("change").alias("_other"))
    return found.where(F.col("change") == F.col("_other")).drop("_other")
