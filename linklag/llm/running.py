"""Running totals within a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows a single window task sorts, on average.
ROWS_PER_BUCKET = 4096


def running_total(df: DataFrame, key: str, bucket: str, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key that come earlier.

    ``bucket`` cuts a key's rows into ordered slices. Each slice is summed by
    its own task; the slices' totals (one row each) are summed in order and
    added as offsets. ``key`` and ``bucket`` hold no nulls. Rows that tie in
    ``order`` follow each other in any order.
    """
    df = df.withColumn("_value", value)
    slices = df.groupBy(key, bucket).agg(F.sum("_value").alias("_slice"))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(key, bucket, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [key, bucket])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_value", "_offset")
    )
