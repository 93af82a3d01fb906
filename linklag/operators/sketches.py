"""Approximate aggregates over the link table.

* Distinct targets per source namespace use Spark's HyperLogLog++
  (``approx_count_distinct``), a fixed-size sketch per group merged map-side.
* Heavy hitters are counted per target, combined map-side, and filtered by
  their share, so their counts carry no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklag.session import checkpoint_root

TARGET = ["pl_namespace", "pl_title"]

def approx_distinct_targets(pagelinks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``(pl_namespace, pl_title)`` per ``pl_from_namespace``."""
    return pagelinks.groupBy("pl_from_namespace").agg(
        F.approx_count_distinct(F.struct(*TARGET), rsd=rsd).alias("distinct_targets")
    )


def heavy_hitters(pagelinks: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets of at least ``share`` of the distinct links, with their counts.

    Output: ``pl_namespace, pl_title, approx_links``.
    """
    checkpoint_root(pagelinks.sparkSession)
    links = pagelinks.select("pl_from", *TARGET).distinct()
    # One row per target, stored once for the total and the result.
    counts = links.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("approx_links")).checkpoint(eager=True)
    total = counts.agg(F.sum("approx_links")).first()[0] or 0
    return counts.where(F.col("approx_links") >= F.lit(share * total))
