"""Approximate aggregates over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklag.operators import sketches as K
from linklag.sources.tables import Tables


def approx_distinct_link_targets(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_targets(Tables(spark, root).pagelinks)


def approx_top_linked_titles(spark: SparkSession, root: str) -> DataFrame:
    return K.heavy_hitters(Tables(spark, root).pagelinks, share=0.01)
