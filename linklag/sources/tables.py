"""Scanning the input tables by name.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads use
the declared schema from :mod:`linklag.schemas`, so Catalyst can prune columns
and push filters into the scan without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklag import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    schema = schemas.BY_NAME[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one folder, by attribute or name.

    ``overrides`` replaces individual tables, for example with a freshly
    reloaded dump, without touching the others.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.BY_NAME:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
