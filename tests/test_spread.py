"""Steps that keep rows in memory stay spread over all shuffle partitions, however well the rows compress."""

from __future__ import annotations

from linklag.operators import diffs, quality

LINKS = "pl_from bigint, pl_namespace bigint, pl_title string, pl_from_namespace bigint"


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_duplicate_links_are_counted_in_every_partition(spark):
    links = spark.createDataFrame([(i % 50, 0, "A", 0) for i in range(80)], LINKS)
    found = quality.duplicate_link_rows(links)
    assert found.rdd.getNumPartitions() == _partitions(spark)
    assert sorted((r.pl_from, r.copies) for r in found.collect()) == [(i, 2) for i in range(30)]


def test_memberships_are_compared_in_every_partition(spark):
    old = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B")], "cl_from bigint, cl_to string")
    new = spark.createDataFrame([(2, "B"), (3, "C"), (3, "C")], "cl_from bigint, cl_to string")
    found = diffs.membership_diff(old, new)
    assert found.rdd.getNumPartitions() == _partitions(spark)
    assert sorted(map(tuple, found.collect())) == [(1, "A", "removed"), (3, "C", "added")]
