"""Approximate aggregates hold their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from linklag import schemas
from linklag.operators import sketches as K
from linklag.operators import summaries as S
from linklag.operators.outdatedness import analyse
from linklag.sources.tables import Tables


def test_heavy_hitters_are_complete_and_exact(spark):
    # A made-up skewed link table: one target draws a third of all links.
    rows = [(i, 0, "Hot", 0) for i in range(3000)]
    rows += [(i, 0, f"Warm{i % 5}", 0) for i in range(3000, 4000)]
    rows += [(i, 0, f"T{i}", 0) for i in range(4000, 9000)]
    rows += rows[:50]
    links = spark.createDataFrame(rows, schemas.PAGELINKS).repartition(6)
    got = {r.pl_title: r.approx_links for r in K.heavy_hitters(links, share=0.01).collect()}
    assert got == {"Hot": 3000, **{f"Warm{i}": 200 for i in range(5)}}


def test_heavy_hitters_on_tables(spark, odd):
    t = Tables(spark, odd)
    distinct = t.pagelinks.select("pl_from", "pl_namespace", "pl_title").distinct()
    total = distinct.count()
    exact = {(r.pl_namespace, r.pl_title): r["count"] for r in distinct.groupBy("pl_namespace", "pl_title").count().collect()}
    got = {(r.pl_namespace, r.pl_title): r.approx_links for r in K.heavy_hitters(t.pagelinks).collect()}
    for key, count in exact.items():
        if count > 0.01 * total:
            assert key in got
        if count < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_approx_distinct_within_five_percent(spark, odd):
    links = Tables(spark, odd).pagelinks
    exact = {
        r.pl_from_namespace: r.n
        for r in links.groupBy("pl_from_namespace").agg(F.countDistinct("pl_namespace", "pl_title").alias("n")).collect()
    }
    got = {r.pl_from_namespace: r.distinct_targets for r in K.approx_distinct_targets(links).collect()}
    assert set(got) == set(exact)
    for ns, n in exact.items():
        assert abs(got[ns] - n) <= 0.05 * n


def test_quantiles_are_observed_gaps_near_their_rank(spark, odd):
    analysis = analyse(Tables(spark, odd))
    gaps = {}
    for r in analysis.category_pages.collect():
        gaps.setdefault(r.category_id, []).append(r.days_outdated)
    for r in S.approx_outdatedness_quantiles(analysis).collect():
        values = sorted(gaps[r.category_id])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
