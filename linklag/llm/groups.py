"""Walking through the groups of a partition that Spark has sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def sorted_parts(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """``key`` and rows of every run with the same non-null ``key``; a run that spans batches comes in parts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            yield keys[a], batch.slice(a, b - a)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of rows with the same non-null ``key``, also where a run spans batches."""
    for _, parts in groupby(sorted_parts(batches, key), itemgetter(0)):
        yield pa.Table.from_batches([part for _, part in parts])


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's connected component."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        if label[start] >= 0:
            continue
        label[start] = start
        frontier = linked[start]
        while True:
            fresh = np.flatnonzero(frontier & (label < 0))
            if not len(fresh):
                break
            label[fresh] = start
            frontier = linked[fresh].any(0)
    return label
