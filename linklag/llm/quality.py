"""The quality of documents, learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklag.llm.additive_model import fit
from linklag.llm.tables import stored
from linklag.llm.text_features import FEATURES, text_features

# The model learns from at most so many labelled documents, those with the smallest hash of their id.
SAMPLE_ROWS = 50_000
# Documents scored at least so high are good.
GOOD = 0.7


def score_quality(
    documents: DataFrame, labels: DataFrame, held_out: Column | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents``.

    ``score`` is the chance that ``labels`` (``doc_id, quality`` 0 or 1) would mark
    the document 1, ``predicted`` is 1 from a score of 0.7. Only the text counts;
    other columns play no part. ``held_out``, a condition on ``doc_id``, keeps
    labels from the training. Rows with a null label or id teach nothing.
    Null and empty texts are scored like any other, by features of zero.
    Repeated rows are scored alike. Without usable labels every score is 0.5.
    """
    features = stored(text_features(documents), "text-features")
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    if held_out is not None:
        known = known.where(~held_out)
    # A bounded sample that does not depend on how the table is split.
    sample = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    order = F.xxhash64("doc_id")
    learned = features.join(F.broadcast(sample), "doc_id").orderBy(order, "doc_id", "features", "quality").limit(sample_rows)
    learned = learned.select("features", "quality").toArrow()
    rows = learned["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    model = fit(rows, learned["quality"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
                scores = model.score(values)
                good = (scores >= GOOD).astype(np.int32)
                yield pa.record_batch([batch.column("doc_id"), scores, good], names=["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
