"""Language identification by mixture inference over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linklag.llm.shingles import RUN_BYTES

GRAM = 4
BUCKETS = 1 << 16
# Neighbouring n-grams that are taken to be in one language.
WINDOW = 16
EM_ROUNDS = 12
UNDETERMINED = "und"

# Bytes as the model sees them: A-Z as a-z, all other ASCII characters as one space.
_SEEN = np.full(256, 32, np.uint32)
_SEEN[97:123] = np.arange(97, 123)
_SEEN[65:91] = np.arange(97, 123)
_SEEN[128:] = np.arange(128, 256)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bucketed n-grams of runs of whole texts: ``first row, end row, buckets, offsets``."""
    texts = batch.column("_padded").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        run = offsets[row : end + 1] - offsets[row]
        seen = _SEEN[data[offsets[row] : offsets[end]]]
        code = np.zeros(max(0, len(seen) - GRAM + 1), np.uint32)
        for k in range(GRAM):
            code = (code << np.uint32(8)) | seen[k : k + len(code)]
        # Multiplying by a large odd number moves the mixed bits to the top.
        code = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
        yield row, end, code, run
        row = end


def _padded(documents: DataFrame):
    """Texts between spaces, so that the shortest has an n-gram and none reaches into the next text."""
    return F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" " * GRAM)).alias("_padded")


class LanguageModel:
    """Log-likelihoods of hashed n-grams for each language: at most ``BUCKETS`` numbers a language."""

    def __init__(self, languages: list[str], log_likelihood: np.ndarray):
        self.languages = languages
        self.log_likelihood = log_likelihood

    @classmethod
    def train(cls, labelled: DataFrame) -> "LanguageModel":
        """Count the n-grams of all ``labelled(text, lang)`` rows whose language is known.

        Tasks count for themselves and Spark adds up the counts; the driver
        gets one count per bucket and language.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                langs = np.asarray(batch.column("lang").to_pylist(), dtype=object)
                for first, end, code, run in _runs(batch):
                    names, which = np.unique(langs[first:end].astype(str), return_inverse=True)
                    owner = np.repeat(which, np.diff(run))[: len(code)]
                    found = np.bincount(owner * BUCKETS + code, minlength=len(names) * BUCKETS)
                    for name, part in zip(names, found.reshape(-1, BUCKETS)):
                        totals[str(name)] = totals.get(str(name), 0) + part
            for name, total in totals.items():
                kept = np.flatnonzero(total)
                columns = [pa.array([name] * len(kept), pa.string()), pa.array(kept), pa.array(total[kept])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

        rows = (
            labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("lang", _padded(labelled))
            .mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        names = np.asarray(rows.column("lang").to_pylist(), dtype=object)
        languages = sorted(set(names))
        counts = np.zeros((BUCKETS, len(languages)))
        for i, language in enumerate(languages):
            own = names == language
            counts[rows.column("bucket").to_numpy()[own], i] = rows.column("n").to_numpy()[own]
        smooth = counts + 0.5
        return cls(languages, np.log(smooth / smooth.sum(0)).astype(np.float32))

    def proportions(self, code: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Each text's language proportions, with languages the text does not need at 0.

        Expectation-maximisation over windows of n-grams, for all texts of the
        run at once. Starting from all languages, each text drops its rarest
        one as long as that costs less likelihood than half the logarithm of
        its number of windows, the price of one more parameter.
        """
        lengths = np.diff(run)
        windows = -(-lengths // WINDOW)
        first = np.concatenate(([0], np.cumsum(windows)))
        owner = np.repeat(np.arange(len(lengths)), windows)
        starts = run[:-1][owner] + (np.arange(first[-1]) - first[:-1][owner]) * WINDOW
        # The last n-grams reach into the next text's first space; the run's own last ones are missing.
        starts = np.minimum(starts, len(code) - 1)
        score = np.add.reduceat(self.log_likelihood[code], starts, axis=0).astype(np.float64)
        top = score.max(1, keepdims=True)
        likelihood = np.exp(score - top)
        top = np.add.reduceat(top[:, 0], first[:-1])

        def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(EM_ROUNDS):
                part = likelihood * share[owner]
                part /= np.maximum(part.sum(1, keepdims=True), 1e-300)
                share = np.add.reduceat(part, first[:-1], axis=0) / windows[:, None]
            fitted = np.log(np.maximum((likelihood * share[owner]).sum(1), 1e-300))
            return share, np.add.reduceat(fitted, first[:-1]) + top

        size = len(self.languages)
        share, fitted = fit(np.full((len(lengths), size), 1.0 / size))
        best, price = share, 0.5 * np.log(np.maximum(windows, 2))
        active = np.ones(len(lengths), bool)
        for _ in range(size - 1):
            rarest = np.where(share > 0, share, np.inf).argmin(1)
            fewer = share.copy()
            fewer[np.arange(len(fewer)), rarest] = 0
            fewer /= np.maximum(fewer.sum(1, keepdims=True), 1e-300)
            # A start a little off the corner lets every remaining language grow.
            fewer = np.where(fewer > 0, 0.98 * fewer + 0.02 / size, 0)
            share, now = fit(fewer / np.maximum(fewer.sum(1, keepdims=True), 1e-300))
            active &= fitted - now <= price
            best = np.where(active[:, None], share, best)
            fitted = np.where(active, now, fitted)
            if not active.any():
                break
        return best


def identify_languages(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred, score, languages`` for every row, from its whole text alone.

    ``languages`` maps the languages the text is made of to their proportions,
    ``lang_pred`` is the largest (ties: first by name) and ``score`` its
    proportion. A null text, one without any letter, or a model without
    languages gives ``und``, score 0 and an empty map.
    """
    # At most BUCKETS numbers for each language.
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_likelihood))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        kind = pa.map_(pa.string(), pa.float64())
        for batch in batches:
            known = batch.column("_known").to_numpy(zero_copy_only=False)
            best, score, mixes = [UNDETERMINED] * len(known), np.zeros(len(known)), [[]] * len(known)
            if model.languages and len(known):
                for first, end, code, run in _runs(batch):
                    found = model.proportions(code, run)
                    for i in np.flatnonzero(known[first:end]):
                        share = found[i]
                        best[first + i] = model.languages[share.argmax()]
                        score[first + i] = min(1.0, share.max())
                        mixes[first + i] = [(model.languages[k], float(share[k])) for k in np.flatnonzero(share)]
            found = [pa.array(best), pa.array(score), pa.array(mixes, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *found], [*keep, "lang_pred", "score", "languages"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_known")
    schema = T.StructType([documents.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    schema = schema.add("languages", T.MapType(T.StringType(), T.DoubleType()))
    return documents.select(known, _padded(documents), *keep).mapInArrow(infer, schema)
