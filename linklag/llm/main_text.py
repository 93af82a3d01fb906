"""Extracting the main text of web pages with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklag.llm.html_blocks import Block, leaf_blocks
from linklag.llm.labelled_pages import MARKS, labelled_pages

# Labelled pages that the model is trained on, and passes over them.
TRAINING_PAGES = 800
PASSES = 120
PENALTY = 0.0005

# What the words in an element's class, id and role say about it.
_KINDS: dict[str, set[str]] = {}
for _kind, _names in MARKS.items():
    for _word in _names.replace("-", " ").split():
        _KINDS.setdefault(_word, set()).add(_kind)


def element_features(name: str, marks: list[str]) -> list[str]:
    """What the model sees of an element around a block: its tag and the words of its class, id and role."""
    return [f"in {name}", *(f"mark {m}" for m in marks), *(f"kind {kind}" for m in marks for kind in _KINDS.get(m, ()))]


def block_features(block: Block) -> list[str]:
    """What the model sees of a block: the elements around it and the shape of its text."""
    text = block.text
    found = {*block.inside.traits, f"leaf {block.inside.name}", f"words {min(7, len(text.split()).bit_length())}"}
    found.add(f"linked {min(3, 4 * block.linked // max(1, len(text)))}")
    found.add(f"ends {text[-1] if text[-1] in '.!?:' else ''}")
    if "©" in text:
        found.add("copyright")
    return [*found, "any"]


class MainTextModel:
    """A chain over a page's blocks with two labels: other text (0) and main text (1)."""

    def __init__(self, weights: dict[str, tuple[float, float]], steps: list[list[float]]):
        self.weights = weights
        self.steps = steps

    @classmethod
    def train(cls, pages: list[str]) -> "MainTextModel":
        """Fit the weights to pages whose main text is marked, by maximum likelihood.

        All pages take part in every pass, side by side: the forward and
        backward sums run over the blocks' places. Adam takes the steps.
        """
        parsed = [blocks for page in pages if (blocks := leaf_blocks(page, element_features))]
        features = [[block_features(b) for b in blocks] for blocks in parsed]
        index = {f: i for i, f in enumerate(sorted({f for page in features for b in page for f in b}))}
        rows, longest = len(parsed), max(map(len, parsed))
        x = np.zeros((rows, longest, len(index)), np.float32)
        y = np.zeros((rows, longest), int)
        here = np.zeros((rows, longest), bool)
        for r, blocks in enumerate(parsed):
            for t, block in enumerate(blocks):
                x[r, t, [index[f] for f in features[r][t]]] = 1
                y[r, t], here[r, t] = block.inside.main, True
        flat = x[here]
        truth = np.eye(2)[y] * here[..., None]
        pairs = here[:, 1:] & here[:, :-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
        w, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
        moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(steps), np.zeros_like(steps)]
        for turn in range(1, PASSES + 1):
            score = np.zeros((rows, longest, 2))
            score[here] = flat @ w
            forward, backward = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                come = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1)
                forward[:, t] = np.where(here[:, t, None], come + score[:, t], forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                go = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(here[:, t + 1, None], go, 0)
            whole = np.logaddexp.reduce(forward[:, -1], axis=1)
            chance = np.exp(forward + backward - whole[:, None, None]) * here[..., None]
            joint = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None] - whole[:, None, None, None]
            joint = np.exp(np.where(pairs[..., None, None], joint, -np.inf)).sum((0, 1))
            slopes = (flat.T @ (truth - chance)[here] / rows - PENALTY * w, (seen - joint) / rows)
            for k, (value, slope) in enumerate(zip((w, steps), slopes)):
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope**2
                size = np.sqrt(moments[2 * k + 1] / (1 - 0.99**turn)) + 1e-8
                value += 0.1 * moments[2 * k] / (1 - 0.9**turn) / size
        return cls({f: (float(w[i, 0]), float(w[i, 1])) for f, i in index.items()}, steps.tolist())


def page_blocks(weights: dict[str, tuple[float, float]], page: str) -> list[Block]:
    """The page's blocks with those features of the elements around them that the model weighs."""
    return leaf_blocks(page, lambda name, marks: [f for f in element_features(name, marks) if f in weights])


def main_blocks(weights: dict[str, tuple[float, float]], steps: list[list[float]], blocks: list[Block]) -> list[Block]:
    """The blocks of main text on the likeliest path of labels (Viterbi); unseen features weigh nothing."""
    best, came = (0.0, 0.0), []
    (s00, s01), (s10, s11) = steps
    for i, block in enumerate(blocks):
        found = [weights[f] for f in block_features(block) if f in weights]
        other, main = sum(f[0] for f in found), sum(f[1] for f in found)
        if i == 0:
            best = (other, main)
            continue
        to_other, to_main = (best[0] + s00, best[1] + s10), (best[0] + s01, best[1] + s11)
        came.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
        best = (max(to_other) + other, max(to_main) + main)
    label, kept = best[1] > best[0], []
    for i in range(len(blocks) - 1, -1, -1):
        if label:
            kept.append(blocks[i])
        if i:
            label = came[i - 1][label]
    return kept[::-1]


def extract_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """``pages(page_id, url, html)`` with ``text`` and ``n_chars`` in place of ``html``.

    The text holds the main text's blocks in page order with an empty line
    between them; it is empty for a null or empty page and where nothing looks
    like main text. ``n_chars`` counts its code points. Without a ``model``,
    one is trained on made-up labelled pages first. Other columns are left out.
    """
    model = model or MainTextModel.train(labelled_pages(TRAINING_PAGES))
    # One pair of numbers for each feature of the labelled pages.
    shared = pages.sparkSession.sparkContext.broadcast((model.weights, model.steps))

    @F.pandas_udf("string")
    def main_text(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in htmls:
            weights, steps = shared.value
            yield part.map(
                lambda page: "\n\n".join(b.text for b in main_blocks(weights, steps, page_blocks(weights, page)))
            )

    text = main_text(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
