"""Score texts for toxicity, learnt from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is clean, so the classifier uses non-negative
positive-unlabelled learning. Unlabelled text is a mix in which the share of
toxic texts is known (the class prior). Its risk as clean text, less the toxic
share's part, estimates the risk on clean text; where that estimate turns
negative the model has begun to learn single examples, and the step is undone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientflow.llm.samples import sample_texts, score_texts
from clientflow.llm.words import FIT_BYTES, hash_stems, text_slices

#: Lengths of word beginnings that count as features besides whole words, in bytes.
STEMS = (5, 6, 7, 8)
#: Slots into which features are hashed.
SLOTS = 1 << 22
#: Most toxic examples and most unlabelled texts that training takes.
POSITIVES, UNLABELLED = 3000, 6000
#: Most texts whose features are counted at once in training.
FIT_ROWS = 250


@dataclass(frozen=True)
class TextModel:
    """The chosen feature slots with their weights; there may be more weights than slots."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float
    scale: np.ndarray

    @cached_property
    def column(self) -> np.ndarray:
        """Each slot's place among the chosen ones, or none (-1); made where texts are scored, as it is much larger than the rest."""
        return _columns(self.chosen)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(features(texts, self.column, len(self.weights)) / self.scale @ self.weights + self.bias)


def _columns(chosen: np.ndarray) -> np.ndarray:
    column = np.full(SLOTS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    return column


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(texts: pa.Array, column: np.ndarray, width: int) -> np.ndarray:
    """How often each text uses each chosen feature, on a scale that a text's length changes little."""
    hashes, owners, counts = hash_stems(texts, STEMS)
    at = column[hashes & np.uint64(SLOTS - 1)]
    hit = at >= 0
    found = np.bincount(owners[hit] * width + at[hit], minlength=len(texts) * width).reshape(len(texts), width)
    return np.log1p(found * (200 / (counts[:, None] + 100))).astype(np.float32)


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts, a few at a time."""
    for start in range(0, len(texts), FIT_ROWS):
        some = pa.RecordBatch.from_arrays([texts.slice(start, FIT_ROWS)], ["text"])
        yield from (piece.column(0) for piece in text_slices(some, size=FIT_BYTES))


def _slot_use(texts: pa.Array) -> np.ndarray:
    """For each slot how much the texts use it, summed."""
    total = np.zeros(SLOTS)
    for piece in _pieces(texts):
        hashes, owners, counts = hash_stems(piece, STEMS)
        keys, found = np.unique((owners.astype(np.uint64) << np.uint64(22)) | (hashes & np.uint64(SLOTS - 1)), return_counts=True)
        used = np.log1p(found * (200 / (counts[(keys >> np.uint64(22)).astype(int)] + 100)))
        np.add.at(total, (keys & np.uint64(SLOTS - 1)).astype(int), used)
    return total


def _choose(positive: pa.Array, unlabelled: pa.Array, most: int) -> np.ndarray:
    """The slots that toxic texts use most above unlabelled ones, best first."""
    in_toxic = _slot_use(positive)
    slots = np.flatnonzero(in_toxic)
    in_toxic = in_toxic[slots].astype(np.float32) / len(positive)
    in_all = _slot_use(unlabelled)[slots].astype(np.float32) / len(unlabelled)
    lift = (in_toxic - in_all) / np.sqrt(in_toxic / len(positive) + in_all / len(unlabelled) + 1e-6)
    best = np.argsort(-lift, kind="stable")[:most]
    return slots[best[lift[best] > 0]]


def _matrix(texts: pa.Array, column: np.ndarray, width: int) -> np.ndarray:
    """The features of all texts."""
    found, first = np.empty((len(texts), width), np.float32), 0
    for piece in _pieces(texts):
        found[first : first + len(piece)] = features(piece, column, width)
        first += len(piece)
    return found


def fit(positive: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 200, rate: float = 0.05) -> TextModel:
    """Train a linear classifier by the non-negative positive-unlabelled risk.

    The features that toxic texts use most above unlabelled ones are chosen
    first; few examples carry few features. Without toxic examples every text scores near 0.
    """
    if not len(positive) or not len(unlabelled) or prior <= 0:
        return TextModel(np.zeros(0, np.int64), np.zeros(1), -6.0, np.ones(1))
    width, decay = min(1024, 4 * len(positive)), 1e-3 + 0.3 / len(positive)
    chosen = _choose(positive, unlabelled, width)
    column = _columns(chosen)
    toxic, mixed = _matrix(positive, column, width), _matrix(unlabelled, column, width)
    del column
    squares = np.concatenate([(mixed[:, k : k + 64] ** 2).mean(0) for k in range(0, width, 64)])
    scale = np.sqrt(squares + 0.01).astype(np.float32)
    toxic /= scale
    mixed /= scale
    weights, bias = np.zeros(width, np.float32), float(np.log(prior / (1 - prior)))
    moment, spread, bias_moment, bias_spread = np.zeros(width), np.zeros(width), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = (_sigmoid(x @ weights + bias).astype(np.float32) for x in (toxic, mixed))
        # Logistic loss: -log p as toxic, -log(1 - p) as clean.
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        from_clean = (mixed.T @ u / len(u) - prior * (toxic.T @ p) / len(p), u.mean() - prior * p.mean())
        from_toxic = (prior * (toxic.T @ (p - 1)) / len(p), prior * (p - 1).mean())
        if clean_risk >= 0:
            slope, bias_slope = from_toxic[0] + from_clean[0], from_toxic[1] + from_clean[1]
        else:
            slope, bias_slope = -from_clean[0], -from_clean[1]
        slope = slope + decay * weights
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        bias_moment, bias_spread = 0.9 * bias_moment + 0.1 * bias_slope, 0.99 * bias_spread + 0.01 * bias_slope**2
        fix, fix_spread = 1 - 0.9**step, 1 - 0.99**step
        weights = (weights - rate * (moment / fix) / (np.sqrt(spread / fix_spread) + 1e-8)).astype(np.float32)
        bias -= rate * (bias_moment / fix) / (np.sqrt(bias_spread / fix_spread) + 1e-8)
    return TextModel(chosen, weights, float(bias), scale)


def train_toxicity(documents: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float) -> TextModel:
    """Fit a model on bounded samples: up to ``POSITIVES`` and ``UNLABELLED`` texts.

    ``toxic`` and ``unlabelled`` name documents by ``doc_id``; ``prior`` is the
    share of toxic texts among the unlabelled ones.
    """
    texts = [sample_texts(documents, ids.select("doc_id"), rows).column("text").combine_chunks() for ids, rows in ((toxic, POSITIVES), (unlabelled, UNLABELLED))]
    return fit(*texts, prior)


def score_toxicity(documents: DataFrame, model: TextModel, keep: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to the named columns of each row.

    Whole texts are scored. A null text scores as an empty one. Rows are
    independent of each other, so repeated rows get equal scores and an empty
    table gives an empty result.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, keep, lambda texts: sent.value.scores(texts))
