"""Score text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text that resembles the good examples becomes smaller with the good
dictionary. The difference of both sizes, divided by the larger, is calibrated
to a probability by a logistic curve, which also sees how far the text shrinks
at all: endless repetition shrinks with either dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.samples import sample_texts, score_texts

#: Most labelled texts of each class that fitting takes; half build the dictionary, half calibrate.
EXAMPLES = 3000
#: Size of each dictionary, and the most that one example adds to it, in bytes.
DICTIONARY_BYTES, EXAMPLE_BYTES = 100_000, 2_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = (compressed(texts, self.good, self.bad) - self.centre) / self.scale
        return _sigmoid(_terms(x) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(x: np.ndarray) -> np.ndarray:
    """A constant, the measures, and their squares and products."""
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def compressed(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the smaller share that remains, and the length's logarithm."""
    with_good, with_bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False) for d in (good, bad))
    found = np.zeros((len(texts), 3))
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        a, b = len(with_good.compress(text)), len(with_bad.compress(text))
        found[i] = (b - a) / max(a, b), min(a, b) / (len(text) + 20), np.log1p(len(text))
    return found


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what the texts have in common, built from all their pieces; empty if there are too few to build one."""
    texts = [t[k : k + EXAMPLE_BYTES] for t in texts for k in range(0, len(t), EXAMPLE_BYTES)]
    if len(texts) < 8:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def fit(texts: pa.Array, good: np.ndarray, steps: int = 60) -> QualityModel:
    """Build both dictionaries from every other example and calibrate on the rest.

    With examples of one class only, or none, every text scores that class's
    share (or one half).
    """
    # Dictionary building favours some stretches of its input, so kinds of text must not stand together.
    mixed = np.random.default_rng(1).permutation(len(texts))
    texts, good = texts.take(pa.array(mixed)), good[mixed]
    examples = texts.cast(pa.large_binary()).to_pylist()
    built = np.arange(len(examples)) % 2 == 0
    dictionaries = [build_dictionary([t for t, g, b in zip(examples, good, built, strict=True) if b and bool(g) is side]) for side in (True, False)]
    rest = np.flatnonzero(~built)
    if not len(rest):
        return QualityModel(*dictionaries, np.zeros(10), np.zeros(3), np.ones(3))
    x, y = compressed(texts.take(pa.array(rest)), *dictionaries), good[rest].astype(float)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    terms = _terms((x - centre) / scale)
    weights = np.zeros(terms.shape[1])
    for _ in range(steps):  # Newton's method with a small penalty
        p = _sigmoid(terms @ weights)
        slope = terms.T @ (p - y) + 0.5 * weights
        curve = (terms * (p * (1 - p))[:, None]).T @ terms + 0.5 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return QualityModel(*dictionaries, weights, centre, scale)


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on up to ``EXAMPLES`` texts of each class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null no label).
    """
    parts = [sample_texts(documents, labels.where(F.col("quality") == q).select("doc_id"), EXAMPLES).column("text").combine_chunks() for q in (1, 0)]
    texts, good = pa.concat_arrays([p.cast(pa.large_string()) for p in parts]), np.repeat([True, False], [len(p) for p in parts])
    # Both classes weigh as they occur among labels, not as they were sampled.
    counts = [labels.where(F.col("quality") == q).count() for q in (1, 0)]
    model = fit(texts, good)
    if all(counts) and all(len(p) for p in parts):
        model.weights[0] += np.log(counts[0] / counts[1]) - np.log(len(parts[0]) / len(parts[1]))
    return model


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to the named columns of each row.

    Whole texts are compressed. A null text scores as an empty one. Rows are
    independent of each other; an empty table gives an empty result.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return score_texts(documents, keep, lambda texts: sent.value.scores(texts))
