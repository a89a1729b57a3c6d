"""Find how often each document should be shown so that domains reach target shares.

Documents belong to domains softly: a classifier learnt from a labelled table
gives each text a probability for every domain. Rates are then fitted by
projected-gradient least squares, so that the expected tokens of each domain
match the targets and no rate is negative. All documents take part in each
step; only one total for each domain comes back to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from clientflow.llm.samples import sample_texts
from clientflow.llm.words import FIT_BYTES, PLAIN_LOWER, hash_words, text_slices

#: Slots into which words are hashed.
SLOTS = 1 << 16
#: Most labelled texts that the classifier learns from.
EXAMPLES = 6000
#: Most gradient steps, and the relative error at which they end.
STEPS, TOLERANCE = 40, 1e-3


@dataclass(frozen=True)
class DomainModel:
    """Log shares of each word slot in each domain, log shares of the domains, and how far words count."""

    domains: list[str]
    words: np.ndarray
    shares: np.ndarray
    weight: float

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words and its probability for every domain."""
        evidence, counts = _evidence(texts, self.words)
        return counts, _softmax(self.shares + self.weight * evidence)


def _parts(sample: pa.Table, own: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Texts and domains of the chosen rows, little text at a time: hashing words takes many times the memory of their text."""
    first = 0
    for batch in sample.select(["text"]).to_batches():
        for part in text_slices(batch, size=FIT_BYTES):
            rows = slice(first, first + len(part))
            first += len(part)
            if chosen[rows].any():
                yield part.column(0).filter(pa.array(chosen[rows])), own[rows][chosen[rows]]


def _evidence(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much a text's words speak for each domain; longer texts say more, with falling weight."""
    hashes, offsets = hash_words(texts, PLAIN_LOWER)
    slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    counts = np.diff(offsets)
    found = np.zeros((len(counts), words.shape[1]))
    some = counts > 0
    if some.any():
        for d in range(words.shape[1]):
            found[some, d] = np.add.reduceat(words[slots, d], offsets[:-1][some])
    return found / np.sqrt(counts + 1)[:, None], counts


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_domains(documents: DataFrame, labelled: DataFrame) -> DomainModel:
    """Learn domains from up to ``EXAMPLES`` texts; ``labelled`` has ``doc_id`` and ``domain``.

    Rows with a null domain are ignored. With no labelled text there is one
    domain, an empty name, to which everything belongs.
    """
    sample = sample_texts(documents, labelled.where("domain IS NOT NULL").select("doc_id", F.col("domain").cast("string").alias("domain")), EXAMPLES)
    if not len(sample):
        return DomainModel([""], np.zeros((SLOTS, 1)), np.zeros(1), 1.0)
    names = sample.column("domain").to_pylist()
    domains = sorted(set(names))
    own = np.array([domains.index(n) for n in names])
    built = np.random.default_rng(1).random(len(own)) < 0.7
    counts = np.full((SLOTS, len(domains)), 0.5)
    for texts, theirs in _parts(sample, own, built):
        hashes, offsets = hash_words(texts, PLAIN_LOWER)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        np.add.at(counts, (slots, np.repeat(theirs, np.diff(offsets))), 1)
    words = np.log(counts / counts.sum(0))
    words -= words.mean(1, keepdims=True)
    shares = np.log((np.bincount(own, minlength=len(domains)) + 0.5) / (len(own) + 0.5 * len(domains)))
    weights = np.geomspace(0.01, 10, 31)
    rest = ~built
    if rest.any():
        evidence = np.concatenate([_evidence(texts, words)[0] for texts, _ in _parts(sample, own, rest)])
        loss = [-np.log(_softmax(shares + w * evidence)[np.arange(rest.sum()), own[rest]] + 1e-12).mean() for w in weights]
        return DomainModel(domains, words, shares, float(weights[int(np.argmin(loss))]))
    return DomainModel(domains, words, shares, 1.0)


def domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_words`` and ``posteriors`` to every row; columns of these names are replaced."""
    kept = documents.drop("n_words", "posteriors")
    sent = documents.sparkSession.sparkContext.broadcast(model)
    names = kept.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in text_slices(whole):
                counts, found = sent.value.posteriors(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts.astype(np.int64)), lists], [*names, "n_words", "posteriors"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("n_words", LongType()), StructField("posteriors", ArrayType(DoubleType()))]))


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: it starts at 1 and never falls below 0."""
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps]) if steps else F.array().cast("array<array<double>>")

    def move(value: Column, step: Column) -> Column:
        slope = F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), value - slope)

    return F.aggregate(taken, F.lit(1.0), move)


def fit_rates(scored: DataFrame, model: DomainModel, targets: dict[str, float]) -> list[list[float]]:
    """Steps after which expected tokens of the domains match ``targets`` (shares; others count as 0).

    ``scored`` has ``n_words`` and ``posteriors`` and is read once for each
    step. The expected total stays what it is. A step solves for the domains'
    corrections together, over the documents whose rate can still fall, so soft
    posteriors take few steps too. Targets that no nonnegative rates meet end
    with a warning that names the share of tokens still in the wrong domain.
    Without words, or with targets for none of the domains, rates stay at 1.
    """
    width = len(model.domains)

    def totals(value: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how a correction of one domain moves each other."""
        p = [F.col("posteriors")[d] for d in range(width)]
        words = F.col("n_words")
        free = F.when(F.col("_rate") > 0, words)
        cells = [F.sum(free * p[a] * p[b]) for a in range(width) for b in range(width)]
        row = scored.withColumn("_rate", value).agg(*[F.sum(F.col("_rate") * words * x) for x in p], *cells).first()
        found = np.array([x or 0.0 for x in row])
        return found[:width], found[width:].reshape(width, width)

    present, moves = totals(F.lit(1.0))
    wanted = np.array([max(0.0, targets.get(name, 0.0)) for name in model.domains])
    if present.sum() == 0 or wanted.sum() == 0:
        return []
    wanted = wanted / wanted.sum() * present.sum()
    steps: list[list[float]] = []
    now = present
    while (error := np.abs(now - wanted).max() / present.sum()) > TOLERANCE:
        if len(steps) == STEPS:
            warnings.warn(f"token shares miss their targets by up to {error:.4f}", stacklevel=2)
            break
        # A trace on the diagonal keeps domains without words, or always found together, solvable.
        steps.append(np.linalg.solve(moves + 1e-9 * present.sum() * np.eye(width), now - wanted).tolist())
        now, moves = totals(rate(steps))
    return steps
