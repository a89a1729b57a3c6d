"""Exact nearest vectors by inner product, through quantised cells.

Each component of a vector is also kept as the number of a narrow cell. A scan
of the cells gives the highest score that a vector can reach with a query.
Exact vectors are then read in the order of these bounds, until the bound
falls below the worst score that the query already holds: what is left cannot
enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells per component.
CELLS = 64
#: Vectors whose cells are scanned at once.
BLOCK = 4096
#: Exact vectors read before the bound is looked at again.
READ = 64
#: Queries that go to every task at once; more are taken in several passes.
QUERIES = 20_000

_LONG = (1 << 63) - 1


def grid(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down; vectors with null or non-finite parts are left out."""
    # rint less one where it went up: floor() would cut values beyond 64 bits
    number = F.transform("embedding", lambda x: F.rint(x.cast("double") * scale) - (F.rint(x.cast("double") * scale) > x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(finite & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("v"))


class _Best:
    """The ``k`` best rows so far for each query: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.rows: list[list[tuple[int, int]]] = [[] for _ in range(queries)]

    def bar(self, query: int) -> float:
        held = self.rows[query]
        return -held[-1][0] if len(held) == self.k else -np.inf

    def add(self, query: int, scores: list[int], ids: list[int]) -> None:
        self.rows[query] = sorted([*self.rows[query], *zip([-s for s in scores], ids, strict=True)])[: self.k]


def _scores(vectors: np.ndarray, query: np.ndarray, small: bool) -> list[int]:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit value."""
    if small:
        return (vectors @ query).astype(np.int64).tolist()
    own = [int(x) for x in query]
    return [max(-_LONG - 1, min(_LONG, sum(int(a) * b for a, b in zip(row, own, strict=True)))) for row in vectors]


def scan(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, numbers: np.ndarray, best: _Best) -> None:
    """Let a block of vectors compete for the results of all queries; ``numbers`` are the queries' places in ``best``."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
    small = largest**2 * max(vectors.shape[1], 1) < 2**52
    low = vectors.min(0)
    width = np.maximum(np.ceil((vectors.max(0) - low + 1) / CELLS), 1)
    cells = ((vectors - low) // width).astype(np.uint8)
    floor = low + cells * width
    if small:
        bounds = np.maximum(queries, 0) @ (floor + width - 1).T + np.minimum(queries, 0) @ floor.T
    else:  # too large for exact bounds: every vector may win
        bounds = np.full((len(queries), len(vectors)), np.inf)
    for row, number in enumerate(numbers.tolist()):
        open_ = np.flatnonzero(bounds[row] >= best.bar(number))
        open_ = open_[np.argsort(-bounds[row][open_], kind="stable")]
        step = 0
        while step < len(open_) and bounds[row][open_[step]] >= best.bar(number):
            read = open_[step : step + READ]
            step += READ
            read = read[ids[read] != query_ids[row]]
            best.add(number, _scores(vectors[read], queries[row], small), ids[read].tolist())


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, exactly.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as ``floor(scale * x)``, so scores are whole numbers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``; a query with fewer partners gets them all.

    A vector that is null, or holds a null or non-finite component, takes no
    part, nor does a row without ``vec_id``. Vectors only meet vectors of their
    own length. A query does not meet rows of its own ``vec_id``; a query id
    that repeats is asked once. Empty tables give an empty result.

    Queries go to every task, ``QUERIES`` at a time; each pass reads all vectors once.
    """
    spark = vectors.sparkSession
    asked = grid(queries, scale).groupBy("vec_id").agg(F.min("v").alias("v"))
    candidates = grid(vectors, scale)
    passes = max(1, -(-asked.count() // QUERIES))

    def one_pass(number: int) -> DataFrame:
        sent = spark.sparkContext.broadcast(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("vec_id").toArrow())

        def compete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = sent.value
            query_ids, lists = own.column("vec_id").to_numpy(), own.column("v").combine_chunks()
            best = _Best(len(query_ids), k)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, int)
            by_size = {int(n): (np.flatnonzero(sizes == n), _matrix(lists.take(pa.array(np.flatnonzero(sizes == n))), int(n))) for n in np.unique(sizes)}
            for whole in batches:
                for start in range(0, len(whole), BLOCK):
                    part = whole.slice(start, BLOCK)
                    lengths = part.column("v").value_lengths().to_numpy(zero_copy_only=False)
                    for n, (numbers, matrix) in by_size.items():
                        at = np.flatnonzero(lengths == n)
                        if len(at):
                            scan(part.column("vec_id").to_numpy()[at], _matrix(part.column("v").take(pa.array(at)), n), query_ids[numbers], matrix, numbers, best)
            rows = [(int(q), i, -s) for q, held in zip(query_ids, best.rows, strict=True) for s, i in held]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

        return candidates.mapInArrow(compete, "query_id long, vec_id long, score long")

    found = one_pass(0)
    for number in range(1, passes):
        found = found.union(one_pass(number))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(lists: pa.ListArray, length: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), length)
