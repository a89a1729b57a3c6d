"""Find benchmark passages in training documents by winnowing.

Of each run of ``window`` words, texts and benchmark items alike keep the
smallest hash of its word groups. Two texts that share such a run keep the same
hash for it, so joining the kept hashes misses no shared run; where they meet,
the whole run is compared, and neighbouring runs join up to whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.packing import among
from clientflow.llm.words import PLAIN_LOWER, hash_words, inside, text_slices, windows

#: Words in a hashed group.
GROUP = 5
#: Benchmark text that tasks hold at once, in bytes; a larger benchmark is taken in several parts.
PART_BYTES = 32 << 20

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def smallest_groups(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words the smallest hash of its word groups."""
    groups = windows(hashes, GROUP)
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = groups[:n].copy()
    for k in range(1, window - GROUP + 1):
        np.minimum(least, groups[k : k + n], out=least)
    return least


class ItemWindows:
    """What one part of a benchmark is looked up by: kept hashes, whole windows, and whose they are."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.window = window
        self.names = items.column("item_id").to_pylist()
        hashes, offsets = hash_words(items.column("text").combine_chunks(), PLAIN_LOWER)
        counts = np.diff(offsets)
        at, sizes = inside(offsets, window)
        self.kept = np.unique(smallest_groups(hashes, window)[at])
        self.whole = {window: self._index(windows(hashes, window)[at], np.repeat(np.arange(len(counts)), sizes))}
        for length in range(1, window):
            short = np.flatnonzero(counts == length)
            if len(short):
                self.whole[length] = self._index(windows(hashes, length)[offsets[short]], short)

    @staticmethod
    def _index(found: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((items, found))
        found, items = found[order], items[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (items[1:] != items[:-1])][: len(found)]
        return found[new], items[new]

    def places(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window length, where item windows start in the texts, and the windows' hashes."""
        for length, (known, _) in self.whole.items():
            at, _ = inside(offsets, length)
            if length == self.window:
                least = smallest_groups(hashes, length)[at]
                # Neighbouring runs mostly keep the same hash: look up each only once.
                heads = np.flatnonzero(np.r_[True, least[1:] != least[:-1]][: len(least)])
                met = among(least[heads], self.kept)
                at = at[np.repeat(met, np.diff(np.r_[heads, len(least)]))]
                if not len(at):
                    continue
            found = windows(hashes, length)[at]
            hit = among(found, known)
            if hit.any():
                yield length, at[hit], found[hit]

    def owners(self, length: int, found: np.ndarray) -> set[int]:
        known, items = self.whole[length]
        found = np.unique(found)
        first, last = np.searchsorted(known, found), np.searchsorted(known, found, "right")
        return {int(i) for a, b in zip(first, last, strict=True) for i in items[a:b]}


def _matches(part: pa.RecordBatch, index: ItemWindows) -> pa.RecordBatch:
    hashes, offsets = hash_words(part.column("text"), PLAIN_LOWER)
    change = np.zeros(len(hashes) + 1, np.int64)
    owners: dict[int, set[int]] = {}
    for length, at, found in index.places(hashes, offsets):
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        rows = np.searchsorted(offsets, at, "right") - 1
        for row in np.unique(rows):
            owners.setdefault(int(row), set()).update(index.owners(length, found[rows == row]))
    hit = np.cumsum(change)[:-1] > 0
    spans: list[list[dict]] = [[] for _ in range(len(part))]
    names: list[list[str]] = [[] for _ in range(len(part))]
    for row, items in owners.items():
        edges = np.flatnonzero(np.diff(np.r_[False, hit[offsets[row] : offsets[row + 1]], False]))
        spans[row] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        names[row] = sorted({str(index.names[i]) for i in items if index.names[i] is not None})
    return pa.RecordBatch.from_arrays(
        [*part.columns[:-1], pa.array(np.diff(offsets).astype(np.int64)), pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))],
        [*part.schema.names[:-1], "n_words", "spans", "items"],
    )


def join_spans(spans: list[dict]) -> list[dict]:
    """The same words in as few spans as possible, in order."""
    joined: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append(dict(span))
    return joined


def _join_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        spans = pa.array([join_spans(x) for x in part.column("spans").to_pylist()], _SPANS)
        yield part.set_column(part.schema.get_field_index("spans"), "spans", spans)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a passage shared with a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of digits, letters (A-Z
    as a-z) and non-ASCII characters. A passage is shared from ``window``
    consecutive words on; an item with fewer words is shared as a whole.
    Returns for each document:

    - ``doc_id``, ``n_words``
    - ``spans``: the shared passages, as first word and end
    - ``items``: the distinct ids of the items they come from, as sorted text

    Null and empty texts have no words and share nothing; an item without an id
    marks words but is not named. Repeated rows each get their result. With an
    empty benchmark nothing is marked.

    The benchmark goes to every task. That is bounded: one larger than
    ``PART_BYTES`` is taken in parts, each in a pass of its own. The passes meet
    by ``doc_id`` and text, and give what a single pass would.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"

    def one_pass(texts: DataFrame, keys: str, number: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).toArrow()
        sent = spark.sparkContext.broadcast(own)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemWindows(sent.value, window)
            for whole in batches:
                for part in text_slices(whole):
                    yield _matches(part, index)

        return texts.mapInArrow(find, f"{keys}, {schema}")

    if parts == 1:
        return one_pass(texts, "doc_id long", 0)
    keyed = texts.select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    passes = [one_pass(keyed, "doc_id long, digest string", k).withColumn("pass", F.lit(k)) for k in range(parts)]
    # Rows alike in id and text have one result: they travel as one row with their number.
    once = reduce(DataFrame.union, passes).groupBy("doc_id", "digest", "pass").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_words", "spans", "items")]
    )
    found = once.groupBy("doc_id", "digest").agg(
        F.max("copies").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = found.select("copies", "doc_id", "n_words", "spans", "items").mapInArrow(_join_passes, f"copies long, doc_id long, {schema}")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy")
