"""Find hashes that repeat across a corpus while shuffling a few bytes for each.

A row for every word would cost Spark some 30 bytes in each shuffle. Here a
task packs the hashes that share a bucket into one row, after it has settled
all that it can by itself: a hash that two documents of one task hold is known
to repeat, whatever other tasks hold, and only one witness of it is sent on.
So a passage that a third of all documents hold reaches its bucket as one
entry from each task, not as one from each document.

The rows have these columns:

- ``bucket``: where the row goes; there are as many rows of a bucket as tasks
- ``kind``: ``ASK`` hashes whose holders want to know if they repeat, ``SEEN``
  hashes that nobody asks for, ``KNOWN`` answers, ``ABOUT`` a document's figures
- ``ids``, ``counts``: documents, and how many of the values each has
- ``hashes``, ``values``: what they have; an answer has only values
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientflow.llm.words import mix

ASK, SEEN, KNOWN, ABOUT = range(4)
ROWS = "bucket int, kind int, ids binary, counts binary, hashes binary, values binary"
_NAMES = ["bucket", "kind", "ids", "counts", "hashes", "values"]
_TYPES = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
_SCREEN = np.uint64((1 << 22) - 1)


def bucket_count(spark: SparkSession) -> int:
    """Buckets for a session: as many as shuffle partitions, which are sized to the data."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte, so that equal high bytes cost nothing."""
    planes = np.ascontiguousarray(values, dtype=np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob), dtype=np.uint64)


def repeated(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values that occur more than once."""
    values = np.sort(values)
    again = values[1:][values[1:] == values[:-1]]
    return again[np.r_[True, again[1:] != again[:-1]]] if len(again) else again


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known`` (sorted)."""
    found = np.zeros(len(values), bool)
    if len(known) and len(values):
        screen = np.zeros(int(_SCREEN) + 1, bool)
        screen[known & _SCREEN] = True
        at = np.flatnonzero(screen[values & _SCREEN])
        near = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
        found[at[known[near] == values[at]]] = True
    return found


def batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(_TYPES)], _NAMES)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, from its high 16 bits."""
    return ((hashes >> np.uint64(48)) * np.uint64(buckets) >> np.uint64(16)).astype(np.uint16)


def runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal ids once, and its length."""
    heads = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, int)
    return ids[heads], np.diff(np.r_[heads, len(ids)])


def deal(kind: int, to: np.ndarray, ids: np.ndarray, hashes: np.ndarray | None, values: np.ndarray | None) -> Iterator[tuple]:
    """One row for each bucket in ``to``; the entries keep their order."""
    order = np.argsort(to, kind="stable")
    at, sizes = runs(to[order])
    start = 0
    for bucket, size in zip(at, sizes, strict=True):
        part = order[start : start + size]
        start += size
        own, counts = runs(ids[part])
        yield (
            int(bucket), kind, pack(own.view(np.uint64)), pack(counts.astype(np.uint64)),
            None if hashes is None else pack(hashes[part]), None if values is None else pack(values[part]),
        )


def home(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document's answers meet."""
    return bucket_of(mix(ids.view(np.uint64)), buckets)


def ask(ids: np.ndarray, hashes: np.ndarray, values: np.ndarray | None, buckets: int, bits: int = 64) -> Iterator[tuple]:
    """Rows that ask which hashes others hold too; ``values`` is what the answer names (the hashes, if none).

    With fewer ``bits`` less is sent, and two hashes are told apart by these
    bits and their bucket.
    """
    low = np.uint64((1 << bits) - 1)
    known = repeated(hashes)
    here = among(hashes, known)
    if here.any():
        answer = (hashes & low if values is None else values)[here]
        yield from deal(KNOWN, home(ids[here], buckets), ids[here], None, answer)
        yield from seen(known, buckets, bits)
    rest = ~here
    yield from deal(ASK, bucket_of(hashes[rest], buckets), ids[rest], hashes[rest] & low, None if values is None else values[rest])


def seen(hashes: np.ndarray, buckets: int, bits: int = 64) -> Iterator[tuple]:
    """Rows that name sorted hashes for which nobody waits."""
    at, sizes = runs(bucket_of(hashes, buckets))
    start = 0
    for bucket, size in zip(at, sizes, strict=True):
        part = np.sort(hashes[start : start + size] & np.uint64((1 << bits) - 1))
        start += size
        yield int(bucket), SEEN, None, None, pack_sorted(part), None


def answered(rows: DataFrame, buckets: int, asked_are_seen: bool = True) -> DataFrame:
    """Answer every question: the values whose hash is held at two places or more.

    Answers go to the documents' own buckets. ``asked_are_seen`` tells if a
    question is itself a place that holds the hash; if not, ``SEEN`` rows name
    the asker's place too.
    """

    def settle(table: pa.Table) -> pa.Table:
        out, asks, held = [], [], []
        for row in table.to_pylist():
            if row["kind"] == SEEN:
                held.append(unpack_sorted(row["hashes"]))
            elif row["kind"] == ASK:
                hashes = unpack(row["hashes"])
                asks.append((np.repeat(unpack(row["ids"]), unpack(row["counts"]).astype(int)), hashes, hashes if row["values"] is None else unpack(row["values"])))
                if asked_are_seen:
                    held.append(hashes)
            else:
                out.append(tuple(row[name] for name in _NAMES))
        if asks:
            ids, hashes, values = (np.concatenate(x) for x in zip(*asks, strict=True))
            hit = among(hashes, repeated(np.concatenate(held))) if held else np.zeros(len(hashes), bool)
            if hit.any():
                out += deal(KNOWN, home(ids[hit], buckets), ids[hit], None, values[hit])
        return pa.Table.from_batches([batch(out)])

    return rows.groupBy("bucket").applyInArrow(settle, ROWS)


def by_document(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The answers of a bucket: documents in order, where each one's values begin, and the values."""
    rows = [r for r in table.to_pylist() if r["kind"] == KNOWN]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(1, int), np.zeros(0, np.uint64)
    ids = np.concatenate([np.repeat(unpack(r["ids"]), unpack(r["counts"]).astype(int)) for r in rows]).view(np.int64)
    order = np.argsort(ids, kind="stable")
    own, counts = runs(ids[order])
    return own, np.r_[0, np.cumsum(counts)], np.concatenate([unpack(r["values"]) for r in rows])[order]


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Sort rows over tasks of even size; rows that agree in the first columns may span tasks."""
    keys = [F.col(c) for c in columns]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
