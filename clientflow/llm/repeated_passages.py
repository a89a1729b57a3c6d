"""Remove word passages that repeat anywhere in a corpus.

The corpus is cut into fixed, non-overlapping blocks of words, the anchors.
Every rolling run of as many words probes them. An anchor that is met at a
second place may lie in a repeated passage; around it, whole windows are
compared, and windows that repeat join up to the longest exact repeats. An
anchor is half a window long, so each window holds exactly one whole anchor,
and no repeat is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.packing import ASK, ROWS, answered, ask, batch, bucket_count, bucket_of, by_document, deal, seen
from clientflow.llm.words import SPACED, hash_words, inside, text_bytes, text_slices, windows, word_bounds

#: Bits that tell blocks apart, besides their bucket; whole windows are compared with all bits.
BLOCK_BITS = 48
#: Rolling runs that a task gathers before it sends them on.
GATHER = 3_000_000

_MARKS = "key long, places binary"


def _places(table: pa.Table) -> pa.Table:
    """One row for each document that has answers: the places they name, sorted."""
    own, starts, values = by_document(table)
    marks = [np.unique(values[a:b]).astype(np.int64).tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)] if len(own) else []
    return pa.table({"key": pa.array(own, pa.int64()), "places": pa.array(marks, pa.binary())})


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), 256):
        yield batch(rows[k : k + 256])


def _two_of_each(part: pa.RecordBatch, met: Counter) -> pa.RecordBatch:
    """Without third and later copies of a row: two show already that all its words repeat."""
    keep = []
    for key in part.column("key").to_pylist():
        met[key] += 1
        keep.append(met[key] <= 2)
    return part if all(keep) else part.filter(pa.array(keep))


def met_anchors(documents: DataFrame, block: int) -> DataFrame:
    """The blocks of each document (by number) whose words also stand at another place."""
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling: list[np.ndarray] = []
        anchors: list[tuple] = []
        met: Counter = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            # A place counts twice at most: more tell nothing about who else holds the words.
            hashes = np.sort(np.concatenate(rolling))
            rolling.clear()
            third = np.zeros(len(hashes), bool)
            third[2:] = hashes[2:] == hashes[:-2]
            yield from _batches(list(seen(hashes[~third], buckets, BLOCK_BITS)))
            own, found, number = (np.concatenate(x) for x in zip(*anchors, strict=True))
            anchors.clear()
            yield from _batches(list(deal(ASK, bucket_of(found, buckets), own, found & np.uint64((1 << BLOCK_BITS) - 1), number)))

        for whole in batches:
            for part in text_slices(_two_of_each(whole, met)):
                hashes, offsets = hash_words(part.column("text"), SPACED)
                at, counts = inside(offsets, block)
                found = windows(hashes, block)[at]
                place = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
                anchor = place % block == 0
                own = np.repeat(part.column("key").to_numpy(), counts)[anchor]
                anchors.append((own, found[anchor], (place[anchor] // block).astype(np.uint64)))
                rolling.append(found)
                if sum(map(len, rolling)) >= GATHER:
                    yield from flush()
        if rolling:
            yield from flush()

    return answered(documents.mapInArrow(send, ROWS), buckets, asked_are_seen=False).groupBy("bucket").applyInArrow(_places, _MARKS)


def repeated_windows(marked: DataFrame, window: int, block: int) -> DataFrame:
    """Where windows around met anchors start that also start elsewhere."""
    buckets = bucket_count(marked.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        copies: Counter = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            ids, hashes, places = (np.concatenate(x) for x in zip(*kept, strict=True))
            kept.clear()
            yield from _batches(list(ask(ids, hashes, places, buckets)))

        for whole in batches:
            for part in text_slices(_two_of_each(whole, copies)):
                hashes, offsets = hash_words(part.column("text"), SPACED)
                at, counts = inside(offsets, window)
                found = windows(hashes, window)[at]
                place = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
                met = np.zeros(len(hashes) // block + len(part) + 2, bool)
                first = np.r_[0, np.cumsum(np.diff(offsets) // block + 1)]
                for k, blob in zip(first, part.column("places").to_pylist(), strict=False):
                    met[k + np.frombuffer(blob, np.int64)] = True
                near = met[np.repeat(first[:-1], counts) + (place + block - 1) // block]
                kept.append((np.repeat(part.column("key").to_numpy(), counts)[near], found[near], place[near].astype(np.uint64)))
                if sum(len(x[1]) for x in kept) >= GATHER:
                    yield from flush()
        if kept:
            yield from flush()

    return answered(marked.mapInArrow(send, ROWS), buckets).groupBy("bucket").applyInArrow(_places, _MARKS)


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words found at two places or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of anything but ASCII white space, unchanged. All places count,
    those in the same text too, and all copies go. Returns for each row:

    - ``doc_id``, ``n_words``, ``n_removed``
    - ``kept_text``: the words that stay, joined by one blank
    - ``removed``: the removed spans, as first word and end

    A null text has no words; texts shorter than a window stay whole. Each row
    is a text of its own, also if it repeats a ``doc_id`` or has none. An empty
    table gives an empty result.
    """
    block = (window + 1) // 2
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Rows alike in id and text repeat at the same places, so they can share a key; it is the same whenever it is computed.
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in text_slices(whole):
                yield _cut(part, window)

    # Both joins take the same columns, so that the texts are shuffled once.
    marked = texts.join(met_anchors(texts, block), "key")
    found = repeated_windows(marked, window, block)
    return texts.join(found, "key", "left").drop("key").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start:long,end:long>>")


def _cut(part: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, ends = text_bytes(part.column("text"))
    begin, end, offsets = word_bounds(SPACED[data], ends)
    data = data.tobytes()
    texts, removed, spans = [], [], []
    for a, b, blob in zip(offsets[:-1], offsets[1:], part.column("places").to_pylist(), strict=True):
        change = np.zeros(b - a + 1, np.int64)
        if blob:
            places = np.frombuffer(blob, np.int64)
            places = places[places <= b - a - window]
            change[places] += 1
            change[places + window] -= 1
        out = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, out, False]))
        spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
        removed.append(int(out.sum()))
        keep = a + np.flatnonzero(~out)
        texts.append(b" ".join([data[x:y] for x, y in zip(begin[keep].tolist(), end[keep].tolist(), strict=True)]))
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"),
            pa.array(np.diff(offsets).astype(np.int64)),
            pa.array(removed, pa.int64()),
            pa.array(texts, pa.binary()).cast(pa.string()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ],
        ["doc_id", "n_words", "n_removed", "kept_text", "removed"],
    )
