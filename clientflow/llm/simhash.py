"""Group documents whose SimHash fingerprints differ in few bits, with a Gray-order hierarchical index.

Fingerprints that share a masked bit pattern form a node of the index. The
upper nodes fix whole blocks of bits: of more blocks than may differ, any two
linked fingerprints agree in one, so they meet in one of its nodes. A node
that holds very many fingerprints is factored again by further bits. Below,
one task sorts a node's fingerprints by Gray rank, so that neighbours share most
bits, and factors the shared bits into inner nodes. A search adds up the
differences from node to node and leaves a whole branch once they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.components import connected_components
from clientflow.llm.words import text_slices

#: Fingerprints under one upper node that a task searches at once; more are factored again.
NODE_SIZE = 1 << 11
#: Children of an inner node.
FAN = 8
#: Searches made at once: few as long as they find much, and up to this many.
SEARCHES = 256
#: Hashes whose bits are counted at once.
HASHES = 1 << 15


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles: a bit is set if it is set in over half of their hashes.

    Shingles are runs of ``words`` words, A-Z as a-z, joined by single spaces
    and hashed with XXH64, seed 42; repeats count. A shorter text is one
    shingle. A text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.r_[0, ends[:-1] + 1][: max(1, len(found) - words + 1)].tolist()
    stops = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), HASHES):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[k : k + HASHES], stops[k : k + HASHES], strict=True)]
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in text_slices(whole):
                values = np.array([fingerprint(text, words) for text in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _further_masks(mask: int, parts: int) -> list[int]:
    """The mask with one more block of bits fixed, for each of ``parts`` blocks that the free bits are dealt to."""
    free = [k for k in range(64) if not mask >> k & 1]
    return [mask | sum(1 << k for k in free[p::parts]) for p in range(parts)]


def factor(nodes: DataFrame, parts: int) -> DataFrame:
    """Deal the fingerprints of nodes to ``parts`` further nodes each, which fix more bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            masks, values = (part.column(c).to_numpy().view(np.uint64) for c in ("mask", "fingerprint"))
            for mask in np.unique(masks):
                own = values[masks == mask]
                for further in _further_masks(int(mask), parts):
                    made = [np.full(len(own), further, np.uint64), own & np.uint64(further), own]
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in made], ["mask", "pattern", "fingerprint"])

    return nodes.select("mask", "fingerprint").mapInArrow(run, "mask long, pattern long, fingerprint long")


def upper_nodes(distinct: DataFrame, most: int, size: int) -> DataFrame:
    """Put every fingerprint under nodes so that any two with up to ``most`` differing bits share one.

    Only so many different fingerprints lie within a few bits of each other, so
    factoring a node of near copies soon leaves small ones.
    """
    waiting = factor(distinct.select(F.lit(0).cast("long").alias("mask"), "fingerprint"), most + 1).checkpoint()
    done = None
    while True:
        large = waiting.groupBy("mask", "pattern").count().where(F.col("count") > size).drop("count").checkpoint()
        small = waiting.join(large, ["mask", "pattern"], "left_anti")
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        waiting = factor(waiting.join(large, ["mask", "pattern"], "left_semi"), most + 1).checkpoint()


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in Gray order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Inner nodes over fingerprints in Gray order; each holds the bits its children share and its parent's do not."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        both, any_ = self.values, self.values
        shared = [np.full(len(values), ~np.uint64(0))]
        patterns = [self.values]
        while len(both) > 1:
            heads = np.arange(0, len(both), FAN)
            both, any_ = np.bitwise_and.reduceat(both, heads), np.bitwise_or.reduceat(any_, heads)
            shared.append(~(both ^ any_))
            patterns.append(both)
        # From the root down: the bits that a level adds to the one above.
        self.levels = []
        for k in range(len(shared) - 1, -1, -1):
            above = np.uint64(0) if k == len(shared) - 1 else shared[k + 1][np.arange(len(shared[k])) // FAN]
            self.levels.append((patterns[k], shared[k] & ~above))

    def near(self, queries: np.ndarray, own: np.ndarray, label: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and the place of a fingerprint with up to ``most`` differing bits.

        ``label`` names the group of each fingerprint, ``own`` those of the
        queries. A branch that holds only the query's own group is left out.
        """
        low, high = [label], [label]
        while len(low[-1]) > 1:
            heads = np.arange(0, len(low[-1]), FAN)
            low.append(np.minimum.reduceat(low[-1], heads))
            high.append(np.maximum.reduceat(high[-1], heads))
        asked, node, apart = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        for depth, (patterns, bits) in enumerate(self.levels):
            if depth:
                width = np.minimum(FAN, len(patterns) - node * FAN)
                first = np.repeat(node * FAN - np.r_[0, np.cumsum(width)[:-1]], width)
                asked, apart = np.repeat(asked, width), np.repeat(apart, width)
                node = first + np.arange(len(first))
            apart = apart + np.bitwise_count((queries[asked] ^ patterns[node]) & bits[node])
            lowest, highest = low[len(low) - 1 - depth][node], high[len(high) - 1 - depth][node]
            close = (apart <= most) & ((lowest != own[asked]) | (highest != own[asked]))
            asked, node, apart = asked[close], node[close], apart[close]
        return asked, node


def links_of(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a node which near ones lead to each other; not every near pair is named.

    Each fingerprint carries a label of its group so far. A search names its
    finds' labels once and passes over its own group, so a dense group costs
    about as many links and steps as it has members.
    """
    index = GrayIndex(values)
    values = index.values
    label = np.arange(len(values))
    found = [np.zeros((0, 2), np.int64)]
    start, count = 0, 16
    while start < len(values):
        own = label[start : start + count]
        asked, hit = index.near(values[start : start + count], own, label, most)
        start += count
        count = min(2 * count, SEARCHES) if len(hit) < len(values) else 16
        if not len(hit):
            continue
        heads = np.flatnonzero(np.r_[True, np.diff(asked) != 0])
        least = np.minimum(np.minimum.reduceat(label[hit], heads), own[asked[heads]])
        lowest = np.arange(len(values))  # by label, not by place
        np.minimum.at(lowest, label[hit], np.repeat(least, np.diff(np.r_[heads, len(hit)])))
        np.minimum.at(lowest, own[asked[heads]], least)
        met = np.repeat(least, np.diff(np.r_[heads, len(hit)]))
        ends = np.r_[np.c_[label[hit], lowest[label[hit]]], np.c_[met, lowest[label[hit]]], np.c_[own[asked[heads]], least]]
        pairs = np.unique(ends, axis=0)
        found.append(pairs[pairs[:, 0] != pairs[:, 1]])
        label = lowest[label]
    pairs = np.concatenate(found)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def near_links(nodes: DataFrame, most: int) -> DataFrame:
    """Links between the fingerprints under each upper node: columns ``a`` and ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.r_[np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)]), len(values)]
            links = [links_of(values[a:b], most) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links, strict=True)], ["a", "b"])

        keys, values = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for part in batches:
            keys = np.r_[keys, np.c_[part.column("mask").to_numpy(), part.column("pattern").to_numpy()]]
            values = np.r_[values, part.column("fingerprint").to_numpy().view(np.uint64)]
            if len(keys):
                last = int(np.argmax(np.all(keys == keys[-1], axis=1)))  # this node may go on in the next batch
                if last:
                    yield from search(keys[:last], values[:last])
                    keys, values = keys[last:], values[last:]
        if len(keys):
            yield from search(keys, values)

    placed = nodes.select("mask", "pattern", "fingerprint").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return placed.mapInArrow(run, "a long, b long")


def simhash_components(documents: DataFrame, words: int = 4, most: int = 4, node_size: int = NODE_SIZE) -> DataFrame:
    """Link documents whose fingerprints differ in ``most`` bits or fewer, and name the groups they form.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    a row for each row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included. Null and empty texts share the fingerprint zero and link like any
    other. A row without a ``doc_id`` belongs to its group too but names none.
    Repeated rows stay repeated. An empty table gives an empty result.

    Equal fingerprints count once in all searches, so a text that a third of
    all documents hold costs no more than any other.
    """
    own = fingerprints(documents, words).checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    tops = connected_components(near_links(upper_nodes(distinct, most, node_size), most)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(tops, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    names = placed.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id").checkpoint()
    return own.join(names, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
