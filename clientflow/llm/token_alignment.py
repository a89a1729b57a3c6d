"""Align the tokens that two tokenizers cut the same text into, and weigh their links over a corpus.

Tokens of both kinds end at byte offsets of the text. Where both end at once,
a group closes: it holds the fewest tokens of either side that cover the same
bytes. Inside a group, tokens whose bytes overlap are linked.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clientflow.llm.words import text_slices
from clientflow.sources.tables import shared_root

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rows up to which the table of linked id pairs is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """One tokenizer: how it encodes, and what bytes and text each of its ids stands for."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode = encode
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)


@lru_cache(maxsize=2)
def load_sides(vocabulary: bytes, model: bytes) -> tuple[Side, Side]:
    """A byte-level BPE from its JSON file and a piece model, both from the files' contents."""
    told = json.loads(vocabulary)
    special = {t["content"] for t in told["added_tokens"]}
    letters = _letter_bytes()
    ranks = {bytes(letters[c] for c in token): k for token, k in told["model"]["vocab"].items() if token not in special}
    pieces = [b""] * (max(told["model"]["vocab"].values()) + 1)
    for piece, k in ranks.items():
        pieces[k] = piece
    first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [(k, second.id_to_piece(k)) for k in range(second.get_piece_size())]
    own = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in names]
    return Side(lambda text: first.encode_ordinary(" " + text), pieces), Side(second.encode, own)


@lru_cache(maxsize=2)
def _names(size_a: int, size_b: int) -> list[str]:
    """Every id of either side with the sign that follows it: inside a group, then at the end of its side there."""
    return [f"{k}{sign}" for size, signs in ((size_a, ",|"), (size_b, ",;")) for sign in signs for k in range(size)]


def align(text: str, a: Side, b: Side) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray] | None:
    """The token counts, groups and links of one text; nothing if either side's bytes differ from the text's.

    Links come as distinct pairs (the first id times 2^16, plus the second)
    and how often each occurs.
    """
    ids_a, ids_b = a.encode(text), b.encode(text)
    told = (" " + text).encode()
    if any(b"".join(map(side.pieces.__getitem__, ids)) != told for side, ids in ((a, ids_a), (b, ids_b))):
        return None
    ids_a, ids_b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a, ends_b = a.sizes[ids_a].cumsum(), b.sizes[ids_b].cumsum()
    cut = np.zeros((2, len(told) + 1), bool)
    cut[0, ends_a] = cut[1, ends_b] = True
    common, ends = np.flatnonzero(cut[0] & cut[1]), np.flatnonzero(cut[0] | cut[1])
    # Written out, each group's first ids stand before its second ones and after all of the groups before it.
    stops_a, stops_b = np.searchsorted(ends_a, common, "right"), np.searchsorted(ends_b, common, "right")
    said_a, said_b = ids_a.copy(), ids_b + 2 * len(a.pieces)
    said_a[stops_a - 1] += len(a.pieces)
    said_b[stops_b - 1] += len(b.pieces)
    said = np.empty(len(ids_a) + len(ids_b), np.int64)
    said[np.arange(len(ids_a)) + np.repeat(np.r_[0, stops_b[:-1]], np.diff(stops_a, prepend=0))] = said_a
    said[np.arange(len(ids_b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))] = said_b
    groups = "".join(map(_names(len(a.pieces), len(b.pieces)).__getitem__, said.tolist()))[:-1]
    # Between two neighbouring ends of either kind lie bytes of one token of each; both change at a group's end only.
    linked = (ids_a[np.searchsorted(ends_a, ends)] << 16) + ids_b[np.searchsorted(ends_b, ends)]
    return len(ids_a), len(ids_b), len(common), len(linked), groups, *np.unique(linked, return_counts=True)


def align_tokens(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Align each whole text's tokens under a byte-level BPE (JSON file) and a piece model.

    Returns ``doc_id`` and, for each row: ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``; ``groups``, the ids of both sides as
    ``a1,a2|b1;a3|b2``; ``pairs`` and ``times``, the distinct linked ids and how
    often each pair occurs. Special tokens in a text are plain text. A null or
    empty text, and one that either side does not give back byte for byte, has
    no tokens: zeros and empty values. Repeated rows stay repeated, an empty
    table gives an empty result, other columns are ignored.
    """
    # Two files of a few megabytes at most, read here so that executors need no copy.
    with open(vocabulary, "rb") as one, open(model, "rb") as two:
        files = documents.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_sides(*files.value)
        nothing = (0, 0, 0, 0, "", [], [])
        for whole in batches:
            for part in text_slices(whole):
                rows = [(align(text, a, b) if text else None) or nothing for text in part.column("text").to_pylist()]
                columns = [pa.array(list(x), f) for x, f in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["doc_id", *_COUNTS, "groups", "pairs", "times"]
    types = [*[LongType()] * 4, StringType(), ArrayType(LongType()), ArrayType(IntegerType())]
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    fields = [texts.schema["doc_id"], *[StructField(n, t) for n, t in zip(names[1:], types, strict=True)]]
    return texts.mapInArrow(run, StructType(fields))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Compare each text's links with those of the whole corpus.

    ``aligned`` has ``pairs`` and ``times`` of :func:`align_tokens`; its other
    columns are returned as they are, with two more. A pair's count is the
    number of rows that hold it linked. ``n_best`` is how many of a row's links
    have the highest count of their first id, ties included; ``count_sum`` is
    the sum of the counts over its links. Both are 0 without links.

    The links are stored once, compressed, and read for both steps. The table
    of counts grows with the vocabularies, not with the corpus; it is broadcast
    only after its rows are counted.
    """
    spark = aligned.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    held = stored.select("_row", F.inline(F.arrays_zip("pairs", "times")))
    counts = held.groupBy("pairs").agg(F.count("*").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 16)))
    counts = counts.withColumn("best", F.col("count") == best).checkpoint()
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = held.join(counts, "pairs").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    return stored.select("_row", *kept).join(sums, "_row", "left").select(
        *kept, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum")
    )
