"""Find short license notices, misspelt ones included.

A notice that differs from its phrase by at most ``k`` edits still holds at
least one of ``k + 1`` pieces of the phrase unchanged. So the pieces are looked
for exactly, which is fast, and only around them a bounded-error pattern
decides and says where the notice begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientflow.llm.words import PLAIN_LOWER, text_bytes, text_slices

#: Phrases whose exact places are counted, with the license each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices that are searched with errors, like the phrases above.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
#: Characters of a phrase for each edit that is allowed.
PER_EDIT = 9

_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))
_SCHEMA = """doc_id long, n_words long, exact array<struct<label:string,start:long,end:long,edits:long>>,
    fuzzy array<struct<label:string,start:long,end:long,edits:long>>, score double"""


class Notice:
    """A phrase, its pieces, and the pattern that allows for errors."""

    def __init__(self, phrase: str, label: str) -> None:
        self.text, self.label = phrase.encode(), label
        self.edits = len(phrase) // PER_EDIT
        cuts = np.linspace(0, len(phrase), self.edits + 2).astype(int).tolist()
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.pattern = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(self.text, literal_spaces=True) + b"){e<=%d}(?= )" % self.edits)

    def near(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """First byte, end and edits of each place, from left to right."""
        spans = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                spans.append((max(0, at - offset - self.edits - 1), at - offset + len(self.text) + self.edits + 1))
                at = text.find(piece, at + 1)
        done = 0
        spans.sort()
        for k, (start, end) in enumerate(spans):
            if k + 1 < len(spans) and spans[k + 1][0] <= start:
                continue
            match = self.pattern.search(text, max(start, done), min(end, len(text)))
            if match:
                done = match.end()
                yield match.start(), match.end(), sum(match.fuzzy_counts)


def plain_words(texts: pa.Array) -> list[bytes]:
    """Each text's words in lower case, with one blank before, between and behind them."""
    data, ends = text_bytes(texts)
    data = PLAIN_LOWER[data]
    data = np.where(data == 0, np.uint8(32), data).tobytes()
    return [_joined(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _joined(data: bytes) -> bytes:
    words = data.split()
    return b" %b " % b" ".join(words) if words else b" "


def find_licenses(documents: DataFrame) -> DataFrame:
    """Exact and near places of license notices in every text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of digits, letters (A-Z as a-z) and non-ASCII characters. Returns
    for each row:

    - ``doc_id``, ``n_words``
    - ``exact``: every place where the words of ``PHRASES`` stand in a row, by
      first word, end and label
    - ``fuzzy``: places of these and of ``NOTICES`` with a few edits, exact ones included
    - ``score``: 1 for an exact notice, less for each edit of the best one, 0 for none

    A null text counts as empty. Repeated rows each get their result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [Notice(p, label) for p, label in {**PHRASES, **NOTICES}.items()]
        for whole in batches:
            for part in text_slices(whole):
                found = [_search(text, notices) for text in plain_words(part.column("text"))]
                columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), _FOUND, _FOUND, pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "exact", "fuzzy", "score"])

    return texts.mapInArrow(search, _SCHEMA)


def _search(text: bytes, notices: list[Notice]) -> tuple[int, list[dict], list[dict], float]:
    def place(label: str, start: int, end: int, edits: int) -> dict:
        first = text.count(b" ", 0, start) - 1
        return {"label": label, "start": first, "end": first + text.count(b" ", start, end) + 1, "edits": edits}

    exact, fuzzy, score = [], [], 0.0
    for notice in notices:
        if notice.text.decode() in PHRASES:
            at = text.find(b" %b " % notice.text)
            while at >= 0:
                exact.append(place(notice.label, at + 1, at + 1 + len(notice.text), 0))
                at = text.find(b" %b " % notice.text, at + 1)
        for start, end, edits in notice.near(text):
            fuzzy.append(place(notice.label, start, end, edits))
            score = max(score, 1 - edits / (notice.edits + 1))
    return text.count(b" ") - 1, exact, fuzzy, score
