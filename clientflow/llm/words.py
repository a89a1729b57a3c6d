"""Words and word windows of whole texts as 64-bit hashes, an Arrow batch at a time.

The functions run inside Spark tasks. They give one flat numpy array for all
texts of a batch, with the offset at which each text begins, so that no Python
loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; a longer text is handled alone.
SLICE_BYTES = 2 << 20
#: The same where models are fitted, next to all that Spark's driver holds: hashing takes dozens of times the memory of its text.
FIT_BYTES = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _table(lower: bool, plain: bool) -> np.ndarray:
    """What each byte counts as; 0 stands between words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if plain:
        table[(table < 48) | ((table > 57) & (table < 97)) | ((table > 122) & (table < 128))] = 0
    else:
        table[[9, 10, 11, 12, 13, 32]] = 0
        table[0] = 1  # a zero byte belongs to a word here; it counts as byte 1
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _table(lower=False, plain=False)
#: The same with A-Z as a-z.
SPACED_LOWER = _table(lower=True, plain=False)
#: Words are runs of digits, letters (A-Z as a-z) and non-ASCII characters.
PLAIN_LOWER = _table(lower=True, plain=True)

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after another, and where each begins (one entry more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's first word, for bytes put through a table."""
    within = np.zeros(len(data) + 1, bool)
    within[:-1] = data != 0
    starts = within[:-1].copy()
    starts[1:] &= ~within[:-2]
    heads = ends[:-1][ends[:-1] < len(data)]
    starts[heads] = within[heads]
    stops = within[:-1] & ~within[1:]
    tails = ends[1:][ends[1:] > 0] - 1
    stops[tails] = within[tails]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(stops) + 1, np.searchsorted(begin, ends)


def hash_words(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and each text's first word.

    The second array has one entry more than there are texts. A null text has
    no words.
    """
    data, ends = text_bytes(texts)
    data = table[data]
    begin, end, offsets = word_bounds(data, ends)
    if not len(begin):
        return np.zeros(0, np.uint64), offsets
    lengths = end - begin
    powers = np.full(lengths.max(), _STEP, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    letters = data[data != 0]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], first)), offsets


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; runs may cross texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _STEP
        total += hashes[k : k + n]
    return mix(total)


def inside(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``length`` words start without leaving their text, and how many each text has."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    shift = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(len(shift)) + shift, counts


def hash_stems(texts: pa.Array, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word's first bytes, for every length that is shorter than the word, and of the whole word.

    Returns the hashes, the text each belongs to, and each text's number of words.
    """
    data, ends = text_bytes(texts)
    data = PLAIN_LOWER[data]
    begin, end, offsets = word_bounds(data, ends)
    counts = np.diff(offsets)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), counts
    sizes = end - begin
    letters = data[data != 0]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    powers = np.full(sizes.max(), _STEP, np.uint64)
    powers[0] = 1
    terms = _BYTE_VALUES[letters] * np.multiply.accumulate(powers)[place]
    owner = np.repeat(np.arange(len(counts)), counts)
    found, owners = [mix(np.add.reduceat(terms, first))], [owner]
    for length in lengths:
        longer = sizes > length
        own = terms * (place < length)
        found.append(mix(np.add.reduceat(own, first)[longer] + np.uint64(length)))
        owners.append(owner[longer])
    return np.concatenate(found), np.concatenate(owners), counts
