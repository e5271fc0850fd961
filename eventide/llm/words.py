"""Words of whole texts as arrays: vectorized splitting, hashing and per-word caches.

A word is a maximal run of characters other than the space and the five ASCII control
separators (tab to carriage return). These are single bytes in UTF-8 that never occur inside
a longer character, so texts are split and hashed on their bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, one after another.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``begin`` and ``end`` are byte
    positions in ``data``; ``hashes`` are equal for equal words.
    """

    data: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column and the offsets of its texts (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at.astype(np.int64) - int(at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of every text; ``lower`` folds the letters A to Z first."""
    data, at = text_buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SEPARATOR[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text that ends in a word touches the next text: cut the word there.
    inner = at[(at > 0) & (at < len(data))]
    joined = inner[inside[inner] & inside[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin])
    return Words(data, np.searchsorted(begin, at), begin, end, hashes)


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of several texts, the place of every word in that list, and the offset of each text's words."""
    split = pc.ascii_split_whitespace(texts.fill_null("") if texts.null_count else texts)
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    place = coded.indices.to_numpy().astype(np.int64)
    first = split.offsets.to_numpy().astype(np.int64)
    first -= first[0]
    if b"" in words:
        # White space at either end of a text leaves an empty piece there.
        empty = words.index(b"")
        first = np.concatenate([[0], np.cumsum(place != empty)])[first]
        place = place[place != empty]
        place -= place > empty
        del words[empty]
    return words, place, first


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``length``-word shingles of every text, and the offset of each text's set.

    A text with fewer words has its whole word sequence as its one shingle, a text without
    words none.
    """
    count = np.diff(words.first)
    runs = sequence_hashes(words.hashes, length)
    sizes = np.where(count >= length, count - length + 1, (count > 0).astype(count.dtype))
    at = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(count)), sizes)
    start = words.first[:-1][owner] + np.arange(at[-1]) - at[:-1][owner]
    out = np.zeros(at[-1], np.uint64)
    full = count[owner] >= length
    out[full] = runs[start[full]]
    for i in np.flatnonzero((count > 0) & (count < length)):
        out[at[i]] = sequence_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(count[i]))[0]
    order = np.lexsort((out, owner))
    out = out[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(count)))]).astype(np.int64)


class _Numbers(dict):
    """Gives every new key the next number."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class WordTable:
    """Number words as they come and compute a value once for each distinct one.

    ``values(new_words)`` returns one ragged row for each new word as flat values and
    lengths. The table starts afresh beyond ``limit`` words, so its memory is bounded however
    many distinct words a corpus has.
    """

    def __init__(self, values: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.values, self.limit = values, limit
        self.clear()

    def clear(self) -> None:
        self.numbers = _Numbers()
        self.flat, self.at = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def numbers_of(self, words: list) -> np.ndarray:
        """The row of each word; rows hold until the next call."""
        if len(self.numbers) > self.limit:
            self.clear()
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            flat, lengths = self.values(list(islice(self.numbers, known, None)))
            self.flat = np.concatenate([self.flat, flat]) if known else flat
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(lengths)])
        return found

    def rows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these rows one after another, and the offset of each."""
        lengths = self.at[numbers + 1] - self.at[numbers]
        at = np.concatenate([[0], np.cumsum(lengths)])
        if not at[-1]:
            return np.zeros(0, np.int64), at
        return self.flat[np.repeat(self.at[numbers] - at[:-1], lengths) + np.arange(at[-1])], at
