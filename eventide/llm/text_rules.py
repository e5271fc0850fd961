"""Text quality rules: repetition counts and compression-ratio bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from eventide.llm.words import sequence_hashes, slices, split_words, text_buffers

LEVEL = 3
CHUNK_BYTES = 2048
#: Longest text in bytes, lowest and highest ratio of plain to compressed size. Short texts carry
#: the frame's fixed cost; longer ones share more with their own beginning.
WHOLE_BANDS = [(64, 0.0, 1.5), (256, 0.85, 2.5), (1024, 1.2, 3.0), (8192, 1.5, 4.0), (None, 1.6, 6.0)]
#: The same limits for every full chunk of a longer text, and for its last 2048 bytes: one long run
#: of repeats or of incompressible characters is enough to reject it, wherever it lies.
CHUNK_BAND = (1.4, 4.0)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
          "lowest_chunk_ratio double, highest_chunk_ratio double")


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[bool, float | None, float | None, float | None]:
    """Whether the ratios lie in their bands, with the whole text's and the extreme chunks' ratios."""
    if not text:
        return True, None, None, None
    whole = len(text) / len(compressor.compress(text))
    low, high = next((low, high) for most, low, high in WHOLE_BANDS if most is None or len(text) <= most)
    starts = list(range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    parts = [CHUNK_BYTES / len(compressor.compress(text[i:i + CHUNK_BYTES])) for i in starts]
    fits = low <= whole <= high and all(CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in parts)
    return fits, whole, min(parts, default=None), max(parts, default=None)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, first: np.ndarray, length: int = 5) -> np.ndarray:
    """For each text, the words inside ``length``-word windows that occur in it twice or more."""
    runs = sequence_hashes(hashes, length)
    if not len(runs):
        return np.zeros(len(first) - 1, np.int64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(owner[:len(runs)] == owner[length - 1:])
    order = at[np.lexsort((runs[at], owner[at]))]
    same = (runs[order[1:]] == runs[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    cover = np.bincount(twice, minlength=len(hashes) + 1) - np.bincount(twice + length, minlength=len(hashes) + 1)[:len(hashes) + 1]
    inside = np.cumsum(cover)[:len(hashes)] > 0
    return np.bincount(owner[inside], minlength=len(first) - 1)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for part in slices(batches):
        words = split_words(part["text"])
        data, at = text_buffers(part["text"])
        n_words = np.diff(words.first)
        starts = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
        chars = np.concatenate([[0], np.cumsum(starts[words.end] - starts[words.begin])])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        repeats = repeated_words(words.hashes, words.first)
        texts = [data[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        failed = (n_words < 10) | (100 * repeats > 20 * n_words)
        fits, whole, low, high = zip(*(compression_verdict(t, compressor) for t in texts), strict=True)
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], pa.array(n_words), pa.array(chars[words.first[1:]] - chars[words.first[:-1]]),
            pa.array(symbols[at[1:]] - symbols[at[:-1]]), pa.array([repeated_lines(t) for t in texts], pa.int64()),
            pa.array(repeats), pa.array(failed), pa.array(~failed & np.array(fits)),
            *(pa.array(x, pa.float64()) for x in (whole, low, high))],
            [c.split()[0] for c in SCHEMA.split(", ")])


def judge_texts(docs: DataFrame) -> DataFrame:
    """Count repetition and symbols in every text and keep those whose compression ratios are usual.

    Takes ``doc_id, text``; other columns are ignored. ``base_failed`` marks texts with fewer than
    ten words or with over a fifth of their words in repeated five-word windows. ``kept`` needs
    that test passed and the zstandard ratios of the whole text and of each chunk, the last
    2048 bytes included, inside their bands. A null text counts as empty: all counts are 0 and it isn't kept. Every row is
    judged on its own, so repeated rows get equal verdicts.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(_judge, SCHEMA)
