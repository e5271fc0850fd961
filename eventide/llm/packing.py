"""Pack token sequences from documents that lie close together on a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventide.llm.storage import stored
from eventide.llm.vocabulary import PreTokenizer, byte_characters, word_table
from eventide.llm.words import WordTable, distinct_words, mix, slices

AXES, BITS = 3, 10
HASHED_WIDTH = 256

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points with ``bits`` bits per axis."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    # From the coarsest cube to the finest, undo the turns and mirrorings of the enclosing cubes.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            mirrored = (axis >> level & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(mirrored, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


def curve_positions(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's hashed token counts, projected to a few random directions."""
    n = len(at) - 1
    column = (mix(ids.astype(np.uint64)) % np.uint64(HASHED_WIDTH)).astype(np.int64)
    cell = np.repeat(np.arange(n), np.diff(at)) * HASHED_WIDTH + column
    counts = np.sqrt(np.bincount(cell, minlength=n * HASHED_WIDTH).reshape(n, HASHED_WIDTH))
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    directions = np.random.default_rng(5).standard_normal((HASHED_WIDTH, AXES))
    directions -= directions.mean(axis=0)
    spread = counts @ directions  # about standard normal for unrelated documents
    return hilbert_keys(np.clip((spread / 6 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1))


@cache
def _token_table(vocabulary_file: str) -> WordTable:
    """Ids of words from the library's model, one pre-token at a time."""
    model = Tokenizer.from_file(vocabulary_file).model
    pre_tokenizer, shown = PreTokenizer(vocabulary_file), byte_characters()

    def ids_of(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = pre_tokenizer.special
        found = [[special[t]] if t in special else
                 [piece.id for piece in model.tokenize(t.encode().decode("latin-1").translate(shown))] for t in tokens]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
    return word_table(pre_tokenizer, ids_of)


def compact(ids: np.ndarray) -> bytes:
    """Ids in two bytes each where they all fit, else in four."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _tokenize(vocabulary_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(vocabulary_file)
        for part in slices(batches):
            words, place, first = distinct_words(part["text"])
            flat, word_at = table.rows(table.numbers_of(words)[place])
            ends = word_at[first]
            ids = np.insert(flat.astype(np.uint32), ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(curve_positions(ids, ends)), pa.array(np.diff(ends)),
                 pa.array([compact(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                ["doc_id", "curve", "doc_tokens", "ids"])
    return run


class _Packer:
    """Cuts a stream of documents into sequences of ``size`` tokens."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.pieces: list[tuple] = []
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id: int, ids: np.ndarray, doc_tokens: int, start: int = 0) -> None:
        at = 0
        while at < len(ids):
            piece = ids[at:at + self.size - self.filled]
            self.open.append((doc_id, start + at, piece, doc_tokens, self.sequence, self.filled))
            at += len(piece)
            self.filled += len(piece)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        self.pieces += self.open
        self.open, self.filled = [], 0
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences of falling powers of two, which need no padding."""
        left, rest = self.filled, self.open
        self.open, self.filled, whole = [], 0, self.size
        pending = [(d, s, ids, n) for d, s, ids, n, _, _ in rest]
        while left:
            self.size = 1 << (left.bit_length() - 1)
            left -= self.size
            need = self.size
            while need:
                doc_id, start, ids, n = pending.pop(0)
                if len(ids) > need:
                    pending.insert(0, (doc_id, start + need, ids[need:], n))
                need -= min(need, len(ids))
                self.add(doc_id, ids[:self.size - self.filled], n, start)
        self.size = whole

    def batch(self) -> pa.RecordBatch:
        rows, self.pieces = self.pieces, []
        doc, start, ids, total, sequence, offset = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
             pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(total, pa.int64()),
             pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], [c.split()[0] for c in SCHEMA.split(", ")])


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, total, ids in zip(batch["doc_id"].to_pylist(), batch["doc_tokens"].to_pylist(),
                                          batch["ids"], strict=True):
                data = ids.as_buffer()
                packer.add(doc_id, np.frombuffer(data, f"<u{data.size // total}"), total)
                if len(packer.pieces) >= 2000:
                    yield packer.batch()
        packer.finish()
        if packer.pieces:
            yield packer.batch()
    return run


def pack_documents(docs: DataFrame, vocabulary_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and pack them, neighbours in content together, into token sequences.

    Takes ``doc_id, text``; other columns are ignored. ``vocabulary_file`` is a ``tokenizers`` JSON
    file readable on every executor; each document ends in ``end_id``. Returns one row per piece:
    ``doc_id, start`` (the document's tokens before it), ``length, ids`` (little-endian unsigned
    32-bit), ``doc_tokens, sequence_id, offset``. Every token lies in exactly one piece. Sequences
    are full but for the last ones of each partition, whose lengths are powers of two. A null or
    empty text is its end token alone; repeated rows are packed as often as they occur.

    Documents are sorted by their position on a Hilbert curve through projected token counts. The
    document id breaks ties, so a large group of copies still spreads over partitions.
    """
    tokens = stored(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _tokenize(vocabulary_file, end_id), "doc_id long, curve long, doc_tokens long, ids binary"))
    return (tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
            .mapInArrow(_pack(size), SCHEMA))
