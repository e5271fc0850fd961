"""Token counts by byte-pair merging on ragged arrays."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.vocabulary import PreTokenizer, byte_characters, word_table
from eventide.llm.words import WordTable, distinct_words, slices, text_buffers


#: Pre-tokens with more bytes are merged one by one, each in the order of ranks.
LONG = 500


class PairMerger:
    """Counts the symbols that byte-pair merging leaves of each pre-token.

    All pre-tokens of a batch lie in one array. In each step every unfinished one merges all
    occurrences of its lowest-ranked pair at once, and finished ones leave the array.
    """

    def __init__(self, model: dict):
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(ids)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        shown = byte_characters()
        self.inner = np.array([ids[c] for c in shown], np.int64)
        self.last = np.array([ids[c + suffix] for c in shown], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the number of merges for pairs that never merge."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.keys))

    def symbol_counts(self, tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty pre-token."""
        counts = np.array([len(t) for t in tokens], np.int64)
        long = np.flatnonzero(counts > LONG)
        if len(long):
            short = np.flatnonzero(counts <= LONG)
            counts[short] = self.symbol_counts([tokens[i] for i in short])
            counts[long] = [self.count_long(tokens[i]) for i in long]
            return counts
        if not len(tokens):
            return counts
        data = np.frombuffer(b"".join(tokens), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(counts)
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(tokens)), counts)
        never = len(self.keys)
        while len(symbols) > 1:
            rank = self.ranks_of(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = never
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, never), begins)
            lengths = np.diff(np.append(begins, len(owner)))
            hit = np.append(rank == np.repeat(lowest, lengths)[:-1], False) & (np.append(rank, never) < never)
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            run = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            place = np.flatnonzero(hit)
            hit[place[(place - run[np.searchsorted(run, place, "right") - 1]) % 2 == 1]] = False
            place = np.flatnonzero(hit)
            symbols[place] = self.merged[rank[place]]
            counts -= np.bincount(owner[place], minlength=len(counts))
            stay = np.repeat(lowest < never, lengths)
            stay[place + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return counts


    def count_long(self, token: bytes) -> int:
        """Symbols left of one pre-token, however long.

        All places of the lowest rank merge at once. Only their neighbours change, so the places that
        wait for each rank are kept and nothing else is looked at again.
        """
        data = np.frombuffer(token, np.uint8)
        symbols, n, never = self.inner[data], len(data), len(self.keys)
        symbols[-1] = self.last[data[-1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.append(self.ranks_of(symbols[:-1], symbols[1:]), never)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def wait(places: np.ndarray) -> None:
            places = places[rank[places] < never]
            if not len(places):
                return
            places = places[np.argsort(rank[places], kind="stable")]
            found, first = np.unique(rank[places], return_index=True)
            for r, part in zip(found.tolist(), np.split(places, first[1:]), strict=True):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(heap, r)
                waiting[r].append(part)

        wait(np.arange(n - 1))
        left = n
        while heap:
            lowest = heapq.heappop(heap)
            place = np.unique(np.concatenate(waiting.pop(lowest)))
            place = place[rank[place] == lowest]
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            turn = np.arange(len(place))
            run = np.append(True, after[place[:-1]] != place[1:])[:len(place)]
            place = place[(turn - np.maximum.accumulate(np.where(run, turn, 0))) % 2 == 0]
            if not len(place):
                continue
            gone = after[place]
            symbols[place], rank[gone], after[place] = self.merged[lowest], never, after[gone]
            inside = place[after[place] < n]
            before[after[inside]] = inside
            left -= len(place)
            touched = np.unique(np.append(place, before[place]))
            touched = touched[touched >= 0]
            right = after[touched]
            rank[touched] = np.where(right < n, self.ranks_of(symbols[touched], symbols[np.minimum(right, n - 1)]), never)
            wait(touched)
        return left


@cache
def _counter(vocabulary_file: str) -> WordTable:
    pre_tokenizer = PreTokenizer(vocabulary_file)
    merger = PairMerger(pre_tokenizer.spec["model"])

    def counts(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = np.array([t in pre_tokenizer.special for t in tokens], bool)
        return np.where(whole, 1, merger.symbol_counts([t.encode() for t in tokens])), np.ones(len(tokens), np.int64)
    return word_table(pre_tokenizer, counts)


def _count(vocabulary_file: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _counter(vocabulary_file)
        for part in slices(batches):
            _, at = text_buffers(part["text"])
            words, place, first = distinct_words(part["text"])
            counts, word_at = table.rows(table.numbers_of(words)[place])
            ends = word_at[first]
            tokens = np.diff(np.concatenate([[0], np.cumsum(counts)])[ends])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(at)), pa.array(tokens.astype(np.int64)), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or padding tokens.

    ``vocabulary_file`` is a byte-pair vocabulary with word ends in the JSON format of the
    ``tokenizers`` library, readable on every executor; the counts equal that library's. Takes
    ``doc_id, text``; other columns are ignored. Returns ``doc_id, n_bytes, n_tokens,
    over_limit`` for each row; a null text counts as empty. No merge crosses white space, so each
    distinct word is merged once per worker and looked up afterwards.
    """
    return (docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
            .mapInArrow(_count(vocabulary_file, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))
