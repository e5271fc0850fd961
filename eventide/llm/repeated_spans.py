"""Remove long word spans that an earlier document already has.

Suffix automata of reference passages give, for every word of a document, the longest match that
ends there; maximal matches of the least length or more are removed. The reference of a corpus is
the corpus itself, so its automata can't be sent everywhere: each is built in the tasks whose
documents share a passage with it. Sampled word runs and hashed windows find those documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.llm.words import sequence_hashes, slices, split_words, text_buffers

#: Automata of this many words together are kept for the next documents; one alone may be longer.
AUTOMATON_WORDS = 50_000


class SuffixAutomaton:
    """All word runs of a passage as paths from state 0."""

    def __init__(self, words: list):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            state, at = len(self.next), last
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at >= 0:
                target = self.next[at][word]
                if self.length[target] != self.length[at] + 1:
                    target = self._split(at, word, target)
                self.link[state] = target
            last = state

    def _split(self, at: int, word, target: int) -> int:
        """Part the short runs of ``target`` from its longer ones."""
        short = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[at] + 1)
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def long_matches(self, words: list, least: int) -> list[tuple[int, int]]:
        """Disjoint maximal ranges of ``words`` covered by matches of ``least`` words or more."""
        spans: list[tuple[int, int]] = []
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= least:
                start = i - matched
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` words, the smallest hash among the runs of half their length inside.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs, so the distinct
    anchors are a small sample that still touches every window.
    """
    run = window // 2
    least, width, target = sequence_hashes(hashes, run), 1, window - run + 1
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    while width * 2 <= target:
        least, width = np.minimum(least[width:], least[:-width]), width * 2
    rest = target - width
    return np.minimum(least[rest:], least[:len(least) - rest]) if rest else least


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            found = [np.unique(window_anchors(words.hashes[a:b], window))
                     for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part["doc_id"].to_numpy(), [len(x) for x in found])),
                 pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "anchor"])
    return run


def _stretches(window: int):
    """Cut out the words around the windows whose anchor other documents have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            rows = []
            for i, (doc_id, known) in enumerate(zip(part["doc_id"].to_pylist(), part["anchors"], strict=True)):
                a, b = words.first[i], words.first[i + 1]
                shared = np.isin(window_anchors(words.hashes[a:b], window).view(np.int64), known.values.to_numpy())
                edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]]).astype(np.int8)))
                for start, stop in edges.reshape(-1, 2).tolist():
                    last = a + stop + window - 2
                    rows.append((doc_id, start, words.data[words.begin[a + start]:words.end[last]].tobytes()))
            if rows:
                doc, start, text = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                                                  pa.array(text, pa.binary())], ["doc_id", "start", "text"])
    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"])
            found = [np.unique(sequence_hashes(words.hashes[a:b], window))
                     for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            count = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(part["doc_id"].to_numpy(), count)),
                 pa.array(np.repeat(part["start"].to_numpy(), count))], ["window", "doc_id", "start"])
    return run


def _match(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata: dict[tuple, SuffixAutomaton] = {}
        held = 0
        for part in slices(batches):
            rows = []
            columns = (part[c].to_pylist() for c in ("doc_id", "start", "text", "from_doc", "from_start"))
            for i, (doc_id, start, text, *source) in enumerate(zip(*columns, strict=True)):
                if (key := tuple(source)) not in automata:
                    words = part["from_text"][i].as_py().split()
                    if held + len(words) > AUTOMATON_WORDS:
                        automata.clear()
                        held = 0
                    automata[key] = SuffixAutomaton(words)
                    held += len(words)
                rows += [(doc_id, start + a, start + b) for a, b in automata[key].long_matches(text.split(), window)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                                 ["doc_id", "begin", "stop"])
    return run


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges of each document that repeat ``window`` words or more of a smaller doc_id.

    Takes ``doc_id, text``; returns ``doc_id, begin, stop`` with word positions from 0, ``stop``
    excluded. Ranges may overlap or repeat. Texts are compared as they came, also where the earlier
    document loses the passage itself; null and short texts have no range.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    anchors = stored(docs.mapInArrow(_anchors(window), "doc_id long, anchor long"))
    shared = stored(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .where("a < b").select("anchor"))
    known = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    stretches = stored(docs.join(known, "doc_id").mapInArrow(_stretches(window), "doc_id long, start long, text binary"))
    windows = stretches.mapInArrow(_windows(window), "window long, doc_id long, start long")
    # The first document of a window owns it; all others are matched against the owner's passage.
    owners = stored(windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
                    .where("first.doc_id < last")
                    .select("window", F.col("first.doc_id").alias("from_doc"), F.col("first.start").alias("from_start")))
    pairs = stored(windows.join(owners, "window").where("from_doc < doc_id")
                   .select("doc_id", "start", "from_doc", "from_start").distinct())
    sources = stretches.select(F.col("doc_id").alias("from_doc"), F.col("start").alias("from_start"), F.col("text").alias("from_text"))
    return (pairs.join(stretches, ["doc_id", "start"]).join(sources, ["from_doc", "from_start"])
            .mapInArrow(_match(window), "doc_id long, begin long, stop long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = split_words(part["text"])
        data, at = text_buffers(part["text"])
        counts, removed, texts, hashes = np.diff(words.first), [], [], []
        for i, spans in enumerate(part["spans"].to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            keep = np.ones(b - a, bool)
            for span in spans or ():
                keep[span["begin"]:span["stop"]] = False
            text = data[at[i]:at[i + 1]].tobytes()
            kept = [w for w, k in zip(text.split(), keep.tolist(), strict=True) if k]
            removed.append(len(keep) - len(kept))
            hashes.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            texts.append(_without(text, words.begin[a:b] - at[i], words.end[a:b] - at[i], keep) if removed[-1] else text)
        null = part["text"].is_null().to_pylist()
        own = [None if n else t.decode("utf-8", "replace") for t, n in zip(texts, null, strict=True)]
        yield pa.RecordBatch.from_arrays([part["row"], pa.array(own, pa.string()), pa.array(counts), pa.array(removed, pa.int64()),
                                          pa.array(hashes)], ["row", "text", "n_words", "n_removed", "kept_sha256"])


def _without(text: bytes, begin: np.ndarray, end: np.ndarray, keep: np.ndarray) -> bytes:
    """The text less the removed words and the white space after each."""
    parts, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8)))
    for start, stop in edges.reshape(-1, 2).tolist():
        parts.append(text[at:begin[start]])
        at = int(begin[stop]) if stop < len(begin) else len(text)
    return b"".join([*parts, text[at:]])


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from every text the words that ``repeated_spans`` finds.

    Keeps all rows and columns; ``text`` is the shortened text, with the white space around the
    rest as it was. Adds ``n_words, n_removed`` and ``kept_sha256``, the hash of the kept words
    joined by single spaces, and replaces columns of these names. Null texts stay null with
    counts of 0. Of rows with the same doc_id and text none counts as earlier than the other.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    ranges = repeated_spans(docs, window).distinct().groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("begin", "stop")).alias("spans"))
    others = [c for c in docs.columns if c != "text"]
    # Other columns travel as one struct, so that no name can clash.
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col("text").cast("string").alias("text"))
            .join(ranges, F.col("row.doc_id") == F.col("id"), "left").select("row", "text", "spans"))
    schema = rows.select("row", "text").schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return rows.mapInArrow(_cut, schema).select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns], "n_words", "n_removed", "kept_sha256")
