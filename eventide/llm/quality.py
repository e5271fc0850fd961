"""A text quality classifier on learned subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import mix, slices, split_words, text_buffers

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4)


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 characters of texts that start at ``at``, each as the number its bytes make, and their texts."""
    text_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    begins = (data & 0xC0) != 0x80
    if begins.all():
        return data.astype(np.uint32), text_of
    begins[at[:-1][np.diff(at) > 0]] = True
    place = np.flatnonzero(begins)
    length = np.diff(np.append(place, len(data)))
    codes = data[place].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(length > i)
        codes[longer] = codes[longer] << np.uint32(8) | data[place[longer] + i]
    return codes, text_of[place]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and runs of 3 and 4 characters of every text, with each feature's text.

    Pairs are hashed by the difference of their words, so any word followed by itself is one and
    the same feature. Every text also has feature 0, so that an empty one has a vector too.
    """
    words = split_words(texts)
    data, at = text_buffers(texts)
    n = len(at) - 1
    found = [np.zeros(n, np.int64), (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    owner = [np.arange(n), np.repeat(np.arange(n), np.diff(words.first))]
    pairs = words.hashes[1:] ^ words.hashes[:-1]
    together = owner[1][1:] == owner[1][:-1]
    found.append((mix(pairs[together] + np.uint64(1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    owner.append(owner[1][1:][together])
    wide, text_of = characters(data, at)
    for length in GRAMS:
        if len(wide) < length:
            continue
        gram = np.full(len(wide) - length + 1, length, np.uint32)
        for i in range(length):
            gram = gram * np.uint32(0x01000193) ^ wide[i:i + len(gram)]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        inside = text_of[:len(gram)] == text_of[length - 1:]
        found.append(gram[inside].astype(np.int64))
        owner.append(text_of[:len(gram)][inside])
    return np.concatenate(found), np.concatenate(owner)


@dataclass
class SubwordModel:
    """Feature vectors and a softmax layer over their average."""

    vectors: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        found, owner = features(texts)
        # The output layer is linear in the average, so each feature has a fixed share of the logits.
        margin = self.margins[found]
        mean = np.bincount(owner, margin, len(texts)) / np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-mean))

    def __post_init__(self):
        self.margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])


def train(texts: list[str], labels: np.ndarray, width: int = 12, epochs: int = 12, batch: int = 16,
          rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Fit vectors and output layer by stochastic gradient descent on the softmax loss.

    Classes weigh the same in total however rare one is. With a single class or no rows the
    scores stay near one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    output = np.zeros((width, 2), np.float32)
    rows = []
    for start in range(0, len(texts), 64):
        part = texts[start:start + 64]
        found, owner = features(pa.array(part, pa.string()))
        cell, count = np.unique(owner * BUCKETS + found, return_counts=True)
        at = np.searchsorted(cell, np.arange(len(part) + 1) * BUCKETS)
        rows += [((cell[a:b] % BUCKETS).astype(np.int32), (count[a:b] / count[a:b].sum()).astype(np.float32))
                 for a, b in zip(at[:-1], at[1:], strict=True)]
    share = np.bincount(labels, minlength=2)
    weight = len(labels) / 2 / np.maximum(share, 1)
    steps, step = max(1, epochs * -(-len(rows) // batch)), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            speed = rate * (1 - step / steps)
            step += 1
            means = np.stack([rows[i][1] @ vectors[rows[i][0]] for i in chosen])
            logits = means @ output
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weight[labels[chosen]][:, None]
            back = error @ output.T
            output -= speed * means.T @ error
            for i, b in zip(chosen, back, strict=True):
                # A feature's share of a long text is tiny; scaling by their number keeps steps alike.
                at, part = rows[i]
                vectors[at] -= speed * len(at) ** 0.5 * part[:, None] * b[None].astype(np.float32)
    return SubwordModel(vectors, output)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, seed: int = 0,
                sample_bytes: int = 64 << 20) -> SubwordModel:
    """Fit on at most ``sample_rows`` labelled documents with ``sample_bytes`` of text in all.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label`` (0 or 1; others are left
    out). The sample is the labels with the smallest hashed ids, less those whose text no longer
    fits: it is the same for any partitioning, and its size bounds the memory of the one task that trains.
    """
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label"]
    picked = (labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(*order).limit(sample_rows))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(picked, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            fits = []
            for size in pc.binary_length(batch["text"]).to_pylist():
                fits.append(held + size <= sample_bytes)
                held += size * fits[-1]
            parts.append(batch.filter(pa.array(fits, pa.bool_())))
        if any(part.num_rows for part in parts):
            table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("label", "ascending"), ("text", "ascending")])
            model = train(table["text"].to_pylist(), table["label"].to_numpy().astype(np.int64), seed=seed)
            yield pa.RecordBatch.from_arrays([pa.array([model.vectors.tobytes()], pa.binary()),
                                              pa.array([model.output.tobytes()], pa.binary())], ["vectors", "output"])

    fitted = rows.repartition(1).sortWithinPartitions(*order, "text").mapInArrow(run, "vectors binary, output binary").first()
    if fitted is None:
        return train([], np.zeros(0, np.int64), seed=seed)
    return SubwordModel(np.frombuffer(fitted.vectors, np.float32).reshape(BUCKETS, -1),
                        np.frombuffer(fitted.output, np.float32).reshape(-1, 2))


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of good quality of the whole ``text``, to every row.

    Nothing but the text is read. Null texts score as empty ones; a column ``score`` is replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast((model.vectors, model.output))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = SubwordModel(*fitted.value)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(own.scores(part["text"]) for part in slices(iter([batch])))]), pa.float64())
    return docs.withColumn("score", score(F.col("text").cast("string")))
