"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import slices, text_buffers

UNDETERMINED = "und"
#: Bytes that the network reads in one go. Texts are cut into such windows, the last one filled with zero bytes.
WINDOW = 64
WIDTH = 8
#: Windows that go through the network together.
TOGETHER = 1024


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every window of every text, and its text; no byte is left out."""
    count = -(-np.diff(at) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    start = at[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * WINDOW
    return start, np.minimum(start + WINDOW, at[owner + 1]), owner


def window_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of these windows, and which of them belong to the text."""
    place = start[:, None] + np.arange(WINDOW)
    real = place < end[:, None]
    return np.where(real, data[np.minimum(place, len(data) - 1)], 0), real


@dataclass
class ByteNetwork:
    """Weights of both directions, stacked, and of the label layer.

    ``table`` holds what each byte adds to the three gates (reset, keep, new state), forward in
    rows 0 to 255 of a gate and backward in the next 256; ``recurrent`` what the state before adds.
    """

    languages: list[str]
    table: np.ndarray
    recurrent: np.ndarray
    labels: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def weights(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(languages, weights(3, 512, WIDTH, scale=0.3), weights(3, 2, WIDTH, WIDTH, scale=WIDTH ** -0.5),
                   weights(2, WIDTH, len(languages), scale=WIDTH ** -0.5), np.zeros(len(languages), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.recurrent, self.labels, self.bias]

    def states(self, chars: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions after each position, as ``[position, direction, window, unit]``.

        ``trace`` collects what the backward pass needs.
        """
        chars = chars.astype(np.int64)
        both = np.stack([chars.T, chars.T[::-1] + 256], axis=1)
        state = np.zeros((2, len(chars), WIDTH), self.table.dtype)
        out = np.empty((chars.shape[1], *state.shape), state.dtype)
        for step, seen in enumerate(both):
            inputs = self.table.take(seen, axis=1)
            past = state @ self.recurrent
            gates = inputs[:2] + past[:2]
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            new = np.tanh(inputs[2] + gates[0] * past[2])
            if trace is not None:
                trace.append((seen, state, past[2], *gates, new))
            state = new + gates[1] * (state - new)
            out[step] = state
        return out

    def chances(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at every position, as ``[language, position, window]``."""
        logits = states[:, 0] @ self.labels[0] + states[::-1, 1] @ self.labels[1] + self.bias
        logits = np.ascontiguousarray(np.moveaxis(logits, -1, 0))
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of each language over all positions of each text; empty texts: zeros."""
        data, at = text_buffers(texts)
        start, end, owner = windows(at)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(start), TOGETHER):
            chars, real = window_bytes(data, start[i:i + TOGETHER], end[i:i + TOGETHER])
            found = np.einsum("kpw,wp->kw", self.chances(self.states(chars)), real.astype(np.float32))
            for k, part in enumerate(found):
                total[:, k] += np.bincount(owner[i:i + TOGETHER], part, len(texts))
        return total / np.maximum(np.diff(at), 1)[:, None]


def gradients(net: ByteNetwork, chars: np.ndarray, real: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy at all positions, by backpropagation through time."""
    trace: list = []
    states = net.states(chars, trace)
    error = net.chances(states)
    error[truth, :, np.arange(len(truth))] -= 1
    error = np.moveaxis(error * (real.T / max(real.sum(), 1)).astype(error.dtype), 0, -1)
    sided = np.stack([error, error[::-1]], axis=1)
    labels = (states.transpose(1, 3, 0, 2).reshape(2, WIDTH, -1)
              @ sided.transpose(1, 0, 2, 3).reshape(2, -1, len(net.languages)))
    back = sided @ net.labels.transpose(0, 2, 1)
    recurrent = np.zeros_like(net.recurrent)
    inputs = np.empty((3, len(trace), *states.shape[1:]), states.dtype)
    carried = np.zeros_like(states[0])
    for step in range(len(trace) - 1, -1, -1):
        _, before, past, reset, keep, new = trace[step]
        carried = carried + back[step]
        at_new = carried * (1 - keep) * (1 - new * new)
        inputs[0, step] = at_new * past * reset * (1 - reset)
        inputs[1, step] = carried * (before - new) * keep * (1 - keep)
        inputs[2, step] = at_new
        through = np.stack([inputs[0, step], inputs[1, step], at_new * reset])
        recurrent += before.transpose(0, 2, 1) @ through
        carried = carried * keep + (through @ net.recurrent.transpose(0, 1, 3, 2)).sum(axis=0)
    seen = np.stack([t[0] for t in trace]).ravel()
    order = np.argsort(seen, kind="stable")
    which, first = np.unique(seen[order], return_index=True)
    table = np.zeros_like(net.table)
    table[:, which] = np.add.reduceat(inputs.reshape(3, -1, WIDTH)[:, order], first, axis=1)
    return [table, recurrent, labels, error.sum(axis=(0, 1))]


def train(chars: np.ndarray, real: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 128,
          rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit the network to windows labelled with a language, by steps of adaptive size."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    truth = np.searchsorted(names, languages)
    net = ByteNetwork.fresh(names, rng)
    mean = [np.zeros_like(p) for p in net.parameters()]
    square = [np.zeros_like(p) for p in net.parameters()]
    step, steps = 0, max(1, epochs * -(-len(truth) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            speed = rate * (1 - step / steps)
            step += 1
            for p, g, m, s in zip(net.parameters(), gradients(net, chars[chosen], real[chosen], truth[chosen]),
                                  mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return net


def fit_languages(docs: DataFrame, texts: int = 300, windows_each: int = 8, languages: int = 200,
                  seed: int = 0) -> ByteNetwork:
    """Learn from ``docs`` (``doc_id, text, lang``); rows without text or lang teach nothing.

    Training takes a bounded sample: about ``texts`` documents of each of the ``languages`` most
    frequent languages, and ``windows_each`` windows from anywhere in each text. So neither the size
    of the corpus nor that of a text changes the memory of the one task that trains.
    """
    known = docs.where("lang is not null and text is not null and text <> ''").select("doc_id", "text", "lang")
    found = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not found:
        return ByteNetwork.fresh([UNDETERMINED], np.random.default_rng(seed))
    share = F.create_map(*[F.lit(x) for row in found for x in (row["lang"], min(1.0, texts / row["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(draw < F.try_element_at(share, F.col("lang")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, at = text_buffers(part["text"])
            start, end, owner = windows(at)
            count = np.bincount(owner, minlength=len(part))
            # Evenly spread over the text, from a start that differs between texts.
            taken = np.minimum(count, windows_each)
            text = np.repeat(np.arange(len(part)), taken)
            turn = np.arange(len(text)) - (np.cumsum(taken) - taken)[text]
            chosen = (np.cumsum(count) - count)[text] + (turn * count[text] // taken[text] + at[text] % count[text]) % count[text]
            chars, _ = window_bytes(data, start[chosen], end[chosen])
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(text)), pa.array([c.tobytes() for c in chars.astype(np.uint8)], pa.binary()),
                 pa.array(end[chosen] - start[chosen], pa.int64())], ["lang", "chars", "length"])

    pieces = (sample.mapInArrow(cut, "lang string, chars binary, length long")
              .orderBy(F.xxhash64("chars", F.lit(seed)), "chars", "lang").limit(2 * texts * windows_each * len(found)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by([("chars", "ascending"), ("lang", "ascending")])
        chars = np.frombuffer(b"".join(table["chars"].to_pylist()), np.uint8).reshape(-1, WINDOW)
        net = train(chars, np.arange(WINDOW) < table["length"].to_numpy()[:, None], table["lang"].to_pylist(), seed=seed)
        yield pa.RecordBatch.from_arrays([pa.array([net.languages], pa.list_(pa.string())),
                                          pa.array([[p.tobytes() for p in net.parameters()]], pa.list_(pa.binary()))],
                                         ["languages", "weights"])

    fitted = pieces.repartition(1).mapInArrow(run, "languages array<string>, weights array<binary>").first()
    if fitted is None:
        return ByteNetwork.fresh([UNDETERMINED], np.random.default_rng(seed))
    shapes = [p.shape for p in ByteNetwork.fresh(fitted["languages"], np.random.default_rng(seed)).parameters()]
    return ByteNetwork(fitted["languages"], *[np.frombuffer(w, np.float32).reshape(s)
                                              for w, s in zip(fitted["weights"], shapes, strict=True)])


def predict_languages(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over all bytes of ``text``.

    A text that is null or holds no letter is ``und`` with score 0. Nothing but the text is read;
    other columns stay, and columns with these two names are replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def judge(texts: pa.Array) -> pa.Array:
        own = fitted.value
        # All texts of a slice go through the network together, whatever their lengths.
        parts = [own.pooled(part["text"]) for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        chance = np.concatenate([np.zeros((0, len(own.languages))), *parts])
        best = chance.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(own.languages, pa.string()).take(pa.array(best)),
             pa.array(np.minimum(chance[np.arange(len(best)), best], 1.0), pa.float64())], ["lang_pred", "score"])

    text = F.col("text").cast("string")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    # The rest of the row travels as one struct, so no name can clash.
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), judge(text).alias("judged"),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return judged.select("row.*", F.when(F.col("letters"), F.col("judged.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                         F.when(F.col("letters"), F.col("judged.score")).otherwise(0.0).alias("score"))
