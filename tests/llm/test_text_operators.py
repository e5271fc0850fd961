"""Text operators against brute force on small rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.near_copies import near_copies
from eventide.llm.packing import pack_documents
from eventide.llm.quality import characters, fit_quality, score_quality
from eventide.llm.repeated_spans import SuffixAutomaton, remove_repeated_spans
from eventide.llm.text_rules import LEVEL, compression_verdict, judge_texts
from eventide.llm.token_counts import count_tokens
from eventide.llm.words import distinct_words, text_buffers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up documents: copies, edited copies, a shared passage, and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]
    base, passage = words(150), words(60)
    out = [None, "", " \n\t", "one", "Two words", "two WORDS", " ".join(base), " ".join(base).upper(), "it's 12 <|endoftext|>! Σ x"]
    for edits in (1, 2, 3, 5, 8, 12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(150)] = rng.choice(vocabulary)
        out.append(" ".join(copy))
    out += ["\n".join(" ".join(words(rng.randint(5, 80))) for _ in range(3)) for _ in range(20)]
    out += [" ".join(words(20) + passage + words(20)) for _ in range(4)]
    return out + ["word " * 3000, " ".join(words(5000)), out[6]]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns share their names with columns that the operators add.
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3)


def shingles(text, k=4):
    found = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def test_distinct_words_of_each_text():
    rows = [None, *texts(), " a  b\x1cc \x0b\x0cc ", "x\x00y \u00a0 z", "a"]
    for part in (pa.array(rows), pa.array(rows).slice(3), pa.array(["a b a", "b"]), pa.array([None, " "], pa.string())):
        words, place, first = distinct_words(part)
        assert len(set(words)) == len(words)
        found = [[words[i].decode() for i in place[a:b]] for a, b in zip(first[:-1], first[1:], strict=True)]
        assert found == [WORD.findall(text or "") for text in part.to_pylist()]


def test_near_copies(spark, docs):
    sets = dict(enumerate(map(shingles, texts())))
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, shingle=4).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_copies(docs.limit(0)).count() == 0


def test_near_copies_on_one_template(spark):
    # Made-up pages: all share 156 words (Jaccard 0.78), and every two share 3 to 5 more (0.807 and up).
    rng, count = random.Random(7), 3000
    pages = []
    for i in range(count):
        shared = 3 + i // 2 % 3
        own = [f"pair{i // 2}x{j}" for j in range(shared)] + [f"page{i}x{j}" for j in range(22 - shared)]
        pages.append([f"template{j}" for j in range(156)] + own)
    places = list(range(count))
    rng.shuffle(places)
    held = Counter(w for page in pages for w in page)
    columns = {w: j for j, w in enumerate(w for w, n in held.items() if n > 1)}
    table = np.zeros((count, len(columns)), np.float32)
    for place, page in zip(places, pages, strict=True):
        table[place, [columns[w] for w in page if w in columns]] = 1
    common = table @ table.T
    linked = 100 * common >= 80 * (2 * 178 - common)
    assert (linked.sum(axis=1) == 2).all()
    rows = [(place, " ".join(page)) for place, page in zip(places, pages, strict=True)]
    got = {r.doc_id: r.component_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1).collect()}
    assert got == dict(enumerate(linked.argmax(axis=1).tolist()))


def test_repeated_spans(docs):
    first, expected = {}, {}
    for i, text in enumerate(texts()):
        found = WORD.findall(text or "")
        keep, runs = [True] * len(found), [tuple(found[j:j + 50]) for j in range(len(found) - 49)]
        for j, run in enumerate(runs):
            if first.get(run, i) < i:
                keep[j:j + 50] = [False] * 50
        for run in runs:
            first.setdefault(run, i)
        expected[i] = [w for w, k in zip(found, keep, strict=True) if k]
    rows = remove_repeated_spans(docs).collect()
    assert {r.doc_id: WORD.findall(r.text or "") for r in rows} == expected
    assert all(r.kept == "x" and r.kept_sha256 == hashlib.sha256(" ".join(expected[r.doc_id]).encode()).hexdigest() for r in rows)
    assert sum(r.n_removed for r in rows) > 300
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_automaton_finds_maximal_matches():
    reference = SuffixAutomaton(list("abcabxabcd"))
    assert reference.long_matches(list("zabcdzabxz"), 3) == [(1, 5), (6, 9)]
    assert reference.long_matches(list("bcabxa"), 3) == [(0, 6)]
    assert reference.long_matches(list("ddd"), 2) == []


def test_token_counts_and_packing_match_the_tokenizer(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
    counts = count_tokens(docs, VOCABULARY, limit=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in counts} == {
        i: (len((texts()[i] or "").encode()), len(x), len(x) > 100) for i, x in ids.items()}
    pieces = pack_documents(docs, VOCABULARY, size=256).collect()
    read, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        read.setdefault(r.doc_id, []).extend(int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4))
        assert r.start + r.length == len(read[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert read == {i: [*x, 1] for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_text_rules(docs):
    rows = {r.doc_id: r for r in judge_texts(docs).collect()}
    for i, text in enumerate(texts()):
        found = WORD.findall(text or "")
        runs = [tuple(found[j:j + 5]) for j in range(len(found) - 4)]
        twice = {w for j, run in enumerate(runs) if runs.count(run) > 1 for w in range(j, j + 5)} if len(found) < 4000 and len(set(found)) > 1 else None
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""))
        assert twice is None or r.n_repeat_words == len(twice)
    assert rows[6].kept and not rows[0].kept and not rows[len(rows) - 3].kept
    assert judge_texts(docs.limit(0)).count() == 0


def test_compression_rejects_repeats_and_noise(spark):
    rng = random.Random(1)
    good = " ".join(rng.choice(["time", "river", "under", "the", "of", "stone", "light", "every", "morning", "walked"]) + rng.choice("aeiou") + rng.choice("rstln") for _ in range(700))
    noise = " ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=60)) for _ in range(80))
    pattern = " ".join(f"item{i} row" for i in range(3000))
    rows = judge_texts(spark.createDataFrame([(1, good), (2, noise), (3, pattern)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in rows} == {1: (False, True), 2: (False, False), 3: (False, False)}


def test_noise_is_rejected_at_either_end():
    # Made-up text and noise; the noise at the end is shorter than a chunk.
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(300)]
    good = " ".join(rng.choices(words, k=2000)).encode()[:4096]
    noise = bytes(rng.choices(range(33, 127), k=2000))
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    assert [compression_verdict(t, compressor)[0] for t in (good, noise + good, good + noise)] == [True, False, False]


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = [" ".join("".join(rng.choices(["ra", "lo", "mi", "ten", "su"], k=3)) for _ in range(40)) for _ in range(240)]
    rows = [(i, t if i % 3 else t.upper() + "!!", int(i % 3 > 0)) for i, t in enumerate(plain)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality(docs, docs.where("doc_id < 160"), sample_rows=150)
    scores = score_quality(docs, model).collect()
    assert all((r.score >= 0.3) == (r.label == 1) for r in scores if 160 <= r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == len(rows)
    # One text too long for the sample is left out; the others still train the model.
    longest = docs.where("doc_id = 7").withColumn("text", F.repeat("text", F.lit(1000)))
    bounded = fit_quality(docs.where("doc_id <> 7").union(longest), docs.where("doc_id < 160"), sample_bytes=100_000)
    without = fit_quality(docs, docs.where("doc_id < 160 and doc_id <> 7"))
    assert (bounded.vectors == without.vectors).all()
    untrained = fit_quality(docs, docs.limit(0))
    assert score_quality(docs.limit(1), untrained).select(F.round("score", 1)).first()[0] == 0.5


def test_characters_of_every_width():
    texts = ["aé", "", "日b🙂", "é"]
    codes, owner = characters(*text_buffers(pa.array(texts)))
    assert codes.tolist() == [int.from_bytes(c.encode(), "big") for t in texts for c in t]
    assert owner.tolist() == [0, 0, 2, 2, 2, 3]
