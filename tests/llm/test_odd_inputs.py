"""Clashing column names, hubs, clusters and long runs; the pipeline stage by stage. All rows are made up for the tests."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import components
from eventide.llm.components import connected_components
from eventide.llm.mixing import mix_sources, mixed_rows
from eventide.llm.near_vectors import near_vectors
from eventide.llm.repeated_spans import remove_repeated_spans
from eventide.llm.token_counts import count_tokens
from eventide.session import new_run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_extra_column_passes(spark):
    docs = spark.createDataFrame([(i, "w " * 60, "web", 5) for i in range(4)], "doc_id long, text string, source string, size long")
    extra = ["id", "spans", "s", "b", "block", "place", "slice", "copy", "row", "key", "part", "begin"]
    docs = docs.select("*", *[F.lit(c).alias(c) for c in extra])
    assert remove_repeated_spans(docs).drop("n_words", "n_removed", "kept_sha256").columns == docs.columns
    mixed = mix_sources(docs, "size", shards=2)
    rows = mixed_rows(mixed)
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    assert rows.columns == [*docs.columns, "source_size", "target", "shard"]
    assert all(r[c] == c for r in rows.collect() for c in extra)


def test_components_with_a_hub_and_a_chain(spark):
    links = [(5, i) for i in range(10, 3000)] + [(i, i + 1) for i in range(4000, 4100)] + [(3, 5), (4100, 2)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys([5, *range(10, 3000)], 3), **dict.fromkeys(range(4000, 4101), 2)}


def test_components_of_stars_need_no_round(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df: tables.append(df) or df.localCheckpoint())
    links = spark.createDataFrame([(1, 5), (6, 1), (2, 7), (3, 3)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(5, 1), (6, 1), (7, 2)]
    assert len(tables) == 1


def test_links_of_clustered_vectors(spark):
    rng = np.random.default_rng(12)
    centres = rng.standard_normal((4, 64))
    vectors = np.vstack([c + rng.standard_normal((n, 64)) * 0.2 for c, n in zip(centres, (1500, 200, 20, 2))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(df).collect()}
    missed = near.sum(axis=1) - [got[i] for i in range(len(vectors))]
    # No link too many; hashing may miss one in 20,000 of the widest pairs.
    assert near.sum() > 1_000_000
    assert missed.min() == 0 and missed.sum() <= near.sum() / 20_000


def test_counts_of_any_characters_and_long_runs(spark):
    rng = random.Random(13)
    ranges = [(32, 127), (128, 0x250), (0x250, 0x600), (0x600, 0xD800), (0xE000, 0x1FFFF)]
    texts = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("acgt", "abcdefghijklmnop", "a") for n in (499, 501, 502, 100_000)]
    library = Tokenizer.from_file(VOCABULARY)
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids), texts[r.doc_id][:80]


def test_pipeline_stages_keep_columns_and_clean_texts(spark):
    rng = random.Random(14)

    def text(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) + "."
    passage = text(70)
    good = [text(120) for _ in range(60)]
    junk = ["$$$ # " * 80 + text(2) for _ in range(30)]
    rows = [*good, good[0], good[0] + " more", f"{text(40)} {passage} {text(40)}", f"{text(40)} {passage} {text(40)}", *junk, None, ""]
    folder = new_run_dir(spark, "corpus")
    docs = spark.createDataFrame([(i, t, "en", ["web", "news", None][i % 3], len(t or "")) for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long").coalesce(2)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 64), 0) for i in range(len(rows) - 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(64)) <= ids and not ids & set(range(64, 94))
    one = corpus_pipeline.keep_one_of_near_copies(spark, docs.where("doc_id < 64"), folder)
    assert {r.doc_id for r in one.collect()} == set(range(64)) - {60, 61} and one.columns == docs.columns
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_spans(spark, docs, folder).collect()}
    assert passage in cut[62].text and passage[:50] not in cut[63].text and cut[63].n_chars == len(cut[63].text)
    assert len(cut) == len(rows) and cut[5].text == good[5] and cut[len(rows) - 2].text is None
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} <= ids and max(p.offset + p.length for p in pieces) <= 2048
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
