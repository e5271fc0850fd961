import os
import random

import numpy as np

from eventide.llm import queries
from eventide.llm.languages import WINDOW, ByteNetwork, fit_languages, gradients, predict_languages

#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "né"], "bb": ["sch", "urg", "eft", "öd", "ing"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_gradients_equal_differences():
    rng = np.random.default_rng(6)
    net = ByteNetwork(["a", "b", "c"], *[p.astype(float) for p in ByteNetwork.fresh(["a", "b", "c"], rng).parameters()])
    chars, truth = rng.integers(0, 256, (4, WINDOW)), np.array([0, 1, 2, 1])
    real = np.arange(WINDOW) < np.array([WINDOW, 5, WINDOW, 30])[:, None]

    def loss():
        return -(np.log(net.chances(net.states(chars))[truth, :, np.arange(4)]) * real).sum() / real.sum()
    for weights, found in zip(net.parameters(), gradients(net, chars, real, truth)):
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        below = loss()
        weights[at] += 1e-5
        assert np.isclose((above - below) / 2e-5, found[at], rtol=1e-3)


def test_learned_languages_and_odd_texts(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, lang, rng.randrange(3, 60)), lang) for i in range(400) for lang in ("aa", "bb")]
    schema = "doc_id long, text string, lang string"
    net = fit_languages(spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "", "aa"), (-3, "text", None)], schema), texts=150)
    long = made_up(rng, "bb", 30_000)
    odd = [(1, None), (2, ""), (3, "12 %% 34"), (4, long), (4, long), (5, made_up(rng, "aa", 40))]
    fresh = [(100 + i, made_up(rng, lang, 12)) for i, lang in enumerate(["aa", "bb"] * 50)]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in odd + fresh], "doc_id long, text string, lang_pred string, row int, judged int")
    got = sorted((r.doc_id, r.lang_pred, r.score) for r in predict_languages(docs, net).collect())
    assert got[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [g[1] for g in got[3:6]] == ["bb", "bb", "aa"]
    assert sum(g[1] == ["aa", "bb"][g[0] % 2] for g in got[6:]) >= 98
    assert all(0 <= g[2] <= 1 for g in got)


def test_nothing_to_learn_or_predict(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    net = fit_languages(empty)
    assert predict_languages(empty, net).collect() == []
    assert predict_languages(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), net).first()["lang_pred"] == "und"


def test_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang").collect()}
    got = queries.text_languages(spark, sf001).where("held_out").collect()
    assert len(got) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in got) > 0.95 * len(got)
