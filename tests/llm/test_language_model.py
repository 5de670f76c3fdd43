"""The recursion equals a sum over all state paths; scores equal plain counts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest

from riskframe.llm import language_model as lm


def small_model(rng, states=3, classes=5):
    p = lambda *shape: (x := rng.random(shape) + 0.05) / x.sum(-1, keepdims=True)
    return lm.StateModel(p(states), p(states, states), p(states, classes).T)


def paths(text, model):
    for path in product(range(len(model.first)), repeat=len(text)):
        p = model.first[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, len(text)):
            p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        yield path, p


def test_likelihood_and_expected_counts_equal_all_paths():
    rng = np.random.default_rng(4)
    model = small_model(rng)
    texts = [rng.integers(0, 5, n) for n in (1, 4, 6, 2, 6, 1)]
    got = lm.log10_likelihood(texts, model)
    first, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, score in zip(texts, got):
        all_paths = list(paths(text, model))
        total = sum(p for _, p in all_paths)
        assert score == pytest.approx(log10(total))
        for path, p in all_paths:
            first[path[0]] += p / total
            for t, s in enumerate(path):
                emit[text[t], s] += p / total
                if t:
                    move[path[t - 1], s] += p / total
    for a, b in zip(lm.expected_counts(texts, model), (first, move, emit)):
        assert np.allclose(a, b)


def test_scores_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "NEAR_WORDS", 5_000)
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    got = lm.documents_with_likelihood(spark, base).toPandas()
    tokens = {k: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [""] for k, t in texts.items()}
    held = {k for k in tokens if zlib.crc32(str(k).encode()) % 10 == 0}
    counts = Counter(w for k, words in tokens.items() if k not in held for w in words)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for r in got.itertuples():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel=1e-9)
    sums = got[got.held_out][["base_score", "score", "n_tokens"]].sum()
    assert sums.score > 0.95 * sums.base_score and (got.score < 0).all()


def test_word_probabilities_sum_to_one(spark):
    documents = spark.createDataFrame([(1, "a b b c ab ab zab", True), (2, "b c", True)], "doc_id long, text string, training boolean")
    counts = lm.word_counts(documents)
    lm_words, endings = lm._vocabulary(counts)
    assert {bytes(r.word): r.n for r in counts.collect()} == {b"a": 1, b"b": 3, b"c": 2, b"ab": 2, b"zab": 1, b"": 2}
    assert lm_words.tokens == 11 and {r.unseen for r in endings.collect()} == {0.0}


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, True), (None, "", False), (2, "One one two", True), (2, "One one two", True), (3, "unseen words", False)],
                                      "doc_id long, text string, training boolean")
    rows = lm.score_texts(documents).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 1), (1, 1), (3, 1), (3, 3), (3, 3)]
    assert all(np.isfinite(r.score) for r in rows)
    assert [r.n_known for r in lm.score_texts(documents.where("not training")).collect()] == [0, 0]
    assert lm.score_texts(documents.limit(0)).count() == 0
