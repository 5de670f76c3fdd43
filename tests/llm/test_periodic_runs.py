"""Runs equal those found by trying every period at every place."""

from __future__ import annotations

import hashlib
import random
import time

from riskframe.llm import periodic_runs as pr


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = max(j, i + 1) if j > i else i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def text_with_runs(rng):
    letters = [c.encode() for c in "abcdefgh"[:rng.choice([1, 2, 3, 8])]]
    words = []
    while len(words) < rng.choice([5, 30, 120, 400]):
        part = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 9, 17, 30]))
        words += (part * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randint(1, 200)]
    return words


def test_runs_equal_all_periods():
    rng = random.Random(2)
    for _ in range(3000):
        words = text_with_runs(rng)
        assert pr.find_runs(words) == plain_runs(words), words


def test_collapsed_words():
    words = b"x a b a b a b a b a y y y y y y z".split()
    assert pr.find_runs(words) == [(1, 9, 2), (10, 6, 1)]
    assert pr.collapse(words, pr.find_runs(words)) == b"x a b y z".split()


def test_summary_of_odd_texts(spark):
    texts = [None, "", " \n\t", "One plain line.", "go " * 6, "go " * 5, "a b c \x0b" * 4 + "a a a a a a", "né 東 " * 9]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(7, texts[7], 0), (None, "x", 1)], "doc_id long, text string, start int")
    rows = pr.run_summary(frame.repartition(3)).collect()
    assert len(rows) == 10 and pr.run_summary(frame.limit(0)).count() == 0
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in rows:
        words = ((texts[r.doc_id] if r.doc_id is not None else "x") or "").encode().split()
        runs = plain_runs(words)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4))
        assert r.runs_sha256 == sha("".join("%d,%d,%d\n" % x for x in runs))
        assert r.collapsed_sha256 == sha(b" ".join(pr.collapse(words, runs)).decode())


def test_long_texts_take_time_in_proportion():
    rng = random.Random(1)
    part = [b"%d" % k for k in range(40_000)]
    begin = time.perf_counter()
    assert pr.find_runs(part * 6) == [(0, 240_000, 40_000)]
    assert pr.find_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    pr.find_runs(rng.choices([b"0", b"1"], k=200_000))
    assert time.perf_counter() - begin < 60
