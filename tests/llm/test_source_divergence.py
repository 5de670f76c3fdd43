"""The report equals one computed pair by pair over all terms."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from riskframe.llm import source_divergence as sd


def plain_report(rows, least, top=10):
    """``rows`` of lang, source and text."""
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    found = set()
    for lang in {r[0] for r in rows}:
        texts = [(s, terms(t)) for l, s, t in rows if l == lang]
        documents = Counter(w for _, t in texts for w in set(t))
        kept = [w for w, n in documents.items() if n >= least]

        def shares(words):
            c = Counter(words)
            total = sum(c[w] for w in kept) + 2 * len(kept)
            return {w: (1 + 10**9 * (c[w] + 2) // total, c[w]) for w in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(w for _, t in texts for w in t)
        by_source = {s: shares(w for x, t in texts if x == s for w in t) for s in {s for s, _ in texts}}
        for source, own in by_source.items():
            pairs = sorted((-sum(differ(own[w][0], other[w][0]) for w in kept), o.encode()) for o, other in by_source.items() if o != source)
            typical = sorted((-differ(p, whole[w][0]), w.encode()) for w, (p, n) in own.items() if n and p > whole[w][0])[:top]
            for part, ranked in (("pair", pairs), ("term", typical)):
                found |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(ranked, 1)}
    return found


def test_equals_all_pairs_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(sd, "HELD_TERMS", 50)
    rng = random.Random(4)
    words = ["été", "The", "the", "naïve", "x", "ß-Straße", "東京", "a1b", *("w" + c * n for c in "abcdefg" for n in range(1, 9))]
    rows = [(rng.choice(["en", "de", None]), f"s{min(rng.randrange(9), rng.randrange(9))}", " ".join(rng.choices(words, k=rng.choice([3, 30, 300])))) for _ in range(300)]
    rows += [("en", None, None), ("en", "empty", "12 34"), ("xx", "only", "word"), ("yy", "a", "rare"), ("yy", "b", ""), *[("en", "s1", "the same text")] * 20]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, value int").repartition(6)
    for least in (1, 10, 40):
        got = [tuple(r) for r in sd.source_divergence(frame, least).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_report(rows, least)
    assert sd.source_divergence(frame.limit(0)).count() == 0


def test_whole_table(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    assert {tuple(r) for r in sd.divergence_report(spark, base).collect()} == plain_report(rows, 10)
