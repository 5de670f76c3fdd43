"""Fingerprints and groups equal a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskframe.llm import near_duplicates as nd
from riskframe.llm.components import component_roots, star_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    h = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(values, close):
    root = list(range(len(values)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(k) for k in range(len(values))]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    words = ["w%d" % k for k in range(300)]
    base = [rng.choices(words, k=rng.choice([3, 40, 200])) for _ in range(60)]
    texts = [None, "", " \n", "One two", "one  TWO", *(" ".join(b) for b in base)]
    for b in base * 3:
        copy = list(b)
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, root string").repartition(7)
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in nd.near_duplicate_groups(frame).collect()}
    assert got == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, groups))}
    assert nd.near_duplicate_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [1024, 16])
def test_crowded_anchors_lose_no_link(spark, monkeypatch, cell):
    """Many fingerprints around a few centres, compared whole and in small cells."""
    monkeypatch.setattr(nd, "CELL", cell)
    rng = random.Random(cell)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c for c in centres}
    while len(values) < 400:
        v = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(1, 9)):
            v ^= 1 << bit
        values.add(v)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in values], "print long")
    roots = {r.node: r.root for r in component_roots(nd.close_fingerprints(frame)).collect()}
    expected = plain_groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert [roots.get(v, v) for v in values] == [values[g] for g in expected]


def test_home_anchors_cover_close_values():
    rng = np.random.default_rng(1)
    x = rng.integers(-2**63, 2**63 - 1, 500)
    y = x ^ (1 << rng.integers(0, 63, 500)) ^ (1 << rng.integers(0, 63, 500)) ^ (1 << rng.integers(0, 63, 500)) ^ (1 << rng.integers(0, 63, 500))
    home = np.cumsum([0, 22, 22])
    at_x, (at_y, _) = nd.anchors_of(x)[0][:, home], nd.anchors_of(y)
    assert all(set(a) & set(b) for a, b in zip(at_x.tolist(), at_y.tolist()))


def test_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (7, 7), (101, 100)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}}
    nodes, roots = star_links(*np.array(links).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == got
