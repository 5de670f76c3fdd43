"""The pattern search finds the windows that a plain scan finds."""

from __future__ import annotations

import random
import re

from riskframe.llm import decontamination as dc


def plain(text, items):
    """Hit words and items by comparing every window with every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        w = split(item)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k:k + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_search_equals_plain_scan(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = ["a", "be", "the", "Été", "12", "longerword", "aa", "ab", "ba", "extraordinarily"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(k, text(rng.choice([10, 12, 25, 60]))) for k in range(12)] + [(90, "Été longerword"), (91, "!?"), (92, None), (93, ""), (90, "ab ba ab 12 be aa")]
    documents = [text(rng.randint(0, 80)) for _ in range(150)] + [text(9) + " " + items[k % 12][1] + "." + text(5) for k in range(30)]
    documents += [None, "", "...", items[0][1], " ".join(i[1] or "" for i in items) * 40, text(5000)]
    rows = [(k if k % 7 else None, d, "x") for k, d in enumerate(documents)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((r[0] or -1, *plain(r[1], items)) for r in rows)
    for size in (dc.PASS_BYTES, 700):  # in one pass and in several
        monkeypatch.setattr(dc, "PASS_BYTES", size)
        got = dc.find_benchmark_passages(frame, benchmark, ("doc_id", "items")).collect()
        assert sorted((r.document.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in got) == expected
    assert dc.find_benchmark_passages(frame.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in dc.find_benchmark_passages(frame, benchmark.limit(0)).collect()} == {0}
