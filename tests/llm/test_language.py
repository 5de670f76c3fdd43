"""Phrases equal a plain greedy parse; held-out texts get their language."""

from __future__ import annotations

import os
import random

from riskframe.llm import language as la


def plain_phrases(text, sample):
    """Greedy longest phrases of a text that occur in a sample, per stretch."""
    clean = lambda t: "".join(chr(c) if c else " " for c in la.letters_and_gaps(t).tolist())
    text, sample, count = clean(text), clean(sample), 1
    for begin in range(0, len(text), la.STRETCH):
        piece, phrase = text[begin:begin + la.STRETCH], ""
        for c in piece:
            if phrase + c in sample:
                phrase += c
            else:
                count, phrase = count + 1, c if c in sample else ""
    return count


def test_phrases_equal_a_plain_parse():
    rng = random.Random(6)
    samples = {"x": "".join(rng.choices("abc é", k=300)), "y": "".join(rng.choices("bcd.ñ", k=200))}
    parser = la.CrossParser(samples)
    texts = ["", "a", "漢", "...", *("".join(rng.choices("abcdé ñ漢!", k=n)) for n in (5, 80, 1023, 1024, 3000))]
    got = parser.phrases([la.letters_and_gaps(t) for t in texts])
    assert got.tolist() == [[plain_phrases(t, samples[k]) for k in "xy"] for t in texts]


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    got = la.documents_with_language(spark, base).join(truth, "doc_id").toPandas()
    held = got[got.held_out]
    assert len(got) == 1000 and got.score.between(0, 1).all() and (held.lang_pred == held.lang).mean() > 0.95


def test_texts_without_letters_and_without_samples(spark):
    documents = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (None, "12 !? 🙂", None), (3, "hello", None), (3, "hello", None)],
                                      "doc_id long, text string, lang string")
    assert la.language_samples(documents) == {"en": ""}
    got = la.identify_languages(documents, {"en": "hello there", "de": "guten tag"}).collect()
    assert sorted((r.lang_pred, r.score > 0.5) for r in got) == [("en", True)] * 2 + [("und", False)] * 3
    assert {r.lang_pred for r in la.identify_languages(documents, {}).collect()} == {"und"}
    assert la.identify_languages(documents.limit(0), {"en": "a"}).count() == 0


def test_samples_hold_distinct_texts_from_anywhere(spark):
    # Made-up texts: a few with many copies, one whose letters come late, and some without letters.
    name = lambda k: "".join("abcdefghij"[int(c)] for c in str(k + 100))
    texts = [f"copied {name(k)}" for k in range(3) for _ in range(la.PASSAGES)] + [f"single {name(k)}" for k in range(10)]
    texts += ["1 " * la.PASSAGE_CHARS + "late"] + [f"{k} !" for k in range(3 * la.PASSAGES)]
    sample = la.language_samples(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"))["en"]
    assert {f"single {name(k)}" for k in range(10)} | {f"copied {name(k)}" for k in range(3)} | {"late"} == {p.strip() for p in sample.split("\n")} - {""}


def test_small_samples_do_not_win():
    rng = random.Random(7)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    parser = la.CrossParser({"full": prose(6000), "none": "", "one": "e", "tiny": "the tin"})
    assert parser.classify([prose(n) for n in (20, 100, 900)])[0] == ["full"] * 3
