"""Word counts equal a plain count; odd texts stand out by their fertility."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskframe.llm import fertility
from riskframe.llm.common import vocabulary_path


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
    lines = (text or "").split("\n")
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    words = ["the", "garden", "was", "quiet", "and", "nobody", "came", "along", "road", "été", "a\xa0b"]
    prose = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(12)) for _ in range(200)]
    odd = [None, "", " \n\n ", "short text", "# one\n# one\n\n\n# two | <x>\n", "a b c d e " * 30, "x\x1cy z", "ꙮ𒀀" * 150 + " end" * 9]
    junk = [" ".join("".join(rng.choices("𒀀𒁁𒂂𒃃𒄄𒅅𒆆", k=6)) for _ in range(40)) for _ in range(3)]
    texts = prose + odd + junk
    frame = spark.createDataFrame([(k, t, "en" if k % 9 else None, k) for k, t in enumerate(texts)], "doc_id long, text string, lang string, entropy int")
    got = {r.doc_id: r for r in fertility.fertility_verdicts(frame, vocabulary_path("piece_bpe_32k.model")).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r, expected = got[k], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r.kept is not None and not (r.base_failed and r.kept)
    assert all(got[k].kept for k in range(len(prose)) if not got[k].base_failed)
    assert fertility.fertility_verdicts(frame.limit(0), vocabulary_path("piece_bpe_32k.model")).count() == 0


def test_bands_reject_what_the_language_does_not_have(spark, monkeypatch):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choices(["morning", "river", "stone", "letter", "window", "under", "bright", "seven", "early", "paper"], k=70))
    texts = [prose() for _ in range(120)] + [" ".join("".join(rng.choices("𒀀𒁁𒂂𒃃𒄄", k=2)) for _ in range(13)) for _ in range(2)]
    frame = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in fertility.fertility_verdicts(frame, vocabulary_path("piece_bpe_32k.model")).collect()}
    assert [k for k, kept in got.items() if not kept] == [120, 121]


def test_copies_do_not_narrow_a_band(spark):
    rng = random.Random(5)
    # Made-up prose; one text has most of the rows.
    short, long = ["a", "the", "of", "in", "to", "it", "we"], ["government", "development", "information", "understanding", "different"]
    prose = lambda share: " ".join(rng.choice(long if rng.random() < share else short) for _ in range(90))
    texts = [prose(k % 10 / 10) for k in range(100)]
    frame = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts + texts[:1] * 900)], "doc_id long, text string, lang string")
    got = fertility.fertility_verdicts(frame, vocabulary_path("piece_bpe_32k.model")).collect()
    assert len(got) == 1000 and all(r.kept for r in got if not r.base_failed) and sum(not r.base_failed for r in got if r.doc_id < 100) > 50


def test_small_classes_have_a_band(spark):
    rng = random.Random(6)
    # Made-up prose of ordinary length, then one long text of prose and one of junk, alone in their length classes.
    prose = lambda n: " ".join(rng.choices(["morning", "river", "stone", "letter", "window", "under", "bright", "seven", "early", "paper", "garden", "road"], k=n))
    texts = [prose(70) for _ in range(120)] + [prose(1000), " ".join("".join(rng.choices("𒀀𒁁𒂂𒃃𒄄", k=6)) for _ in range(900))]
    frame = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in fertility.fertility_verdicts(frame, vocabulary_path("piece_bpe_32k.model")).collect()}
    assert [k for k, kept in got.items() if not kept] == [121]
