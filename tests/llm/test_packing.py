"""Packing loses no token, leaves little padding and finds the cheapest cuts."""

from __future__ import annotations

import random
import zlib
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from riskframe.llm import packing
from riskframe.llm.common import vocabulary_path

VOCABULARY = vocabulary_path("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
LIBRARY.encode_special_tokens = True


def test_cuts_cost_no_more_than_the_best_of_all_choices():
    rng = random.Random(5)
    for _ in range(200):
        places = sorted(rng.sample(range(1, 30), rng.randint(1, 9)))
        gaps = [b - a for a, b in zip([0, *places], places)]
        most = max(gaps) + rng.randint(0, 6)
        penalties = [rng.randint(0, 5) for _ in places]

        @cache
        def best(begin):
            options = [0] if places[-1] - begin <= most else []
            options += [most - (p - begin) + q + best(p) for p, q in zip(places[:-1], penalties) if begin < p <= begin + most]
            return min(options)

        cuts = packing.choose_cuts(np.array(places), np.array(penalties), most)
        assert cuts[-1] == places[-1] and all(b - a <= most for a, b in zip([0, *cuts], cuts))
        assert sum(most - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts[:-1])) == best(0)


def test_every_token_lies_in_one_piece(spark):
    # Made-up texts: missing, empty, odd white space, one far longer than the settling horizon.
    texts = [None, "", "One. Two! Three?\x1cx 漢字。 <|endoftext|> Été ŒUVRE Straße ΣΑΣ İx ª", "no stop " * 9000, "A sentence of words. " * 80_000] + ["Some words here. And more."] * 900
    rows = [(k if k else None, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    got = packing.pack_documents(docs, VOCABULARY).toPandas()
    assert not got.duplicated(["sequence_id", "offset"]).any()
    for doc_id, text, _ in rows[:7]:
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], "<u4")
        pieces = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("start")
        at = 0
        for p in pieces.itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    by = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (by.length.cumsum() - got.loc[by.length.cumsum().index, "length"] == got.loc[by.length.cumsum().index, "offset"]).all()
    lengths = by.length.sum()
    padding = sum(0 if n & (n - 1) == 0 else packing.MAX_TOKENS - n for n in lengths)
    assert lengths.max() <= packing.MAX_TOKENS and padding < 0.01 * lengths.sum()


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
