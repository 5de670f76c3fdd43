"""The token store returns exactly what the tokenizer gives, block by block."""

from __future__ import annotations

import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import token_store as ts
from riskframe.llm.common import TokenCache, encode_texts, library_cache, library_encoder, vocabulary_path
from riskframe.session import scratch_path

VOCABULARY = vocabulary_path("byte_bpe_50k.json")
# Made-up texts: empty, spaces of every kind, controls, special-token strings, long runs.
ODD = [None, "", " ", "  two  spaces \n\n  line\t\ttab ", "a b  c\x85d\x1c e\x1c 　 f", "<|endoftext|> x<|endoftext|>",
       "don't I'll 12,345.67 #*$ ÀÉ ñ 漢字 かな 🙂🙂 é", "x" * 5000, "word " * 3000, "same", "same", "\n", "a  \n b", "!\x1f?"]


LIBRARY = Tokenizer.from_file(VOCABULARY)
LIBRARY.encode_special_tokens = True


def plain_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids + [ts.END_ID]


def test_cached_encoding_equals_the_library_on_random_text():
    encode = lambda text: [*next(encode_texts(library_cache(VOCABULARY), ts._CHUNK.findall, [text]))[1], ts.END_ID]
    rng = random.Random(3)
    for text in [*ODD, *("".join(rng.choices("ab1'! \n\t\xa0 é\x1c\x85.", k=60)) for _ in range(300)),
                 *(" ".join("".join(rng.choices("abtheingÉéßñªœΣс", k=rng.randint(1, 12))) for _ in range(8)) for _ in range(300))]:
        assert encode(text) == plain_ids(text), repr(text)


def test_cache_beyond_its_limit():
    cache, small = library_cache(VOCABULARY), TokenCache(library_encoder(VOCABULARY))
    small._limit = 2
    for words in (["a", " bc", " de"], [" fg", "a"], [], [" bc", " bc"], [" xy zz", "a", " xy zz"], [" new", " de"]):
        assert cache.encode(words)[0].tolist() == small.encode(words)[0].tolist()


@pytest.mark.parametrize("n", [1, 7, 512, 70_001])
def test_block_round_trip_and_checkpoints(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32)
    frequency = ts.scaled_frequencies(np.bincount(ids))
    assert frequency.sum() == 1 << ts.SCALE_BITS and (frequency[ids] > 0).all()
    f = frequency.astype(np.uint64)
    start = np.cumsum(f) - f
    symbol = np.repeat(np.arange(len(f), dtype=np.uint32), frequency)
    lanes = max(1, min(64, n // 64))
    states, positions, stream = ts.encode_block(ids, f, start, lanes)
    assert len(positions) == -(-n // (lanes * ts.CHECKPOINT))
    for first in range(len(positions)):
        got = ts.decode_block(states, positions, stream, n, lanes, f, start, symbol, first)
        assert np.array_equal(got, ids[first * ts.CHECKPOINT * lanes:])


def test_parts_of_a_checksum():
    data = os.urandom(1000)
    assert zlib.crc32(data) == ts.shifted_crc32(zlib.crc32(data[:321]), 679) ^ zlib.crc32(data[321:])


def test_blocks_of_a_group_share_a_table_and_damage_is_noticed():
    rng = np.random.default_rng(5)
    blocks = [(np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32), [{"length": n}]) for n in (70_000, 1, 3_000)]
    group = {"shard": 0, "group": 0, **ts._coded_group(blocks)}
    assert [(np.frombuffer(data, "<u4").tolist(), pieces) for data, pieces in ts.decoded_blocks(group)] == [
        (ids.tolist(), pieces) for ids, pieces in blocks]
    group["blocks"][2]["ids_crc32"] ^= 1
    with pytest.raises(ValueError, match="block 2"):
        list(ts.decoded_blocks(group))


def test_store_round_trip_with_documents_over_several_blocks(spark):
    rows = [(7 * k % 31, t, k) for k, t in enumerate(ODD)] + [(None, "no id", 1), (3, "repeated id", 1),
                                                                (9, " a" * (ts.BLOCK * ts.GROUP + 9), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = f"{scratch_path(spark, 'store')}/ids"
    ts.write_store(docs, path, VOCABULARY)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in ts.read_store(spark, path).collect())
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = plain_ids(text)
        expected.append((start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_empty_table(spark):
    path = f"{scratch_path(spark, 'store')}/ids"
    ts.write_store(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY)
    assert ts.read_store(spark, path).count() == 0


def test_words_with_signs_encode_as_in_whole_texts():
    """Ids of single chunks, with any signs after a word, and a cache that is full."""
    texts = ["One, two... three!? (four) é—five, don't stop''", None, "", "x" + "#" * 400, "naïve$$$ ***", "東京は" * 50, "a<|endoftext|>b"]
    texts += [f"word{a}{b} ßß{b}{a}" for a in string.punctuation for b in string.punctuation]
    for letters in (0, 100, 10**6):
        cache = TokenCache(library_encoder(VOCABULARY), letters=letters)
        got = [ids.tolist() for _, ids, _ in encode_texts(cache, ts._CHUNK.findall, texts * 2, together=50)]
        assert got == [plain_ids(t)[:-1] for t in texts * 2]
