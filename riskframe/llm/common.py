"""What the corpus operators share: table access and cached tokenising."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.session import scratch_path

#: White space as the vocabularies' split patterns see it (Unicode White_Space).
WHITE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def fold(modulus: int, column: str = "doc_id") -> Column:
    """A stable fold number of a document: crc32 of its id's text."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus, F.lit(-1))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Slots(dict):
    """Numbers the keys it is asked for and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, key: str) -> int:
        slot = self[key] = len(self)
        self.fresh.append(key)
        return slot


class TokenCache:
    """Token ids of text chunks, each frequent chunk encoded once.

    Corpora repeat words, so encoding a chunk once and copying its ids is
    several times faster than encoding whole texts.  The first ``limit`` chunks
    with up to ``letters`` characters in all are remembered, which bounds the
    memory of a worker and has room for all frequent ones; others are encoded
    wherever they occur.
    """

    def __init__(self, encode_batch: Callable[[list[str]], Iterable[list[int]]], limit: int = 800_000, letters: int = 20_000_000) -> None:
        self._encode, self._limit, self._letters = encode_batch, limit, letters
        self._slots = _Slots()
        self._ids = np.empty(1 << 16, np.uint32)
        self._start = np.zeros(1 << 14, np.int64)
        self._count = np.zeros(1 << 14, np.int64)
        self._used = 0

    @staticmethod
    def _grown(array: np.ndarray, size: int) -> np.ndarray:
        if size <= len(array):
            return array
        larger = np.zeros(max(size, 2 * len(array)), array.dtype)
        larger[: len(array)] = array
        return larger

    def _learn(self) -> None:
        fresh = self._slots.fresh
        encoded = [np.asarray(ids, np.uint32) for ids in self._encode(fresh)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first, end = len(self._slots) - len(fresh), self._used + int(counts.sum())
        self._ids = self._grown(self._ids, end)
        self._start = self._grown(self._start, len(self._slots))
        self._count = self._grown(self._count, len(self._slots))
        self._ids[self._used:end] = np.concatenate(encoded)
        self._start[first:len(self._slots)] = self._used + np.cumsum(counts) - counts
        self._count[first:len(self._slots)] = counts
        letters = sum(map(len, fresh))
        if len(self._slots) <= self._limit and letters <= self._letters:
            self._letters -= letters
            self._used = end
            fresh.clear()

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in order, and how many each chunk has."""
        slots = np.fromiter(map(self._slots.__getitem__, chunks), np.int64, len(chunks))
        if self._slots.fresh:
            self._learn()
        counts = self._count[slots]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        where = np.repeat(self._start[slots] - ends + counts, counts) + np.arange(total)
        for chunk in self._slots.fresh:  # beyond the limit: their slots are free again
            del self._slots[chunk]
        self._slots.fresh.clear()
        return self._ids[where], counts


def encode_texts(cache: TokenCache, split: Callable[[str], list[str]], texts: Iterable[str | None],
                 together: int = 100_000) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Chunks, ids and ids per chunk of each text; a missing one is empty.
    Short texts are encoded together, about so many chunks at a time."""
    def encoded(group: list[list[str]]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        ids, counts = cache.encode([chunk for chunks in group for chunk in chunks])
        at = done = 0
        for chunks in group:
            own = counts[at:at + len(chunks)]
            at, begin = at + len(chunks), done
            done += int(own.sum())
            yield chunks, ids[begin:done], own

    group: list[list[str]] = []
    size = 0
    for text in texts:
        group.append(split(text or ""))
        size += len(group[-1])
        if size >= together:
            yield from encoded(group)
            group, size = [], 0
    yield from encoded(group)


#: A word of plain letters, which may follow a space, and the signs that end it.
_WORD_AND_SIGNS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,16})")
#: How byte-level vocabularies write bytes: printable ones as they are, the others from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@cache
def library_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encode chunks with a byte-level ``tokenizers`` vocabulary file.  Strings
    of special tokens inside a text are ordinary text.

    A word of plain letters is one unit to the vocabulary's split pattern, and so
    are the signs after it, so both go to the merge rules directly, which takes
    about half the time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    merge, lower_case = tokenizer.model.tokenize, tokenizer.normalizer is not None

    @lru_cache(1 << 14)
    def signs_ids(signs: str) -> list[int]:
        return [t.id for t in merge(signs)]

    def encode(texts: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        others = []
        for k, text in enumerate(texts):
            if found := _WORD_AND_SIGNS.fullmatch(text):
                word, signs = found.groups()
                written = (word.lower() if lower_case else word).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                ids = [t.id for t in merge(written)]
                out.append(ids + signs_ids(signs) if signs else ids)
            else:
                out.append([])
                others.append(k)
        for k, e in zip(others, tokenizer.encode_batch_fast([texts[k] for k in others], add_special_tokens=False)):
            out[k] = e.ids
        return out

    return encode


@cache
def library_cache(path: str) -> TokenCache:
    """The cache of this process over a vocabulary file; later tasks go on with it."""
    return TokenCache(library_encoder(path))


def map_texts(documents: DataFrame, begin: Callable[[], Callable[[list[bytes]], list[pa.Array]]], schema: str,
              carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Compute columns from each whole text, in Arrow batches on the workers.

    ``begin`` runs once per task and returns the function that turns a list of
    texts (UTF-8, missing ones empty) into one array per field of ``schema``.
    The ``carry`` columns come back inside the struct ``document``, so their
    names can't clash with the computed ones."""
    rows = documents.select(F.struct(*carry).alias("document"), text_bytes().alias("text"))
    out = StructType([rows.schema["document"], *StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *work(batch.column(1).to_pylist())], out.names)

    return rows.mapInArrow(run, out)


def materialise(frame: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read below the checkpoint
    folder, which all executors share, and read it back."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(f"{path}/data")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{path}/data")
