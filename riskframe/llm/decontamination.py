"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Every window of ten words of a benchmark item is a pattern.  For patterns of
similar length, a table tells for each block of text bytes how far the search
may move on without missing a pattern, so most positions are skipped.  Where
the block can end a pattern's head, the patterns in that block's bucket are
compared with the text directly.  Many stretches of text move on together, one
vector operation per step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm.common import materialise, read_documents, text_bytes

WINDOW = 10
#: Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 16 << 20
_STRETCH, _TABLE_BITS = 2048, 20
#: Lower case for A-Z, a space for every other ASCII character but letters and digits.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def patterns_of(items: Iterable[tuple[str, bytes]]) -> dict[bytes, list[str]]:
    """Each window of ten words (an item of fewer words is one window), set in
    spaces, with the items that have it."""
    found: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - WINDOW + 1) if words else 0):
            found[b" " + b" ".join(words[k:k + WINDOW]) + b" "].add(item_id)
    return {p: sorted(ids) for p, ids in found.items()}


class PatternSearch:
    """Shift tables and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.head = min(map(len, patterns))  # only this much of a pattern moves the search
        self.block = max(1, min(8, self.head // 3))
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        heads = np.frombuffer(b"".join(p[:self.head] for p in patterns), np.uint8).reshape(len(patterns), -1)
        self.shift = np.full(1 << _TABLE_BITS, self.head - self.block + 1, np.int64)
        for k in range(self.head - self.block + 1):
            block = np.zeros(len(patterns), np.uint64)
            for j in range(self.block):
                block |= heads[:, k + j].astype(np.uint64) << np.uint64(8 * j)
            np.minimum.at(self.shift, self._slot(block), self.head - self.block - k)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for slot, pattern in zip(self._slot(block).tolist(), patterns):  # the last block of the heads
            self.buckets[slot].append(pattern)

    def _slot(self, block: np.ndarray) -> np.ndarray:
        return ((block & self.mask) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """Start and pattern of every occurrence; ``text`` has 8 bytes to spare at its end."""
        blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        offset = self.head - self.block
        limit = len(text) - 7 - offset
        at = np.arange(0, max(0, limit), _STRETCH)
        end = np.minimum(at + _STRETCH, limit)
        found = []
        while len(at):
            slots = self._slot(blocks[at + offset])
            move = self.shift[slots]
            if len(hit := np.flatnonzero(move == 0)):
                for start, slot in zip(at[hit].tolist(), slots[hit].tolist()):
                    if text[start] == 32:
                        found += [(start, p) for p in self.buckets[slot] if text.startswith(p, start)]
            at = at + np.maximum(move, 1)
            if (done := at >= end).any():
                at, end = at[~done], end[~done]
        return found


_STATE = "text binary, n_words long, n_hit long, covered binary, items array<string>"


def _pass(patterns: dict[bytes, list[str]], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what these patterns find to what earlier passes found; the last one lets go of the texts."""
    by_length: dict[int, list[bytes]] = defaultdict(list)
    for p in patterns:
        by_length[len(p).bit_length()].append(p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [PatternSearch(group) for group in by_length.values()]
        for batch in batches:
            texts = batch.column("text").to_pylist()
            covered, items = batch.column("covered").to_pylist(), batch.column("items").to_pylist()
            n_hit = batch.column("n_hit").to_pylist()
            joined = [b" " + b" ".join(words_of(t)) + b" " for t in texts]
            n_words = [j.count(b" ") - 1 if len(j) > 2 else 0 for j in joined]
            ends = np.cumsum([len(j) for j in joined])
            text = b"".join(joined) + b" " * 8
            hits: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
            for search in searches:
                found = search.find(text)
                for doc, hit in zip(np.searchsorted(ends, [s for s, _ in found], "right").tolist(), found):
                    hits[doc].append(hit)
            for doc, found in hits.items():
                spaces = np.flatnonzero(np.frombuffer(joined[doc], np.uint8) == 32)
                first = np.searchsorted(spaces, np.array([s for s, _ in found]) - (ends[doc] - len(joined[doc])))
                mark = np.unpackbits(np.frombuffer(covered[doc] or bytes(n_words[doc] // 8 + 1), np.uint8))
                for k, (_, p) in zip(first.tolist(), found):
                    mark[k:k + p.count(b" ") - 1] = 1
                covered[doc], n_hit[doc] = np.packbits(mark).tobytes(), int(mark.sum())
                items[doc] = sorted({*items[doc], *(i for _, p in found for i in patterns[p])})
            yield pa.RecordBatch.from_arrays([
                batch.column("document"), pa.nulls(len(texts), pa.binary()) if last else batch.column("text"),
                pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(covered, pa.binary()),
                pa.array(items, pa.list_(pa.string()))], ["document", "text", "n_words", "n_hit", "covered", "items"])

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Per document: its ``carry`` columns in the struct ``document``, n_words,
    n_hit (words inside an occurrence of any benchmark window) and items
    (sorted ids of the items with an occurring window).

    Words are runs of letters and digits, without regard to ASCII case.
    Missing texts have none; items without an id are left out.  Equal windows
    of several items count for each.  The benchmark is searched for in parts
    of bounded size, one pass over the documents for each, so it may be of any
    length."""
    wanted = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")).where("item_id is not null")
    passes = -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    state = documents.select(F.struct(*carry).alias("document"), text_bytes().alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("covered"),
                             F.array().cast("array<string>").alias("items"))
    schema = StructType([state.schema["document"], *StructType.fromDDL(_STATE)])
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        patterns = patterns_of((r.item_id, bytes(r.text)) for r in part.toLocalIterator())
        state = state.mapInArrow(_pass(patterns, k == passes - 1), schema)
        if k < passes - 1:
            state = materialise(state, "passages")
    return state.select("document", "n_words", "n_hit", "items")


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    found = find_benchmark_passages(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")
