"""Near-duplicate documents: SimHash fingerprints compared at anchor points.

A 64-bit fingerprint is cut into three blocks.  Of two fingerprints that differ
in at most ``MAX_BITS`` bits, some block differs in at most a third of that,
one bit.  The codewords of a covering code are the anchors of a block: 15 bits
hold a Hamming code, of which every value is within one bit, and the other bits
are kept as they are.  Each fingerprint is at home at its nearest anchor and is
copied to every anchor within the covering radius plus the threshold, so any
two that are close meet at the home of either.  Only there are they compared,
over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.common import map_texts, materialise, read_documents
from riskframe.llm.components import component_roots, star_links

SHINGLE, MAX_BITS, SEED = 4, 4, 42
#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
_HAMMING = 15
#: Fingerprints at home at an anchor, and copies there, that one comparison takes; more are dealt over several.
CELL = 1024
_HELD_LINKS = 1 << 21


def _nearest_codewords() -> np.ndarray:
    """For each 15-bit value, the Hamming codeword within one bit of it."""
    values = np.arange(1 << _HAMMING)
    syndrome = np.zeros_like(values)
    for bit in range(_HAMMING):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    return values ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)


_NEAREST = _nearest_codewords()


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[k:k + shingle]), SEED) for k in range(n)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 15):
        ones += np.unpackbits(hashes[k:k + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors at which each fingerprint has to be: one row per fingerprint and
    one column per way to reach an anchor, the home anchor of each block first.
    The second array tells which entries are new in their row."""
    found, new = [], []
    for number, (first, width) in enumerate(BLOCKS):
        value = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        ways = value[:, None] ^ np.array([0, *(1 << k for k in range(width))])
        homes = (ways >> _HAMMING << _HAMMING) | _NEAREST[ways & ((1 << _HAMMING) - 1)]
        order = np.argsort(homes, axis=1, kind="stable")
        ranked = np.take_along_axis(homes, order, 1)
        fresh = np.ones_like(ranked, bool)
        fresh[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
        unique = np.empty_like(fresh)
        np.put_along_axis(unique, order, fresh, 1)
        found.append(homes | number << 32)
        new.append(unique)
    return np.concatenate(found, 1), np.concatenate(new, 1)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    home_columns = np.cumsum([0, *(width + 1 for _, width in BLOCKS[:-1])])
    for batch in batches:
        prints = batch.column(0).to_numpy()
        anchors, new = anchors_of(prints)
        home = np.zeros_like(new)
        home[:, home_columns] = True
        yield pa.RecordBatch.from_arrays([
            pa.array(anchors[new]), pa.array(np.broadcast_to(prints[:, None], new.shape)[new]), pa.array(home[new])], ["anchor", "print", "home"])


def _compare(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of rows in one cell of which one is at home; rows come sorted by cell, those at home first."""
    def links(cell: np.ndarray, prints: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        size = np.diff(np.append(start, len(cell)))
        pairs = size * np.add.reduceat(home.astype(np.int64), start)
        done = np.cumsum(pairs)
        group = 0
        while group < len(start):
            before = done[group] - pairs[group]
            end = max(group + 1, int(np.searchsorted(done, before + CELL * CELL, "right")))
            g = np.repeat(np.arange(group, end), pairs[group:end])
            k = np.arange(len(g)) - (done[g] - pairs[g] - before)
            a, b = prints[start[g] + k // size[g]], prints[start[g] + k % size[g]]
            near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
            yield a[near], b[near]
            group = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, ...]] = []
        more: list[tuple[np.ndarray, np.ndarray]] = []

        def settle() -> None:
            nonlocal a, b
            a, b = star_links(np.concatenate([a, *(m[0] for m in more)]), np.concatenate([b, *(m[1] for m in more)]))
            more.clear()

        def take(rows: tuple[np.ndarray, ...]) -> None:
            for found in links(*rows):
                more.append(found)
                if sum(len(m[0]) for m in more) > _HELD_LINKS:
                    settle()

        for batch in batches:
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(rows[0]):
                continue
            last = int(np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))[-1])  # its cell may go on in the next batch
            whole = [tuple(c[:last] for c in rows)] if last else []
            if whole or (waiting and waiting[-1][0][-1] != rows[0][-1]):
                take(tuple(np.concatenate(c) for c in zip(*waiting, *whole)))
                waiting = []
            waiting.append(tuple(c[last:] for c in rows))
        if waiting:
            take(tuple(np.concatenate(c) for c in zip(*waiting)))
        settle()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``
    of each other, directly or by way of others.  ``prints`` has one column of
    distinct fingerprints."""
    if max_bits // len(BLOCKS) > 1:
        raise ValueError("the anchors cover a distance of up to 5 bits")
    placed = prints.mapInArrow(_spread, "anchor long, print long, home boolean")
    # An anchor with many fingerprints becomes a grid of cells: those at home take a row, the copies a column.
    crowded = (placed.groupBy("anchor").agg(F.count("*").alias("copies"), F.count_if("home").alias("homes")).where(f"copies > {CELL}")
               .select("anchor", F.ceil(F.greatest("homes", F.lit(1)) / CELL).alias("rows"), F.ceil(F.col("copies") / CELL).alias("columns")))
    grid = placed.join(crowded, "anchor", "left").select("anchor", "print", "home", *(
        F.coalesce(c, F.lit(1)).alias(c) for c in ("rows", "columns")))
    place, every = lambda n: F.pmod(F.xxhash64("print"), F.col(n)), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    as_home = grid.where("home").select("anchor", place("rows").alias("row"), every("columns").alias("column"), "print", "home")
    as_copy = grid.select("anchor", every("rows").alias("row"), place("columns").alias("column"), "print", F.lit(False).alias("home"))
    cells = as_home.union(as_copy).select(F.xxhash64("anchor", "row", "column").alias("cell"), "print", "home")
    return cells.repartition("cell").sortWithinPartitions("cell", F.desc("home")).mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links of at most ``max_bits`` bits
    reach, itself included.

    Texts without words, missing ones among them, have fingerprint zero and
    link like any other.  Equal fingerprints are compared once, whatever their
    number.  A missing doc_id belongs to its group but never names it."""
    def begin() -> Callable[[list[bytes]], list[pa.Array]]:
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    rows = materialise(map_texts(documents, begin, "print long").select("document.doc_id", "print"), "fingerprints")
    distinct = materialise(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(close_fingerprints(distinct.select("print"), max_bits))
    members = materialise(distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")), "fingerprints")
    first = materialise(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprints")
    classes = members.join(first, "root").select("print", "component_id")
    return rows.join(materialise(classes, "fingerprints"), "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def grouped_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents by near-equal word shingles."""
    return near_duplicate_groups(read_documents(spark, base))
