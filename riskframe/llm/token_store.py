"""Compressed token-id store: static range asymmetric numeral system (rANS).

Each frequency table is shared by a group of up to ``GROUP`` blocks.  A block
codes up to ``BLOCK`` ids over ``LANES`` interleaved coder states, so encoding
and decoding advance all lanes with one vector operation.  Given its table, each
block decodes without any other, carries a checksum of its ids and, every
``CHECKPOINT`` steps, the coder states and stream position from which decoding
can start inside the block.

A store is a Parquet table, written by Spark so that lost tasks are repeated
safely, with one row per group: shard, group, tokens and frequencies (4-byte
little-endian integers; the frequencies sum to ``2**SCALE_BITS``), and
``blocks``, each with n_tokens, lanes, states (at each checkpoint, 8-byte
little-endian per lane), positions (stream word of each checkpoint), stream
(4-byte words), ids_crc32, and ``pieces``: per document with ids in the block its
doc_id, first id in the shard, ids here and ids that follow in later blocks.

Shards are ranges of ascending doc_id; shard, group and block order is corpus
order.  Every text is encoded once, in the task that writes it, so neither the
driver nor a task holds more than one group and one text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskframe.llm.common import WHITE, encode_texts, library_cache, read_documents, vocabulary_path
from riskframe.session import scratch_path

SCALE_BITS = 20
LANES = 512
BLOCK = 1 << 18
GROUP = 8
CHECKPOINT = 256
END_ID = 2
_LOW = np.uint64(1 << 31)
#: White space opens a chunk: no token of a byte-level vocabulary spans the place before it.
_CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

_PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("after", pa.int64())])
_BLOCK = pa.struct([("n_tokens", pa.int32()), ("lanes", pa.int32()), ("states", pa.binary()), ("positions", pa.list_(pa.int32())),
                    ("stream", pa.binary()), ("ids_crc32", pa.int64()), ("pieces", pa.list_(_PIECE))])
_GROUPS = pa.schema([("shard", pa.int32()), ("group", pa.int32()), ("tokens", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_STORE = from_arrow_schema(_GROUPS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Integer frequencies that sum to ``2**SCALE_BITS``, at least 1 for every
    token that occurs.  Raises ValueError for more tokens than that sum."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if np.count_nonzero(counts) > size:
        raise ValueError("more distinct tokens than the frequency table can hold")
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (size / total)), 0).astype(np.int64)
    excess = int(scaled.sum()) - size
    order = np.argsort(-scaled, kind="stable")
    while excess:  # take from, or give to, the most frequent tokens
        room = scaled[order] - 1 if excess > 0 else np.maximum(scaled[order], 1)
        step = np.minimum(room, np.maximum(1, room * abs(excess) // max(1, int(room.sum()))))
        step = np.where(np.cumsum(step) <= abs(excess), step, 0) if room.sum() else step
        if not step.any():
            step[0] = min(abs(excess), int(room[0]))
        scaled[order] -= np.sign(excess) * step
        excess = int(scaled.sum()) - size
    return scaled


def encode_block(ids: np.ndarray, frequency: np.ndarray, start: np.ndarray, lanes: int) -> tuple[bytes, list[int], bytes]:
    """Coder states at each checkpoint, their stream positions, and the stream."""
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words: list[np.ndarray] = []
    saved: list[tuple[np.ndarray, int]] = []
    written = 0
    shift, up = np.uint64(SCALE_BITS), np.uint64(32)
    for step in range(steps - 1, -1, -1):
        token = ids[step * lanes:(step + 1) * lanes]
        n = len(token)
        f, x = frequency[token], state[:n]
        full = x >= (f << np.uint64(63 - SCALE_BITS))
        out = x[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        x = np.where(full, x >> up, x)
        high = x // f
        state[:n] = (high << shift) + (x - high * f) + start[token]
        if step % CHECKPOINT == 0:
            saved.append((state.copy(), written))
    stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return (b"".join(s.astype("<u8").tobytes() for s, _ in reversed(saved)), [written - w for _, w in reversed(saved)],
            stream.astype("<u4").tobytes())


def decode_block(states: bytes, positions: list[int], stream: bytes, n_tokens: int, lanes: int, frequency: np.ndarray,
                 start: np.ndarray, symbol: np.ndarray, first: int = 0) -> np.ndarray:
    """Ids of a block from its checkpoint number ``first`` on."""
    words = np.frombuffer(stream, "<u4").astype(np.uint64)
    state = np.frombuffer(states, "<u8").reshape(-1, lanes)[first].astype(np.uint64)
    at, mask, shift, up = positions[first], np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
    begin = first * CHECKPOINT * lanes
    ids = np.empty(n_tokens - begin, np.uint32)
    for place in range(0, len(ids), lanes):
        n = min(lanes, len(ids) - place)
        x = state[:n]
        slot = x & mask
        token = symbol[slot]
        ids[place:place + n] = token
        x = frequency[token] * (x >> shift) + slot - start[token]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << up) | words[at:at + len(low)]
        at += len(low)
        state[:n] = x
    return ids


def _crc_tables() -> np.ndarray:
    """Column k of row p: what 2**p zero bytes after it turn bit k of a crc32 into."""
    def times(m: list[int], v: int) -> int:
        r, k = 0, 0
        while v:
            r ^= m[k] if v & 1 else 0
            v, k = v >> 1, k + 1
        return r

    bit = [0xEDB88320] + [1 << k for k in range(31)]
    for _ in range(3):
        bit = [times(bit, v) for v in bit]
    rows = []
    for _ in range(44):
        rows.append(bit)
        bit = [times(bit, v) for v in bit]
    return np.array(rows, np.int64)


_ZEROS = _crc_tables()


def shifted_crc32(crc: int, following: int) -> int:
    """The part that a piece with this crc32 has in the crc32 of a whole that
    goes on for ``following`` bytes: the whole's crc32 is the xor of the parts."""
    p = 0
    while following:
        if following & 1:
            crc = int(np.bitwise_xor.reduce(_ZEROS[p][[k for k in range(32) if crc >> k & 1]], initial=0))
        following, p = following >> 1, p + 1
    return crc


def _coded_group(blocks: list[tuple[np.ndarray, list[dict]]]) -> dict:
    """The frequency table of some blocks' ids, and the blocks coded with it."""
    counts = np.bincount(np.concatenate([ids for ids, _ in blocks]))
    frequency = scaled_frequencies(counts)
    tokens, table = np.flatnonzero(frequency), frequency.astype(np.uint64)
    start = np.cumsum(table) - table
    coded = []
    for ids, pieces in blocks:
        lanes = max(1, min(LANES, len(ids) // 64))
        states, positions, stream = encode_block(ids, table, start, lanes)
        coded.append({"n_tokens": len(ids), "lanes": lanes, "states": states, "positions": positions, "stream": stream,
                      "ids_crc32": zlib.crc32(ids.astype("<u4")), "pieces": pieces})
    return {"tokens": tokens.astype("<u4").tobytes(), "frequencies": frequency[tokens].astype("<u4").tobytes(), "blocks": coded}


def decoded_blocks(group: dict) -> Iterator[tuple[bytes, list[dict]]]:
    """The ids of each block of a group as little-endian unsigned 32-bit
    integers, and its pieces.  Raises ValueError where a checksum differs."""
    tokens, shares = (np.frombuffer(group[name], "<u4").astype(np.int64) for name in ("tokens", "frequencies"))
    frequency = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
    frequency[tokens] = shares
    start = np.cumsum(frequency) - frequency
    symbol = np.repeat(tokens.astype(np.uint32), shares)
    for number, b in enumerate(group["blocks"]):
        ids = decode_block(b["states"], b["positions"], b["stream"], b["n_tokens"], b["lanes"], frequency, start, symbol)
        data = ids.astype("<u4").tobytes()
        if zlib.crc32(data) != b["ids_crc32"]:
            raise ValueError(f"damaged block {number} in group {group['group']} of shard {group['shard']}")
        yield data, b["pieces"]


def write_store(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every whole text, each followed by ``end_id``, in ascending
    doc_id order (equal ids by text, missing ids first), into a store at
    ``path``.  Other columns are ignored; a missing text counts as empty."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, shard = library_cache(vocabulary), TaskContext.get().partitionId()
        blocks: list[tuple[np.ndarray, list[dict]]] = []
        held: list[np.ndarray] = []
        pieces: list[dict] = []
        room, group, begun = BLOCK, 0, 0

        def flush() -> pa.RecordBatch:
            row = {"shard": shard, "group": group, **_coded_group(blocks)}
            blocks.clear()
            return pa.RecordBatch.from_pylist([row], _GROUPS)

        for batch in batches:
            for doc_id, (_, ids, _) in zip(batch.column(0).to_pylist(), encode_texts(cache, _CHUNK.findall, batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                done = 0
                while done < len(ids):
                    part = ids[done:done + room]
                    held.append(part)
                    done += len(part)
                    pieces.append({"doc_id": doc_id, "start": begun, "length": len(part), "after": len(ids) - done})
                    room -= len(part)
                    if not room:
                        blocks.append((np.concatenate(held), pieces))
                        held, pieces, room = [], [], BLOCK
                        if len(blocks) == GROUP:
                            yield flush()
                            group += 1
                begun += len(ids)
        if held:
            blocks.append((np.concatenate(held), pieces))
        if blocks:
            yield flush()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, _STORE).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the decoded blocks: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers).  A block whose ids don't match its checksum
    raises ValueError."""
    groups = spark.read.schema(_STORE).parquet(path)
    sizes, before = [], 0
    lengths = groups.select("shard", F.explode("blocks.n_tokens").alias("n")).groupBy("shard").agg(F.sum("n"))
    for shard, n in sorted(map(tuple, lengths.collect())):  # one row per shard
        sizes.append((shard, before))
        before += n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                group = batch.slice(k, 1).to_pylist()[0]
                out = []
                for data, pieces in decoded_blocks(group):
                    at = 0
                    for p in pieces:
                        crc = zlib.crc32(data[at:at + 4 * p["length"]])
                        out.append((group["shard"], p["doc_id"], p["start"], p["length"], shifted_crc32(crc, 4 * p["after"])))
                        at += 4 * p["length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))], ["shard", "doc_id", "start", "length", "crc"])

    parts = groups.mapInArrow(decode, "shard int, doc_id long, start long, length long, crc long")
    shards = F.broadcast(spark.createDataFrame(sizes, "shard int, before long"))
    return (parts.groupBy("shard", "start").agg(F.min("doc_id").alias("doc_id"), F.sum("length").alias("n_tokens"),
                                                F.bit_xor("crc").alias("ids_crc32"))
            .join(shards, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into a new store below the checkpoint folder and
    report each document's place and checksum as read back from it."""
    path = f"{scratch_path(spark, 'token-store')}/ids"
    write_store(read_documents(spark, base), path, vocabulary_path("byte_bpe_50k.json"))
    return read_store(spark, path)
