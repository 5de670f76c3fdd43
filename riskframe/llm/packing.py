"""Pack documents, in order, into token sequences of bounded length.

Documents are laid end to end in ascending doc_id order and the run of tokens
is cut into windows of at most ``max_tokens``.  Dynamic programming picks the
cuts: a window costs its padding plus a penalty where it ends inside a
document or inside a sentence.  The best predecessor of a cut is the minimum
over a sliding window of earlier cuts, which a monotone queue keeps, so the
time is linear in the number of possible cuts.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.common import WHITE, encode_texts, library_cache, read_documents, vocabulary_path

MAX_TOKENS = 4096
#: Cost, in tokens of padding, of ending a window inside a document or a sentence.
SPLIT_DOCUMENT, SPLIT_SENTENCE = 8, 40
#: Cuts are settled each time this many windows have come in.
HORIZON = 64
END_ID = 2
_WORD = re.compile(f"[^{WHITE}]+")
_STOPS = tuple(".!?…。！？")


def choose_cuts(places: np.ndarray, penalties: np.ndarray, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Places at which to cut a run of tokens, the last place included.

    ``places`` ascend, lie at most ``max_tokens`` apart (from 0 on) and end
    with the run's length.  The sum of each window's padding (``max_tokens``
    less its length) and the penalty at its end is least; the final window's
    padding doesn't count, as the run may go on.  Of equal choices the longest
    windows win."""
    place, penalty = places.tolist(), penalties.tolist()
    # best[k]: least cost of all windows up to cut k; queue: candidates by rising best + place.
    cost, back = [], []
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])
    last = len(place) - 1
    for k, at in enumerate(place):
        while queue[0][1] < at - max_tokens:
            queue.popleft()
        if k == last:
            least = min(queue, key=lambda c: (c[0] - c[1], c[1]))
            back.append(least[2])
            break
        value, _, index = queue[0]
        value += max_tokens - at + penalty[k]
        cost.append(value)
        back.append(index)
        value += at
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, at, k))
    cuts, k = [], last
    while k >= 0:
        cuts.append(place[k])
        k = back[k]
    return cuts[::-1]


def binary_parts(length: int) -> list[int]:
    """Lengths, each a power of two, that sum to ``length``: such sequences need no padding."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class _Run:
    """Tokens that wait for their windows, with their documents and possible cuts."""

    def __init__(self, shard: int, max_tokens: int) -> None:
        self.sequence, self.max_tokens = shard << 33, max_tokens
        self.ids: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.penalties: list[np.ndarray] = []
        self.documents: list[list] = []  # doc_id, its ids before those held, ids held, all its ids
        self.length = 0

    def add(self, doc_id: int | None, done: int, ids: np.ndarray, ends: np.ndarray, total: int) -> None:
        """``ends``: places in ``ids`` after which a sentence ends."""
        n = len(ids)
        places = ends[ends < n]
        grid = np.arange(self.max_tokens // 16, n, self.max_tokens // 16)  # for sentences longer than a window
        all_places = np.concatenate([places, grid, [n]])
        all_penalties = np.concatenate([np.full(len(places), SPLIT_DOCUMENT), np.full(len(grid), SPLIT_SENTENCE),
                                        [0 if done + n == total else SPLIT_SENTENCE]])
        order = np.lexsort((all_penalties, all_places))
        all_places, all_penalties = all_places[order], all_penalties[order]
        new = np.append(True, all_places[1:] != all_places[:-1])
        self.places.append(all_places[new] + self.length)
        self.penalties.append(all_penalties[new])
        self.ids.append(ids)
        self.documents.append([doc_id, done, n, total])
        self.length += n

    def close(self, final: bool) -> Iterator[tuple]:
        """Pieces of all windows but the last, which stays; with ``final`` also
        of that one, cut into lengths that need no padding."""
        places, penalties, ids = (np.concatenate(x) for x in (self.places, self.penalties, self.ids))
        cuts = choose_cuts(places, penalties, self.max_tokens)
        if final:
            begin = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = (begin + np.cumsum(binary_parts(cuts[-1] - begin))).tolist()
        else:
            cuts.pop()
        data, k, at, begin = ids.astype("<u4").tobytes(), 0, 0, 0
        for cut in cuts:
            begin = at
            while at < cut:
                doc = self.documents[k]
                n = min(doc[2], cut - at)
                yield (doc[0], doc[1], n, zlib.crc32(data[4 * at:4 * (at + n)]), doc[3], self.sequence, at - begin)
                doc[1], doc[2], at = doc[1] + n, doc[2] - n, at + n
                k += not doc[2]
            self.sequence += 1
        self.documents = self.documents[k:]
        self.ids, self.length = [ids[at:]], self.length - at
        keep = places > at
        self.places, self.penalties = [places[keep] - at], [penalties[keep]]


def pack_documents(documents: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence: doc_id, start (its ids in
    earlier pieces), length, ids_crc32, doc_tokens, sequence_id and offset.

    Every id lies in one piece; a missing or empty text has only its end id.
    Equal doc_ids are ordered by text, missing ones come first.  Ranges of
    doc_ids are packed side by side; each ends with up to 12 short sequences
    whose lengths are powers of two, so that it leaves no padding.  Memory in
    a task is bounded by one text and ``HORIZON`` windows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, run = library_cache(vocabulary), _Run(TaskContext.get().partitionId(), max_tokens)
        horizon = HORIZON * max_tokens

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            if found := list(zip(*pieces)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], [
                    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, (words, ids, counts) in zip(batch.column(0).to_pylist(), encode_texts(cache, _WORD.findall, batch.column(1).to_pylist())):
                ids = np.append(ids, np.uint32(end_id))
                stops = np.fromiter((w.endswith(_STOPS) for w in words), bool, len(words))
                ends = np.cumsum(counts)[stops]
                for done in range(0, len(ids), horizon):
                    run.add(doc_id, done, ids[done:done + horizon], ends[(ends > done) & (ends <= done + horizon)] - done, len(ids))
                    if run.length >= horizon:
                        yield from rows(run.close(final=False))
        if run.length:
            yield from rows(run.close(final=True))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, base), vocabulary_path("word_bpe_49k.json"))
