"""Words that a text repeats over and over: periodic runs, found and collapsed.

A run with period q repeats its first q words at least four times.  Catchers
watch for it: each takes a completed block of a power of two words, at least as
long as the period, and compares the words that follow with the block's
beginning.  Each appended word advances that comparison.  When the block comes
back after d words, the text holds a square with period d, which grows to both
sides until the period breaks.  Squares of one run merge, and a catcher that
would only report a known run is left out.

Inside a run every word was seen at most q words before.  So catchers are only
kept where words recur that soon for long enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import map_texts

#: A run has at least so many words, and at least so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

Run = tuple[int, int, int]


def _next_square(words: list[int], start: int, size: int, end: int) -> int:
    """After how many words, ``size`` at most, the block at ``start`` comes back; 0 if it doesn't."""
    borders, matched = [0], 0
    for i in range(start + 1, end):
        word = words[i]
        while matched and word != words[start + matched]:
            matched = borders[matched - 1]
        if word == words[start + matched]:
            matched += 1
        if i + 1 - matched - start > size:
            return 0
        if matched == size:
            return i + 1 - size - start
        borders.append(matched)
    return 0


def _catch(words: list[int], size: int, begin: int, end: int, known: np.ndarray, runs: set[Run]) -> None:
    """Report the runs with a period above half of ``size`` and up to ``size``
    between ``begin`` and ``end``.  ``known`` tells up to where squares that
    start at a word are covered by reported ones."""
    step = max(1, size // 2)
    start = -(-begin // step) * step
    while start + size < end:
        if known[start] >= start + size:
            start = (int(known[start]) - size) // step * step + step
            continue
        if period := _next_square(words, start, size, end):
            first, stop = start, start + period
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            known[first:stop] = np.maximum(known[first:stop], stop - period)
            if stop - first >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.add((first, stop - first, period))
        start += step


def find_runs(words: list[bytes]) -> list[Run]:
    """Start, length and period of all runs, by start and then period.  A run
    is as long as its smallest period holds."""
    count, last, since = len(words), {}, []
    for i, word in enumerate(words):
        since.append(i - last.get(word, -count))
        last[word] = i
    gap = np.array(since)
    runs: set[Run] = set()
    numbers, known, far, size = None, None, np.arange(count), 1
    while 2 * size < count:
        far = far[gap[far] > size]  # words that no run of this size has after its first period
        begins, ends = np.append(0, far + 1), np.append(far, count)
        least = max((MIN_PERIODS - 1) * (size // 2 + 1), MIN_WORDS - size)
        for k in np.flatnonzero(ends - begins >= least):
            if numbers is None:
                number = {word: k for k, word in enumerate(last)}
                numbers, known = [number[word] for word in words], np.zeros(count, np.int64)
            _catch(numbers, size, max(0, int(begins[k]) - size), int(ends[k]), known, runs)
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run has after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, its runs (start, length and period in words, from
    0) and the text ``collapsed``, in which each run is left with its first
    period.  Words are separated by ASCII white space, and by one space in
    ``collapsed``.  Missing and empty texts have no runs and collapse to ''."""
    def begin() -> Callable[[list[bytes]], list[pa.Array]]:
        def work(texts: list[bytes]) -> list[pa.Array]:
            split = [text.split() for text in texts]
            runs = [find_runs(words) for words in split]
            fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            return [pa.array(rows, pa.list_(pa.struct(fields))), pa.array([b" ".join(collapse(*x)) for x in zip(split, runs)], pa.binary())]

        return work

    found = map_texts(documents, begin, "runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.select("document.doc_id", "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, start, length, period and
    1000 * length / period of the longest (the first of equal ones), and
    hashes of the list of runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(documents).select("doc_id", "runs", longest.alias("longest"), F.sha2("collapsed", 256).alias("collapsed_sha256"), F.sha2(lines, 256).alias("runs_sha256"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), *(
        F.expr(e) for e in ("-longest.start as start", "longest.length as length", "-longest.period as period",
                            "(1000 * longest.length) div -longest.period as exponent_milli")), "runs_sha256", "collapsed_sha256")
