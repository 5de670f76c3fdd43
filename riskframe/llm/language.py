"""Language identification by cross-parsing.

For each language a suffix automaton holds all substrings of a sample of
labelled text.  A new text is cut greedily into the longest phrases that occur
in the sample.  A phrase costs a pointer into a sample of its size, and one of a
single letter what naming a letter costs, which is the same for every language,
so a small sample is no cheaper; the language with the least cost wins.  Many stretches of text
are parsed side by side, one character a step.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import fold, map_texts, read_documents

#: Labelled passages per language, the characters of each, and the letters and gaps kept of them all.
PASSAGES, PASSAGE_CHARS, SAMPLE_CHARS = 60, 2_000, 40_000
#: Characters of a stretch; a phrase ends with its stretch.
STRETCH = 1_024
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter or a mark on one."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)


def letters_and_gaps(text: str) -> np.ndarray:
    """Code points of the lower-cased letters; anything between is one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, 0)
    return points[(points > 0) | np.append(True, points[:-1] > 0)] if len(points) else points


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; -1 where there is none."""
    link, length, moves = [-1], [0], [{}]
    last = 0
    for s in symbols:
        current = len(link)
        link.append(0)
        length.append(length[last] + 1)
        moves.append({})
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = current
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[q] == length[p] + 1:
                link[current] = q
            else:
                clone = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                moves.append(dict(moves[q]))
                link[q] = link[current] = clone
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = clone
                    p = link[p]
        last = current
    table = np.full((len(link), alphabet), -1, np.int32)
    for state, move in enumerate(moves):
        table[state, list(move)] = list(move.values())
    return table


class CrossParser:
    """Counts phrases of texts against each language's sample."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        texts = [letters_and_gaps(samples[language])[:SAMPLE_CHARS] for language in self.languages]
        known = [c for c, _ in Counter(c for t in texts for c in t.tolist()).most_common(254) if c]
        self.other, self.end = len(known) + 1, len(known) + 2
        self.symbol = np.zeros(0x110000, np.uint8)
        self.symbol[_letters()] = self.other
        self.symbol[known] = np.arange(1, len(known) + 1)
        self.width = self.end + 1
        self.tables, self.bits = [], []
        for text in texts:
            table = suffix_automaton(self.symbol[text].tolist(), self.width)
            table[:, self.other] = -1  # a letter that no sample has is a phrase of its own
            table[:, self.end] = np.arange(len(table))  # padding leaves the state as it is
            self.tables.append(np.where(table < 0, -1, table * self.width).ravel())
            self.bits.append(np.log2(len(text) + 2))
        self.letter_bits = np.log2(self.end)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) for each language (columns)."""
        return self._parse(texts)[0]

    def costs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each text (rows) takes for each language (columns)."""
        _, begun, longer = self._parse(texts)
        return longer * np.array(self.bits) + (begun - longer) * self.letter_bits

    def _parse(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases as a plain parse counts them, phrases begun in any stretch,
        and those of them with more than one letter."""
        pieces = [-(-len(t) // STRETCH) for t in texts]
        grid = np.full((sum(pieces), STRETCH), self.end, np.uint8)
        at = 0
        for text, n in zip(texts, pieces):
            grid[at:at + n].reshape(-1)[:len(text)] = self.symbol[text]
            at += n
        length = np.minimum(STRETCH, np.concatenate([len(t) - np.arange(n) * STRETCH for t, n in zip(texts, pieces)] or [np.empty(0, int)]))
        order = np.argsort(-length, kind="stable")
        steps, active = np.ascontiguousarray(grid[order].T), np.searchsorted(-length[order], -np.arange(STRETCH), "left")
        doc = np.repeat(np.arange(len(texts)), pieces)[order]
        out = np.ones((len(texts), len(self.languages)))
        begun, longer = np.zeros_like(out), np.zeros_like(out)
        for k, table in enumerate(self.tables):
            state, count, begins, grown = (np.zeros(len(order), np.int64) for _ in range(4))
            single = np.zeros(len(order), bool)
            start = np.maximum(table[:self.width], 0)
            for symbols, n in zip(steps, active):
                if not n:
                    break
                s = symbols[:n]
                following = table[state[:n] + s]
                stop = following < 0
                count[:n] += stop
                begin = stop | (state[:n] == 0)
                begins[:n] += begin
                grown[:n] += single[:n] & ~begin
                single[:n] = begin
                state[:n] = np.where(stop, start[s], following)
            for total, part in ((out, count), (begun, begins), (longer, grown)):
                total[:, k] += np.bincount(doc, part, len(texts))
        return out, begun, longer

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 for those without a letter."""
        points = [letters_and_gaps(t) for t in texts]
        lettered = np.array([bool(p.any()) for p in points], bool)
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = self.costs(points)
        weight = np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000))
        best = cost.argmin(1)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered)],
                np.where(lettered, weight.max(1) / weight.sum(1), 0.0))


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """Text to learn each value of ``lang`` from: letters of passages anywhere in
    distinct texts, which the hash of the text chooses.  Its size is bounded for
    each language, whatever the number of documents.  A language whose texts
    have no letters has an empty sample."""
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("_order"))
    order = Window.partitionBy("lang").orderBy(F.desc("_lettered"), "_order")
    first = (rows.select("lang", "_order", F.col("text").rlike(r"\p{L}").alias("_lettered")).distinct()
             .withColumn("_rank", F.row_number().over(order)).where(f"_rank <= {PASSAGES}"))
    letters = F.regexp_replace("text", r"[^\p{L}\p{M}]++", " ")
    begin = F.pmod("_order", F.greatest(F.length(letters) - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = (rows.join(F.broadcast(first), ["lang", "_order"]).groupBy("lang", "_rank")
                .agg(F.min(F.substring(letters, begin, F.lit(PASSAGE_CHARS))).alias("passage")))
    found: dict[str, dict[str, None]] = defaultdict(dict)
    for r in passages.orderBy("lang", "_rank").collect():
        found[r.lang][r.passage] = None
    return {language: "\n".join(passages) for language, passages in found.items()}


def identify_languages(documents: DataFrame, samples: dict[str, str]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row.  Missing texts and
    texts without a letter are ``und``; of equal languages the first by name wins."""
    def begin() -> Callable[[list[bytes]], list[pa.Array]]:
        parser = CrossParser(samples)

        def work(texts: list[bytes]) -> list[pa.Array]:
            languages, scores = [], []
            for k in range(0, len(texts), 2_000):
                found, sure = parser.classify([t.decode() for t in texts[k:k + 2_000]])
                languages += found
                scores.append(sure)
            return [pa.array(languages, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]

        return work

    return map_texts(documents, begin, "lang_pred string, score double").select("document.doc_id", "lang_pred", "score")


def documents_with_language(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of all documents from samples outside the held-out fold."""
    documents = read_documents(spark, base)
    samples = language_samples(documents.where(~fold(4).isin(2, -1)))
    return identify_languages(documents, samples).withColumn("held_out", fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score")
