"""Quality rules from tokeniser fertility.

How a public vocabulary splits a text shows how far it is from ordinary prose:
characters per token, the share of tokens that fall back to single bytes, and
the entropy of the token distribution.  What is ordinary depends on the
language and on the length, so the corpus itself gives the band of each
measure for each language and length class, and texts outside are rejected.
Copies count once there, so that a frequent text can't narrow a band.
A few plain rules on words reject texts that need no vocabulary to judge.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import TokenCache, map_texts, materialise, read_documents, vocabulary_path

_SPACE, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
#: Width of the repeated word windows.
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: A band reaches this many interquartile ranges, and the measure's slack, beyond the quartiles.
REACH = 3.0
SLACK = {"chars_per_token": 0.2, "byte_share": 0.02, "entropy": 0.3}
#: A language and length class with fewer distinct texts takes its band from a wider group.
MIN_GROUP = 30
#: How many length classes to either side each wider group of a language takes in; then come all its texts, then the corpus.
NEIGHBOURS = (0, 1, 3)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that the text has twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(counts := Counter(windows)) == len(windows):
        return 0
    total, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + WINDOW - max(at, end)
            end = at + WINDOW
    return total


def _measure(vocabulary: str) -> Callable[[], Callable[[list[bytes]], list[pa.Array]]]:
    def begin() -> Callable[[list[bytes]], list[pa.Array]]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([pieces.is_byte(k) for k in range(pieces.vocab_size())])
        cache = TokenCache(lambda fresh: pieces.encode([w.decode() for w in fresh], num_threads=1))

        def row(text: bytes) -> tuple:
            words = text.split()
            chars = len(text.translate(None, _SPACE).decode())
            lines = [line for line in text.split(b"\n") if line.strip()]
            ids, _ = cache.encode(words)
            n = len(ids)
            counts = np.bincount(ids)
            counts = counts[counts > 0]
            return (len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                    repeated_words(words), n, chars / n if n else 0.0, float(is_byte[ids].mean()) if n else 0.0,
                    float(np.log2(n) - (counts * np.log2(counts)).sum() / n) if n else 0.0)

        types = [pa.int64()] * 6 + [pa.float64()] * 3
        return lambda texts: [pa.array(c, t) for c, t in zip(zip(*map(row, texts)), types)] if texts else [pa.array([], t) for t in types]

    return begin


def _bands(measured: DataFrame) -> DataFrame:
    """Quartiles of each measure for every language and length class, from the
    narrowest group around it that has ``MIN_GROUP`` distinct texts, or else
    from the corpus, whatever its size."""
    group = lambda level, lang, length: F.struct(F.lit(level).alias("level"), lang.alias("lang"), length.cast("long").alias("length"))
    lang, length, every = F.col("lang"), F.col("length_class"), F.lit(-1)
    whole = [group(len(NEIGHBOURS), lang, every), group(len(NEIGHBOURS) + 1, F.lit(""), every)]
    joined = [group(level, lang, length + k) for level, reach in enumerate(NEIGHBOURS) for k in range(-reach, reach + 1)]
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_band") for m in SLACK]
    distinct = measured.select("lang", "length_class", "text_key", *SLACK).distinct()
    groups = materialise(distinct.select(F.explode(F.array(*joined, *whole)).alias("group"), *SLACK)
                         .groupBy("group").agg(F.count("*").alias("members"), *quartiles), "fertility")
    usable = groups.where((F.col("members") >= MIN_GROUP) | (F.col("group.level") == len(NEIGHBOURS) + 1))
    own = [group(level, lang, length) for level in range(len(NEIGHBOURS))]
    classes = measured.select("lang", "length_class").distinct().withColumn("group", F.explode(F.array(*own, *whole)))
    return classes.join(F.broadcast(usable), "group").groupBy("lang", "length_class").agg(
        *(F.min_by(f"{m}_band", "group.level").alias(f"{m}_band") for m in SLACK))


def fertility_verdicts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: the word counts, the three measures, base_failed, and kept.

    ``vocabulary`` is a sentencepiece model with byte fallback.  A missing text
    has no words and fails; a missing language is a group of its own.  Each row
    is judged alone, so repeated rows get equal verdicts."""
    rows = documents.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_key"))
    measured = materialise(map_texts(rows, _measure(vocabulary), (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
        "chars_per_token double, byte_share double, entropy double"), ("doc_id", "lang", "text_key")).select("document.*", "*").drop("document")
        .withColumn("lang", F.coalesce("lang", F.lit("")))
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))), "fertility")
    outside = F.lit(False)  # of the bands there are at most some twenty per language, so they are broadcast
    for measure, slack in SLACK.items():
        low, high = F.col(f"{measure}_band")[0], F.col(f"{measure}_band")[1]
        reach = REACH * (high - low) + slack
        outside |= F.coalesce(~F.col(measure).between(low - reach, high + reach), F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(F.broadcast(_bands(measured)), ["lang", "length_class"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~outside).alias("kept"), "chars_per_token", "byte_share", "entropy")


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Judge all documents by the fertility of a public vocabulary with byte fallback."""
    return fertility_verdicts(read_documents(spark, base), vocabulary_path("piece_bpe_32k.model"))
