"""How much the sources of a language differ in their words, and in which.

The divergence of two sources adds up over all terms of the language.  Most
terms are missing from one of the two or from both, and what such a term adds
depends on one count only.  So every pair starts from the value it would have
if no term were shared, and only shared terms are corrected: each source goes
through its terms in a term-major index and adds the corrections to one dense
accumulator over all other sources.  Pairs of postings are never written out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import materialise, read_documents, text_bytes

#: A term counts in a language from this many documents on.
MIN_DOCUMENTS = 10
#: Shares of terms are whole numbers in this unit, counted with PSEUDO more occurrences.
UNIT, PSEUDO = 1_000_000_000, 2
TOP_TERMS = 10
#: Entries that a task counts before it hands them on.
HELD_TERMS = 500_000

#: Letters A to Z in lower case; everything else in ASCII separates terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that have it, by language and
    source; a row without a term tells that the source occurs."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, documents) in found.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (len(count) + 1)), pa.array([source] * (len(count) + 1)), pa.array([*count, None], pa.binary()),
                pa.array([*count.values(), 0], pa.int64()), pa.array([*(documents[t] for t in count), 0], pa.int64())],
                ["lang", "source", "term", "count", "documents"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(_TERM_BYTES).split()
            count, documents = found[lang, source]
            count.update(terms)
            documents.update(set(terms))
        if sum(len(count) for count, _ in found.values()) > HELD_TERMS:
            yield from hand_on()
    yield from hand_on()


def _share(count: str, total: str) -> Column:
    """A count's share of ``total`` in whole units, at least 1; null if the total is 0."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + {PSEUDO})) div nullif({total}, 0)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _correct_shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each source and each other one, what their shared terms add beyond
    the start value.  Each row has the postings of one term."""
    for batch in batches:
        postings = batch.column(0)
        size = np.diff(postings.offsets.to_numpy())
        group, share, base = (c.to_numpy() for c in postings.flatten().flatten())
        if not len(group):
            continue
        groups, peer = np.unique(group, return_inverse=True)
        first = np.cumsum(size) - size
        term = np.repeat(np.arange(len(size)), size)
        by_group = np.argsort(peer, kind="stable")
        for own, mine in enumerate(np.split(by_group, np.cumsum(np.bincount(peer))[:-1])):
            length = size[term[mine]]
            where = np.repeat(first[term[mine]] - np.cumsum(length) + length, length) + np.arange(length.sum())
            p, q, p0, q0 = np.repeat(share[mine], length), share[where], base[mine[0]], base[where]
            total = np.zeros(len(groups), np.int64)
            np.add.at(total, peer[where], _divergence(p, q) - _divergence(p, q0) - _divergence(p0, q) + _divergence(p0, q0))
            total[own] = 0
            others = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), groups[own])), pa.array(groups[others]), pa.array(total[others])], ["a", "b", "value"])


def _kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Counts of the terms that enough documents of a language have, by source,
    with the language's own count; and a row without a term per source."""
    or_empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = documents.select(or_empty("lang"), or_empty("source"), text_bytes().alias("text"))
    found = rows.mapInArrow(_count_terms, "lang string, source string, term binary, count long, documents long")
    counts = (found.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    same_term = Window.partitionBy("lang", "term")
    return (counts.select("lang", "term", "source", "count", F.sum("count").over(same_term).alias("in_lang"),
                          F.sum("documents").over(same_term).alias("documents"), (F.min("source").over(same_term) == F.col("source")).alias("is_first"))
            .where(f"term is null or documents >= {min_documents}").drop("documents"))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their terms, which are runs of
    letters and other characters beyond ASCII, with A to Z in lower case.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language with its divergence, the most different first.
    Part ``term`` has the ``top`` terms that the source uses more than its
    language does.  Only terms in at least ``min_documents`` documents of the
    language count.  All values are exact whole numbers.  Missing text, lang
    and source count as empty ones; a source without terms is compared too.

    The postings of one term, at most one per source, are held together.
    """
    kept = materialise(_kept_terms(documents, min_documents), "source-terms")
    terms = kept.where("term is not null")
    languages = terms.groupBy("lang").agg(F.count_if("is_first").alias("terms"), F.sum("count").alias("lang_count"))
    sources = kept.groupBy("lang", "source").agg(F.sum("count").alias("count")).join(languages, "lang", "left").na.fill(0)
    sources = materialise(sources.select(
        F.monotonically_increasing_id().alias("id"), "lang", "source", "terms", F.expr(f"count + {PSEUDO} * terms").alias("total"),
        F.expr(f"lang_count + {PSEUDO} * terms").alias("lang_total")).withColumn("base", _share("0", "total")), "sources")
    postings = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "id", "base", _share("count", "total").alias("share"), _share("in_lang", "lang_total").alias("lang_share"))

    other = sources.select("lang", F.col("id").alias("b"), F.col("base").alias("other_base"))
    start = (sources.join(other, "lang").where("id != b")
             .select(F.col("id").alias("a"), "b", F.coalesce(F.col("terms") * _difference("base", "other_base"), F.lit(0)).alias("value")))
    # Sources have few different counts, so terms of one share are taken together.
    alone = (postings.groupBy("lang", "id", "base", "share").agg(F.count("*").alias("n")).join(other, "lang").where("id != b")
             .groupBy("id", "b").agg(F.sum(F.col("n") * (_difference("share", "other_base") - _difference("base", "other_base"))).alias("value"))
             .select(F.inline(F.expr("array(named_struct('a', id, 'b', b, 'value', value), named_struct('a', b, 'b', id, 'value', value))"))))
    shared = (postings.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "share", "base")).alias("postings")).select("postings")
              .mapInArrow(_correct_shared_terms, "a long, b long, value long"))
    names = sources.select("id", "lang", "source")
    pairs = (start.union(alone).union(shared).groupBy("a", "b").agg(F.sum("value").alias("value"))
             .join(names.withColumnRenamed("id", "a"), "a").join(names.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    typical = postings.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("share", "lang_share").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(typical.select("*", rank).where(F.col("rank") <= top))


def divergence_report(spark: SparkSession, base: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(read_documents(spark, base))
