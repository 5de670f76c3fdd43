"""Exact search for the vectors with the highest inner products.

Vectors lie in blocks in a vertical layout, one row of the array per
dimension.  A query adds up its scores over a few dimensions at a time.  What
the other dimensions can still add is bounded by the masses (norms) that both
vectors have left there; candidates that can't reach the best scores any more
are dropped, so later dimensions are read for ever fewer of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Components are turned into the integers floor(SCALE * x), so that scores are exact.
SCALE = 256
NEIGHBOURS = 5
#: Dimensions that are added before the next bound.
STEP = 16
#: Components in a block at most, on average, and blocks that a small table is dealt over.
BLOCK_COMPONENTS, SPREAD, BLOCK_ROWS = 1 << 24, 32, 1024
#: Inner products of vectors whose absolute components add up to less than this are exact in double precision.
_EXACT_NORM = 2.0 ** 26
_LARGEST = 1e300
_LEAST, _MOST = -2 ** 63, 2 ** 63 - 1


def _whole_dot(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products in Python's integers, for components of any size, held in the range of a long."""
    exact = np.array([int(x) for x in query], object) @ np.array([[int(x) for x in row] for row in columns], object).reshape(columns.shape)
    return np.array([min(max(x, _LEAST), _MOST) for x in exact], np.int64)


class VerticalBlock:
    """Candidates with their components stored by dimension, those of most mass first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        large = np.abs(vectors).sum(1) >= _EXACT_NORM
        self.large_ids, self.large = ids[large], vectors[large].T
        self.ids, vectors = ids[~large], vectors[~large]
        self.order = np.argsort(-np.square(vectors).sum(0), kind="stable")
        self.columns = np.ascontiguousarray(vectors.T[self.order])
        mass = np.square(self.columns)
        #: What each candidate has left from each step on.
        self.left = [np.sqrt(mass[k:].sum(0)) for k in range(0, len(mass) + STEP, STEP)]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates but ``own``, ties to smaller ids."""
        if np.abs(query).sum() >= _EXACT_NORM:
            ids, scores = self.ids, _whole_dot(query[self.order], self.columns)
        else:
            ids, scores = self._bounded(own, query[self.order], k)
        if len(self.large_ids):
            ids, scores = np.append(ids, self.large_ids), np.append(scores, _whole_dot(query, self.large))
        ids, scores = ids[ids != own], scores[ids != own]
        best = np.lexsort((ids, ~scores))[:k]  # ~s falls as s rises
        return ids[best], scores[best]

    def _bounded(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        alive = np.flatnonzero(self.ids != own)
        scores, floor = np.zeros(len(alive)), -np.inf
        for step, first in enumerate(range(0, len(query), STEP)):
            rows, part = self.columns[first:first + STEP], query[first:first + STEP]
            scores += (part @ rows)[alive] if 4 * len(alive) > len(self.ids) else part @ rows[:, alive]
            if len(alive) <= k:
                continue
            leaders = alive[np.argpartition(scores, -k)[-k:]]
            floor = max(floor, (query @ self.columns[:, leaders]).min())
            rest = np.sqrt(np.square(query[first + STEP:]).sum()) * self.left[step + 1][alive]
            within = scores + rest * (1 + 1e-9) + 1e-3 >= floor
            alive, scores = alive[within], scores[within]
        return self.ids[alive], np.rint(scores).astype(np.int64)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of scaled whole components, filled up with zeros or cut to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * np.clip(vectors.flatten().to_numpy(zero_copy_only=False).astype(float), -_LARGEST, _LARGEST))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = values[place < width]
    return out


def _search_blocks(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search each block for the queries that follow its candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (0, 1)])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if batch.num_rows else []
            found: list[tuple[int, np.ndarray, np.ndarray]] = []
            for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
                ids, vectors = batch.column(2).slice(begin, end - begin).to_numpy(), batch.column(3).slice(begin, end - begin)
                if keys[0, begin] != number:
                    number, waiting, block = keys[0, begin], [], None
                if not keys[1, begin]:
                    waiting.append((ids, vectors))
                    continue
                if block is None and waiting:
                    width = max(int(np.diff(v.offsets.to_numpy()).max()) for _, v in waiting)
                    block = VerticalBlock(np.concatenate([i for i, _ in waiting]), np.concatenate([_matrix(v, width) for _, v in waiting]))
                    waiting = []
                if block is not None:
                    found += [(own, *block.search(own, q, k)) for own, q in zip(ids, _matrix(vectors, len(block.order)))]
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([own for own, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                    pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                    pa.array(np.concatenate([s for _, _, s in found]), pa.int64())], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` highest inner products of each query among ``vectors``: query_id,
    rank, vec_id and score.  Both tables have vec_id and embedding.

    Vectors that are missing or hold a missing or non-finite component take no
    part, nor do rows without an id.  Rows with the query's own id are no
    candidates.  Of several queries with one id the smallest vector is taken.
    A vector that is shorter than another counts as ending in zeros, and scores
    beyond the range of a long are held at its ends.

    Candidates are dealt over blocks of bounded size, and every block gets all
    queries as a stream, so neither table is ever held whole.
    """
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    columns = F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    vectors, queries = (t.select(*columns).where(usable) for t in (vectors, queries))
    rows, components = vectors.agg(F.count("*"), F.sum(F.size("embedding"))).first()
    blocks = max(1, -(-(components or 0) // BLOCK_COMPONENTS), min(SPREAD, -(-rows // BLOCK_ROWS)))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_query"), "vec_id", "embedding")
    asked = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("is_query"), "vec_id", "embedding")
    found = (dealt.union(asked).repartition("block").sortWithinPartitions("block", "is_query")
             .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_fiftieth(spark: SparkSession, base: str) -> DataFrame:
    """Nearest neighbours, among all ``embeddings``, of those whose id is
    divisible by 50."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
