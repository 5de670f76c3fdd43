"""Quality classifier: a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one per text feature and one per chosen
pair of features, so each table can be read and plotted.  Boosting visits the
features in turn and adds a shallow tree on that feature alone to its table;
then it does the same for the pairs that explain most of what is left.  A text
is scored by adding the table entries of its bins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import fold, map_texts, read_documents

#: Labelled texts that a fit takes at most, chosen by the hash of their id.
SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, RIDGE = 150, 60, 0.1, 5.0
#: A text is good from this score on.
THRESHOLD = 0.3

FEATURES = ("log_words", "word_length", "longest_word", "upper_share", "digit_share", "symbol_share", "stop_share", "comma_share",
            "high_byte_share", "distinct_words", "top_word_share", "repeated_pairs", "repeated_lines", "line_words", "capital_words")
_UPPER, _DIGITS, _SPACE = bytes(range(65, 91)), b"0123456789", b" \t\n\x0b\x0c\r"
_SYMBOLS, _HIGH = b"#*$%&|<>!=_{}[]~^\\/@+", bytes(range(128, 256))


def text_features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES``; all zero for a text without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    share = lambda characters: (size - len(text.translate(None, characters))) / size
    counts, lines = Counter(words), [line for line in text.split(b"\n") if line.strip()]
    return (np.log(n), (size - size * share(_SPACE)) / n, np.log(max(map(len, words))), share(_UPPER), share(_DIGITS), share(_SYMBOLS),
            share(b".!?") * size / n, share(b",;:") * size / n, share(_HIGH), np.log(len(counts)) / np.log(n + 1), max(counts.values()) / n,
            1 - len(set(zip(words, words[1:]))) / max(1, n - 1), 1 - len(set(lines)) / len(lines), np.log(n / len(lines)),
            sum(w[:1].isupper() for w in words) / n)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per bin of the best tree with one cut, and one more in each half."""
    def value(g: float, h: float) -> float:
        return g / (h + RIDGE)

    def cut(begin: int, end: int) -> int:
        g, h = np.cumsum(gradient[begin:end]), np.cumsum(weight[begin:end])
        gain = g ** 2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE)
        return begin + int(np.argmax(gain)) + 1

    out, middle = np.zeros(len(gradient)), cut(0, len(gradient))
    for begin, end in ((0, middle), (middle, len(gradient))):
        if begin < end:
            for a, b in ((begin, k := cut(begin, end)), (k, end)):
                out[a:b] = value(gradient[a:b].sum(), weight[a:b].sum())
    return out


def _cross_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell of the best single cut along both axes, and its gain."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(s: np.ndarray) -> tuple[np.ndarray, ...]:
        low = s[:-1, :-1]
        return low, s[:-1, -1:] - low, s[-1:, :-1] - low, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low

    gains = sum(a ** 2 / (b + RIDGE) for a, b in zip(quarters(g), quarters(h)))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [a[i, j] / (b[i, j] + RIDGE) for a, b in zip(quarters(g), quarters(h))]
    out = np.empty(gradient.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gains[i, j])


@dataclass
class AdditiveModel:
    """Bin edges, the table of each feature, and the tables of the pairs."""

    intercept: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row is good."""
        total = np.full(len(features), self.intercept)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, features[:, f], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[a], features[:, a], "right"), np.searchsorted(self.coarse[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting.  With rows of one kind only, or none, the model
    is the smoothed share of good rows."""
    count = features.shape[1]
    cuts = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in features.T] if len(features) else [np.empty(0)] * count
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, coarse, np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(good)) < 2:
        return model
    fine = [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T)]
    total = np.full(len(good), model.intercept)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f, b in enumerate(fine):
            g, h = pull()
            step = RATE * _shallow_tree(np.bincount(b, g, BINS), np.bincount(b, h, BINS))
            model.tables[f] += step
            total += step[b]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, features.T)]
    cells = {(a, b): rough[a] * PAIR_BINS + rough[b] for a, b in combinations(range(count), 2)}
    g, h = pull()
    fit = lambda c: _cross_cut(*(np.bincount(c, x, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for x in (g, h)))
    model.pairs = sorted(cells, key=lambda p: -fit(cells[p])[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            g, h = pull()
            step = RATE * fit(cells[pair])[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def _feature_rows(texts: list[bytes]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most ``sample`` labelled
    documents.  Labels without an id or value are left out; a document with
    several labels counts once for each."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` short rows
    begin = lambda: lambda batch: [pa.array(_feature_rows(batch).tolist(), pa.list_(pa.float64()))]
    rows = map_texts(texts, begin, "features array<double>", ("quality", "doc_id")).orderBy("document").limit(2 * sample).collect()
    return fit_additive_model(np.array([r.features for r in rows], float).reshape(len(rows), len(FEATURES)), np.array([r.document.quality for r in rows], float))


def score_quality(documents: DataFrame, model: AdditiveModel, carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns in the struct ``document``, score (0 to 1) and
    predicted (1 from ``THRESHOLD`` on).  Missing texts score as empty ones."""
    def begin() -> Callable[[list[bytes]], list[pa.Array]]:
        return lambda texts: [pa.array(model.score(_feature_rows(texts)))]

    return map_texts(documents, begin, "score double", carry).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents by a model of the labels outside the held-out fold."""
    documents = read_documents(spark, base)
    model = train_quality_model(documents, spark.read.parquet(f"{base}/labels.parquet").where(fold(5) > 0))
    return score_quality(documents, model).select("document.doc_id", (fold(5, "document.doc_id") == 0).alias("held_out"), "score", "predicted")
