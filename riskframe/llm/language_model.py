"""Hidden Markov language model: exact log probabilities of whole texts.

Hidden states emit word classes: each of the most frequent words is a class of
its own, every other word belongs to the class of its ending.  Within a class a
word has the share of its corpus count, and unseen words share what a
Good-Turing estimate leaves them.  So the table of states stays small while the
word counts, which grow with the corpus, stay distributed.

Baum-Welch training runs over all training texts: tasks sum expected counts,
Spark adds them up, and only the sums come back.  Scoring runs the scaled
forward recursion over each whole text.  A smoothed unigram score is given for
comparison.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import fold, materialise, read_documents, text_bytes

STATES, ROUNDS = 8, 6
#: Words with a class of their own; classes of word endings; words whose counts every task has at hand.
CLASS_WORDS, ENDINGS, NEAR_WORDS = 4_096, 2_048, 60_000
CLASSES = CLASS_WORDS + ENDINGS
#: Training cuts texts into stretches of this many tokens, and takes about so many tokens at once.
STRETCH, CHUNK = 512, 400_000
SEED_TEXTS = 400
ADD = 0.1
#: The token that ends a text; no word is empty.
END = b""
_HELD_WORDS = 400_000


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) over all texts, A-Z lower-cased, each text closed by ``END``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(text.lower().split())
                found[END] += 1
                if len(found) > _HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return documents.select(text_bytes().alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return CLASS_WORDS + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """Corpus totals and the most frequent words, with for each its count,
    class and log10 probability within the class."""

    tokens: int
    size: int
    words: dict[bytes, int]
    count: np.ndarray
    word_class: np.ndarray
    within: np.ndarray


def _most_frequent(counts: DataFrame, number: int) -> list:
    """The ``number`` most frequent words.  A coarse histogram of the counts
    first leaves out words that can't be among them, as Spark sends the top rows
    of every partition to the driver."""
    size = F.floor(F.log2("n") * 16)
    left = number
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # at most 16 rows for each doubling
        left -= r["count"]
        if left <= 0:
            counts = counts.where(size >= r["size"])
            break
    return counts.orderBy(F.desc("n"), "word").limit(number).collect()


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and per class of endings the log10 of what known words
    share (``known``, to add to a count's log10) and of an unseen word (``unseen``)."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("size")).first()
    near = _most_frequent(counts, NEAR_WORDS)
    words = {bytes(r.word): k for k, r in enumerate(near)}
    count = np.array([r.n for r in near], float)
    word_class = np.array([k if k < CLASS_WORDS else _ending(w) for w, k in words.items()], np.int64)
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in list(words)[:CLASS_WORDS]], "word binary")), "word", "left_anti")
    ending = F.col("word").substr(-3, 3)
    classes = rare.groupBy((CLASS_WORDS + F.crc32(ending) % ENDINGS).alias("class")).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect()  # at most ENDINGS rows
    mass, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in classes:
        mass[r["class"]], once[r["class"]] = r["n"], r["once"]
    unseen = (once + 1) / (mass + once + 1)  # 1 where no word is known, and below 1 elsewhere
    known = np.log10(np.where(mass > 0, (1 - unseen) / np.maximum(mass, 1), 1.0), where=mass > 0, out=np.zeros(CLASSES))
    within = np.where(word_class < CLASS_WORDS, 0.0, known[word_class] + np.log10(count)) if len(near) else count
    table = counts.sparkSession.createDataFrame([(k, float(known[k]), float(np.log10(unseen[k]))) for k in range(CLASS_WORDS, CLASSES)], "class long, known double, unseen double")
    return Vocabulary(total.tokens or 0, total["size"], words, count, word_class, within), table


def _coded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: a unique key, its classes in order, and what the frequent
    words add to its scores; the other words with their number in ``rest``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, number = shared.value, TaskContext.get().partitionId() << 33
        floor = np.log10(v.tokens + ADD * (v.size + 1))
        base = np.log10(v.count + ADD) - floor
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = text.lower().split()
                words.append(END)
                places = np.fromiter(map(v.words.get, words, repeat(-1)), np.int64, len(words))
                near, classes = places >= 0, np.empty(len(words), np.uint16)
                seen = places[near]
                classes[near] = v.word_class[seen]
                others = [w for w in words if w not in v.words]
                classes[~near] = [_ending(w) for w in others]
                rows.append((number, classes.tobytes(), len(words), len(seen), base[seen].sum(), v.within[seen].sum(), list(Counter(others).items())))
                number += 1
            columns = list(zip(*rows)) or [()] * 7
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("training"), *map(pa.array, columns, types)], [
                "doc_id", "training", "key", "classes", "n_tokens", "n_near", "base", "within", "rest"])

    return documents.select("doc_id", "training", text_bytes().alias("text")).mapInArrow(code, (
        "doc_id long, training boolean, key long, classes binary, n_tokens long, n_near long, base double, within double, rest map<binary,int>"))


@dataclass
class StateModel:
    """Probabilities of the first state, of the next state, and of each class (rows) in each state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _grid(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts by falling length: their order, where each step's classes start in
    one array that holds them step by step, and that array."""
    length = np.array([len(t) for t in texts])
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    starts = np.append(0, np.cumsum(active))
    steps = np.empty(starts[-1], np.int64)
    for lane, text in enumerate(order):
        steps[starts[:length[text]] + lane] = texts[text]
    return order, starts, steps


def log10_likelihood(texts: list[np.ndarray], model: StateModel) -> np.ndarray:
    """Scaled forward recursion over each whole text, side by side."""
    order, starts, steps = _grid(texts)
    total, state = np.zeros(len(texts)), np.broadcast_to(model.first, (len(texts), len(model.first)))
    for t in range(len(starts) - 1):
        n = starts[t + 1] - starts[t]
        state = state[:n] if t == 0 else state[:n] @ model.move
        state = state * model.emit[steps[starts[t]:starts[t + 1]]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(texts))
    out[order] = total
    return out


def expected_counts(texts: list[np.ndarray], model: StateModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions of the texts under the model."""
    _, starts, steps = _grid(texts)
    emit = model.emit[steps]
    ahead, scales = np.empty_like(emit), np.empty(len(steps))
    for t in range(len(starts) - 1):
        a, b = starts[t], starts[t + 1]
        state = (model.first if t == 0 else ahead[starts[t - 1]:starts[t - 1] + b - a] @ model.move) * emit[a:b]
        scales[a:b] = state.sum(1)
        ahead[a:b] = state / scales[a:b, None]
    moves, behind = np.zeros_like(model.move), np.ones((0, len(model.first)))
    for t in range(len(starts) - 2, -1, -1):
        a, b = starts[t], starts[t + 1]
        here = np.ones((b - a, len(model.first)))
        if len(behind):  # what the next step's texts say of this step's states
            n = len(behind)
            moves += ahead[a:a + n].T @ behind
            here[:n] = behind @ model.move.T
        if t:
            behind = here * emit[a:b] / scales[a:b, None]
        ahead[a:b] *= here
    counts = np.stack([np.bincount(steps, s, len(model.emit)) for s in ahead.T], 1)
    return ahead[:starts[1]].sum(0), moves * model.move, counts


def _seeded(histograms: np.ndarray, share: np.ndarray) -> StateModel:
    """A first model whose states take after groups of unlike texts."""
    points = np.sqrt(histograms / np.maximum(histograms.sum(1, keepdims=True), 1))
    centres = points[:1]
    while 0 < len(centres) < STATES:
        centres = np.vstack([centres, points[np.argmin((points @ centres.T).max(1))]])
    emit = np.repeat(share[:, None], STATES, 1)
    for _ in range(5 if len(points) else 0):
        nearest = np.argmax(points @ centres.T, 1)
        sums = np.stack([histograms[nearest == k].sum(0) for k in range(STATES)])
        emit = (sums / np.maximum(sums.sum(1, keepdims=True), 1)).T * 0.8 + share[:, None] * 0.2
        centres = np.sqrt(emit.T)
    emit = emit / emit.sum(0)
    return StateModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1)), emit)


def _seed_texts(texts: DataFrame) -> list[bytes]:
    """Beginnings of up to ``SEED_TEXTS`` distinct texts, chosen by hash.  Only
    about twice as many are sorted, whatever the size of the corpus."""
    hashed = texts.select(F.xxhash64("classes").alias("hash"), F.substring("classes", 1, 2 * STRETCH).alias("begin"))
    distinct = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    if distinct > 2 * SEED_TEXTS:
        hashed = hashed.where(F.col("hash") < int(2**64 * (2 * SEED_TEXTS / distinct)) - 2**63)
    chosen = hashed.groupBy("hash").agg(F.min("begin").alias("begin")).orderBy("hash").limit(SEED_TEXTS)
    return [bytes(r.begin) for r in chosen.collect()]


def train_states(coded: DataFrame, rounds: int = ROUNDS) -> StateModel:
    """Baum-Welch over the ``classes`` of all rows.  A sample of texts only
    seeds the states; every round sums expected counts over every row."""
    texts = coded.select("classes")
    seeds = _seed_texts(texts)
    histograms = np.array([np.bincount(np.frombuffer(begin, np.uint16), minlength=CLASSES) for begin in seeds], float).reshape(len(seeds), CLASSES)
    share = histograms.sum(0) + ADD
    model = _seeded(histograms, share / share.sum())
    names = [f"s{k}" for k in range(STATES)]

    for _ in range(rounds):
        shared = coded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows up to CLASSES are emissions, then come the moves and the first states.
            total = np.zeros((CLASSES + STATES + 1, STATES))
            held: list[np.ndarray] = []

            def add() -> None:
                first, moves, emissions = expected_counts(held, shared.value)
                total[:CLASSES] += emissions
                total[CLASSES:-1] += moves
                total[-1] += first
                held.clear()

            size = 0
            for batch in batches:
                for data in batch.column(0).to_pylist():
                    classes = np.frombuffer(data, np.uint16)
                    for k in range(0, len(classes), STRETCH):
                        held.append(classes[k:k + STRETCH])
                        size += len(held[-1])
                        if size > CHUNK:
                            add()
                            size = 0
            if held:
                add()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

        sums = texts.mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for r in sums.collect():  # one row per class and state
            total[r.row] = r[1:]
        share = total[:CLASSES].sum(1) + ADD
        emit = total[:CLASSES] + 20 * (share / share.sum())[:, None]
        move, first = total[CLASSES:-1] + 1 / STATES, total[-1] + 1 / STATES
        model = StateModel(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text by models of the rows where ``training`` is true.

    Returns doc_id, training, n_tokens (with the end), n_known (tokens that
    occur in training), train_tokens, base_score (log10 under a smoothed
    unigram model) and score (log10 under the hidden Markov model).  Missing
    texts are empty: only their end is scored.  Repeated rows score alike."""
    spark = documents.sparkSession
    counts = materialise(word_counts(documents.where("training")), "word-counts")
    vocabulary, endings = _vocabulary(counts)
    coded = materialise(_coded(documents, vocabulary), "coded-texts")
    shared = spark.sparkContext.broadcast(train_states(coded.where("training")))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(c, np.uint16) for c in batch.column("classes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(log10_likelihood(texts, shared.value))], [*batch.schema.names[1:], "score"])

    scored = coded.select("classes", "key", "doc_id", "training", "n_tokens", "n_near", "base", "within").mapInArrow(forward, (
        "key long, doc_id long, training boolean, n_tokens long, n_near long, base double, within double, score double"))
    floor = float(np.log10(vocabulary.tokens + ADD * (vocabulary.size + 1)))
    rest = (coded.select("key", F.explode("rest").alias("word", "times")).join(counts, "word", "left")
            .withColumn("class", CLASS_WORDS + F.crc32(F.col("word").substr(-3, 3)) % ENDINGS).join(F.broadcast(endings), "class")
            .groupBy("key").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rest_known"),
                                F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + ADD) - floor)).alias("rest_base"),
                                F.sum(F.col("times") * F.coalesce(F.log10("n") + F.col("known"), F.col("unseen"))).alias("rest_within")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rest, "key", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_near") + zero("rest_known")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rest_base")).alias("base_score"), (F.col("score") + F.col("within") + zero("rest_within")).alias("score"))


def documents_with_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents by models of those outside the held-out fold."""
    documents = read_documents(spark, base).select("doc_id", "text", (fold(10) != 0).alias("training"))
    return score_texts(documents).withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
