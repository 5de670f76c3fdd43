"""Turn raw documents into packed training sequences.

Each stage is a function (spark, docs, base) -> DataFrame that reads what the
stage before it kept; ``base`` is the folder of the ``labels`` and
``benchmark`` tables.  ``run`` applies all stages, writing the documents to the
shared checkpoint folder between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import materialise, read_documents, vocabulary_path
from riskframe.llm.decontamination import find_benchmark_passages
from riskframe.llm.near_duplicates import near_duplicate_groups
from riskframe.llm.packing import pack_documents
from riskframe.llm.personal_data import find_personal_data, masked_text
from riskframe.llm.quality import score_quality, train_quality_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_quality(docs, model, docs.columns).where("predicted = 1").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest
    doc_id; of several texts of the group with that id, the one whose hash is
    smallest.  Rows with one doc_id but different texts don't replace each
    other.  Rows without a doc_id can't be told apart and stay."""
    text_key = F.xxhash64("text").alias("_text_key")
    row_key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_key))
    first = near_duplicate_groups(docs.select(row_key.alias("doc_id"), "text")).where("doc_id = component_id").select("doc_id.*").distinct()
    order = Window.partitionBy("doc_id", "_text_key").orderBy(F.xxhash64(*docs.columns))
    kept = (docs.select("*", text_key).join(first, ["doc_id", "_text_key"], "left_semi")
            .withColumn("_row", F.row_number().over(order)).where("_row = 1").select(docs.columns))
    return kept.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a ``benchmark`` item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"), docs.columns)
    return found.where("n_hit = 0").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data and secrets by their kind in brackets; ``n_chars``
    follows the new text.  Missing texts stay missing."""
    found = find_personal_data(docs)
    text = F.when(F.col("text").isNotNull(), masked_text(F.col("_text"), F.col("_spans")))
    masked = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lay the documents out in token sequences for training."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table in ``base``."""
    docs = read_documents(spark, base)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, base), "corpus-stage")
    return docs
