"""Streaming jobs over the request log and the lookup requests.

Both read an append-only Parquet folder as a stream and write through
``foreachBatch`` into per-batch folders named by the micro-batch id, using
overwrite: a batch replayed after a failure rewrites the same folder, so
together with the checkpoint every input row lands exactly once.  Readers
take, per key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.plans.monitoring import DECISION_THRESHOLD, LOG_COLUMNS, lookups, validate_requests
from riskframe.session import scratch_path
from riskframe.sources.tables import read_table, table_path

# Rows may arrive this much later than the newest event time seen so far
# and still be counted in their own hour.
LATE_ARRIVAL = "24 hours"


def stream_reader(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.  A table stored as one
    file is read from its folder with a file-name filter, since a file
    stream source watches a directory."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def hourly_metrics_stream(stream: DataFrame, lateness: str = LATE_ARRIVAL) -> DataFrame:
    """Hourly request, success, latency and default-share state, kept until
    the watermark passes the hour (late rows update their own hour)."""
    found = F.col("found")
    is_default = found & (F.col("proba_class_1") >= DECISION_THRESHOLD)
    tz = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    # The log holds wall-clock times; the watermark needs an instant, so use
    # the instant whose UTC wall clock is the logged time (hours then align).
    event = F.to_utc_timestamp(F.col("requested_at").cast("timestamp"), tz)
    hour = F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz")
    return (stream.withColumn("_event", event).withWatermark("_event", lateness)
            .groupBy(F.window("_event", "1 hour").alias("w"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(found).alias("found_requests"),
                 F.avg("inference_time_ms").alias("mean_ms"),
                 F.max("inference_time_ms").alias("max_ms"),
                 F.count_if(is_default).alias("_defaults"))
            .select("hour", "requests", "found_requests", "mean_ms", "max_ms",
                    F.when(F.col("found_requests") > 0, F.col("_defaults") / F.col("found_requests"))
                    .alias("default_share")))


def run_hourly_metrics(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       schema=None, max_files: int | None = None, lateness: str = LATE_ARRIVAL) -> None:
    """Process every file now in ``source`` and stop; a later call with the
    same ``checkpoint`` resumes where this one ended."""
    schema = schema or spark.read.parquet(source).schema
    agg = hourly_metrics_stream(stream_reader(spark, source, schema, max_files), lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """The current value of every hour: its row from the latest batch."""
    rows = spark.read.parquet(sink)
    latest = F.max(F.struct("batch_id", "requests", "found_requests", "mean_ms", "max_ms", "default_share"))
    return rows.groupBy("hour").agg(latest.alias("r")).select(
        "hour", "r.requests", "r.found_requests", "r.mean_ms", "r.max_ms", "r.default_share")


def run_score_lookup(spark: SparkSession, source: str, predictions: DataFrame, out: str, checkpoint: str,
                     schema=None, max_files: int | None = None) -> None:
    """Validate arriving lookups, join them to the stored scores, and write
    per micro-batch: served results, request-log rows (valid requests only)
    and quarantined invalid texts."""
    schema = schema or spark.read.parquet(source).schema
    stream = stream_reader(spark, source, schema, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        served = lookups(batch, predictions).withColumn("batch_id", F.lit(batch_id))
        served.write.mode("overwrite").parquet(_batch_dir(f"{out}/results", batch_id))
        served.select(*LOG_COLUMNS).write.mode("overwrite").parquet(_batch_dir(f"{out}/prediction_logs", batch_id))
        bad = validate_requests(batch).where(~F.col("valid"))
        bad.select("request_id", "sk_id_text", "reason", F.lit(batch_id).alias("batch_id")) \
            .write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_score_lookup(spark: SparkSession, out: str) -> DataFrame:
    """Served results, one row per request id (the latest batch wins if a
    request was ever written twice)."""
    rows = spark.read.parquet(f"{out}/results")
    w = Window.partitionBy("request_id").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select("request_id", "user_id", "username", "sk_id_curr", "inference_time_ms", "found",
                    "proba_class_1", "predicted_class", "requested_at"))


# ---------------------------------------------------------------- jobs

def stream_request_metrics(spark: SparkSession, base: str, sink: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    work = scratch_path(spark, "stream_request_metrics")
    sink, checkpoint = sink or f"{work}/sink", checkpoint or f"{work}/checkpoint"
    source = table_path(base, "prediction_logs")
    run_hourly_metrics(spark, source, sink, checkpoint)
    return read_hourly_metrics(spark, sink)


def stream_score_lookup(spark: SparkSession, base: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    work = scratch_path(spark, "stream_score_lookup")
    out, checkpoint = out or f"{work}/out", checkpoint or f"{work}/checkpoint"
    run_score_lookup(spark, table_path(base, "lookup_requests"), read_table(spark, base, "predictions"),
                     out, checkpoint)
    return read_score_lookup(spark, out)
