"""Exactly-once clean copy of the collector attempt log.

The log is read as a file stream with a declared schema. Every slice appends the attempts that the
clean copy lacks, so the copy itself is the memory of what was seen: the stream keeps no state that
grows with the log, late rows count however late they are, and a slice that is delivered or run
again adds only what is missing. A slice reads the clean copy's batches that it touches, no others;
repeated deliveries of an attempt name the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qalens.operators import attempts
from qalens.operators.loading import in_batches_of
from qalens.schemas import COLLECTION_ATTEMPTS
from qalens.session import fresh_path, path_exists

ATTEMPT_COLUMNS = [f.name for f in COLLECTION_ATTEMPTS.fields]


def start_clean_log(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream ``source`` (folder or glob of Parquet files) -> deduplicated ``target``."""
    reader = spark.readStream.schema(COLLECTION_ATTEMPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(source)

    def append_unseen(part: DataFrame, _slice_id: int) -> None:
        seen = in_batches_of(read_clean_log(part.sparkSession, target), part).select(F.col("attempt_id").alias("_seen"))
        unseen = part.dropDuplicates(["attempt_id"]).join(seen, F.col("attempt_id").eqNullSafe(F.col("_seen")), "left_anti")
        unseen.hint("rebalance", "batch_id").write.mode("append").partitionBy("batch_id").parquet(target)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_unseen)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_clean_log(spark: SparkSession, target: str) -> DataFrame:
    """The clean log at ``target``; empty before the first slice."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], COLLECTION_ATTEMPTS)
    return spark.read.schema(COLLECTION_ATTEMPTS).parquet(target).select(*ATTEMPT_COLUMNS)


def clean_log_once(spark: SparkSession, source: str) -> DataFrame:
    """Run the clean-log stream over everything available now and return the clean table."""
    target = fresh_path(spark, "attempts-clean")
    q = start_clean_log(spark, source, target, target + "-checkpoint")
    q.awaitTermination()
    return read_clean_log(spark, target)


def attempt_log_source(tables_dir: str) -> str:
    """Arriving log files of a tables folder: ``collection_attempts*.parquet``."""
    return f"{tables_dir.rstrip('/')}/collection_attempts*.parquet"


def dedup_attempt_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_log_once(spark, attempt_log_source(tables_dir))


def collection_success_from_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch success rates over the clean log produced by the stream."""
    return attempts.collection_success(clean_log_once(spark, attempt_log_source(tables_dir)))
