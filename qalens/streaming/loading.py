"""The idempotent test-result load, fed by export files that arrive over time.

Each micro-batch (a slice of arriving files) goes through the same checks, batch derivation
and keep-first rule as the batch load, then an anti join against the stored table drops keys
that are stored already, including keys appended by earlier slices. That anti join also makes
a replayed micro-batch harmless: after a crash between the append and the checkpoint commit,
the replay finds its rows stored and writes nothing, so the final table never depends on
where the stream was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from qalens.plans.loading import append_new_tests
from qalens.schemas import TEST_EXPORTS


def start_stream_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading export files from ``source`` (folder or glob) into the stored table ``target``."""
    exports = spark.readStream.schema(TEST_EXPORTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def load_slice(batch: DataFrame, epoch_id: int) -> None:
        append_new_tests(batch.sparkSession, batch, target)

    writer = exports.writeStream.foreachBatch(load_slice).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
