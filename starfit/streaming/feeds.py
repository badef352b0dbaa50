"""File stream sources and helpers for writing a stream to an incremental table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starfit.sources.scratch import scratch_scope
from starfit.sources.tables import FEED_SCHEMA, REQUESTS_SCHEMA, is_valid_rating
from starfit.streaming.incremental import IncrementalTable

Trigger = Mapping[str, Any]
# Process all available files, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
FILES_PER_BATCH = 1000

# Messages can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str,
    files_per_batch: int,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a streaming DataFrame."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).load(
        folder, file_format, schema
    )


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rating messages from Parquet files. A message may be delivered more than once."""
    return read_file_stream(spark, folder, FEED_SCHEMA, "parquet", files_per_batch)


def watch_requests(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream scoring requests from Parquet files."""
    return read_file_stream(spark, folder, REQUESTS_SCHEMA, "parquet", files_per_batch)


def watch_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``raw_line`` from text files."""
    lines_df = read_file_stream(
        spark, folder, "raw_line string", "text", files_per_batch
    )
    return lines_df.select("_metadata.file_name", "raw_line")


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Return the valid messages deduplicated by ``message_id``, however often or late they are redelivered.

    A message is new if its id is not in the state store. On a stream, ``dropDuplicates`` shuffles all duplicates of a
    message to one task, so each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["message_id"], return_index=True)[1])

    return (
        feed_df.where(is_valid_rating())
        .mapInArrow(deduplicate_batches, feed_df.schema)
        .dropDuplicates(["message_id"])
    )


def start_incremental_query(
    stream_df: DataFrame,
    table: IncrementalTable,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that adds each transformed micro-batch to ``table``, resuming from ``checkpoint_dir``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The table is ahead of the checkpoint. The replayed batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            table.add_batch(batch_id, transform_batch(batch_df, batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _with_default_config(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
