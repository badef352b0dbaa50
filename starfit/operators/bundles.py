"""Pack rows into compressed Arrow bundles for shuffles whose output is processed in Arrow.

Spark's shuffle format is row-based and uses at least eight bytes per field. A *bundle* is a single binary value that
stores a task's rows for one block in columnar format. It is about half the size and needs no conversion on read.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starfit.functions.arrays import downcast_unsigned

_MAX_BUFFERED_ROWS = 1 << 19
_BUNDLES_SCHEMA = "block int, bundle binary"


def pack_bundles(
    df: DataFrame, partitioner: Callable[[pa.Table], np.ndarray] | None = None
) -> DataFrame:
    """Pack ``df`` into ``block`` and ``bundle`` columns. Block IDs must be small non-negative integers.

    :param partitioner: returns the block ID of each row in an Arrow table. If omitted, ``df`` needs a ``block`` column.
    """
    columns = df.drop("block").columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            blocks = downcast_unsigned(
                partitioner(table) if partitioner else table["block"].to_numpy()
            )
            table, sizes = table.select(columns).take(
                np.argsort(blocks, kind="stable")
            ), np.bincount(blocks)
            offsets, nonempty_blocks = np.cumsum(sizes) - sizes, np.flatnonzero(
                sizes
            ).astype(np.int32)
            bundles = [
                _serialize_compressed(table.slice(offsets[block], sizes[block]))
                for block in nonempty_blocks
            ]
            yield pa.record_batch(
                {"block": nonempty_blocks, "bundle": pa.array(bundles, pa.binary())}
            )

    return df.mapInArrow(pack_batches, _BUNDLES_SCHEMA)


def pack_replicated_bundles(df: DataFrame) -> DataFrame:
    """Like :func:`pack_bundles`, but replicate each row to block ``64 * word + bit`` for every set bit in ``bits``.

    Each row is converted to Arrow only once, regardless of how many blocks it is replicated to.
    """
    columns = df.drop("word", "bits").columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            words = table["word"].to_numpy()
            bitmasks = table["bits"].to_numpy()
            table = table.select(columns).combine_chunks()
            for word in np.unique(words):
                word_indices = np.flatnonzero(words == word)
                word_bitmasks = bitmasks[word_indices]
                for bit in range(64):
                    if len(
                        row_indices := word_indices[(word_bitmasks >> bit) & 1 == 1]
                    ):
                        block = np.int32([64 * word + bit])
                        bundle = _serialize_compressed(table.take(row_indices))
                        yield pa.record_batch(
                            {"block": block, "bundle": pa.array([bundle], pa.binary())}
                        )

    return df.mapInArrow(pack_batches, _BUNDLES_SCHEMA)


def unpack_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialize one or more bundles into a single Arrow table, without the ``block`` column."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(bundle.as_py(), options=options)
        for bundle in bundles["bundle"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()


@contextmanager
def batches_cut_by_count(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only in this thread's jobs, for packing and unpacking bundles.

    Otherwise Spark recomputes the batch size in bytes after every row, which costs several times more than converting
    a narrow row. A byte limit set on the session still applies, as does the default if there is no row limit.
    """
    sc = spark.sparkContext
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = sc.getLocalProperty(config_key)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0:
        sc.setLocalProperty(config_key, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(config_key, previous_value)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into non-empty tables of bounded size."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _MAX_BUFFERED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
