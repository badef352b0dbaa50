"""Aggregations of ratings and residuals over epoch-aligned tumbling windows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    least,
    stddev_pop,
    struct,
    when,
)

from starfit.functions.arrays import downcast_unsigned, pack_arrays, unpack
from starfit.functions.times import bucket_start, time_bucket
from starfit.operators.bundles import coalesce_batches
from starfit.operators.moments import MOMENTS, held_out_rmse
from starfit.operators.partitions import get_shuffle_partitions

EIGHT_MINUTES = 480
_MIN_TIME_CHUNK_SECONDS = 1 << 21
_MIN_SPREAD = 1e-12
_WINDOWS_SCHEMA = "grid_index int, n bigint, total double, held_n bigint, held_total double, held_squares double"


def window_start(width: int = EIGHT_MINUTES) -> Column:
    """Return a ``window_start`` column with the start of the window that contains ``ts``."""
    return bucket_start(time_bucket(col("ts"), width), width).alias("window_start")


def window_means(ratings: DataFrame, *by: str, width: int = EIGHT_MINUTES) -> DataFrame:
    """Return the count ``n`` and ``avg_rating`` of each non-empty window, grouped by the ``by`` columns."""
    return ratings.groupBy(*by, window_start(width)).agg(
        count("*").alias("n"), avg("rating").alias("avg_rating")
    )


def window_moments(residuals: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute the moments of every window with held-out rows, for each of ``widths``, indexed by ``grid_index``.

    Each task pre-aggregates its rows per second and packs the results into time chunks of a few weeks. A chunk's size
    is bounded regardless of row volume, and one task aggregates it at all widths, so rows are not replicated per
    width. Each chunk emits the windows that start in it, and overlaps the next chunk so those windows are complete.
    """
    chunk_length = max(_MIN_TIME_CHUNK_SECONDS, 4 * max(widths))
    max_width = max(widths)

    def pack_second_aggregates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            ts, held_out, residual = (column.to_numpy() for column in batch.columns)
            chunk_id, offset = np.divmod(ts, chunk_length)
            overlap_indices = np.flatnonzero(offset < max_width)
            held_out, residual = (
                np.append(column, column[overlap_indices])
                for column in (held_out, residual)
            )
            # Give each chunk a contiguous key range that covers its own seconds followed by its overlap.
            chunk_codes, unique_chunk_ids = pd.factorize(
                np.append(chunk_id, chunk_id[overlap_indices] - 1)
            )
            time_key = chunk_codes * (chunk_length + max_width) + np.append(
                offset, offset[overlap_indices] + chunk_length
            )
            train_residual = residual[~held_out]
            held_residual = residual[held_out]
            packed_chunks = []
            split_sums = (
                _sum_by_key(
                    time_key[~held_out],
                    np.ones(len(train_residual), np.int64),
                    train_residual,
                ),
                _sum_by_key(
                    time_key[held_out],
                    np.ones(len(held_residual), np.int64),
                    held_residual,
                    held_residual * held_residual,
                ),
            )
            for start_key in np.arange(len(unique_chunk_ids)) * (
                chunk_length + max_width
            ):
                arrays = []
                for time_keys, n, *sums in split_sums:
                    chunk_slice = slice(
                        *np.searchsorted(
                            time_keys, [start_key, start_key + chunk_length + max_width]
                        )
                    )
                    arrays += [
                        downcast_unsigned(time_keys[chunk_slice] - start_key),
                        downcast_unsigned(n[chunk_slice]),
                        *(values[chunk_slice] for values in sums),
                    ]
                packed_chunks.append(pack_arrays(*arrays))
            yield pa.record_batch(
                {
                    "stretch": unique_chunk_ids,
                    "seconds": pa.concat_arrays(packed_chunks),
                }
            )

    def aggregate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged_sums = []
        for batch in batches:
            chunk_start = batch["stretch"][0].as_py() * chunk_length
            partial_sums = [
                moments
                for packed in batch["seconds"]
                for moments in _unpack_moments(packed)
            ]
            merged_sums = [
                _sum_by_key(*map(np.concatenate, zip(*merged_sums, *partial_sums)))
            ]
        [(seconds, *columns)] = merged_sums
        for grid_index, width in enumerate(widths):
            window_starts = seconds - (seconds + chunk_start % width) % width
            first_indices = np.flatnonzero(
                np.append(True, window_starts[1:] != window_starts[:-1])
            )
            sums = {
                name: np.add.reduceat(values, first_indices)
                for name, values in zip(MOMENTS, columns)
            }
            starts_in_chunk = (window_starts[first_indices] >= 0) & (
                window_starts[first_indices] < chunk_length
            )
            output_indices = np.flatnonzero(starts_in_chunk & (sums["held_n"] > 0))
            grid_index_col = {
                "grid_index": np.full(len(output_indices), grid_index, "int32")
            }
            yield pa.record_batch(
                grid_index_col
                | {name: values[output_indices] for name, values in sums.items()}
            )

    input_df = residuals.selectExpr(
        "BIGINT(ts) AS ts", "held_out", "DOUBLE(residual) AS residual"
    )
    packed_df = input_df.mapInArrow(
        pack_second_aggregates, "stretch bigint, seconds binary"
    )
    # Packed rows are small but expensive to process, so fix the partition count to stop AQE coalescing by size.
    by_chunk = packed_df.repartition(
        get_shuffle_partitions(packed_df), "stretch"
    ).groupBy("stretch")
    return by_chunk.applyInArrow(aggregate_windows, _WINDOWS_SCHEMA)


def window_agreement(ratings: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Measure how well a window's training mean predicts its ``held_out`` validation ratings, for each ``width``.

    ``correlation`` compares the training and validation means over the ``n_windows`` windows that have both. ``rmse``
    is the error of predicting the window's training mean, falling back to the global training mean if it has none.
    """
    residuals = ratings.withColumnRenamed("rating", "residual")
    windows_df = window_moments(residuals, widths).withColumns(
        {
            "train_mean": expr("try_divide(total, n)"),
            "validation_mean": expr("IF(n > 0, held_total / held_n, NULL)"),
            "mu": ratings.where("NOT held_out").agg(avg("rating")).scalar(),
        }
    )
    stddevs = stddev_pop("train_mean"), stddev_pop("validation_mean")
    correlation = covar_pop("train_mean", "validation_mean") / (stddevs[0] * stddevs[1])
    metrics = struct(
        count("train_mean").alias("n_windows"),
        when(least(*stddevs) > _MIN_SPREAD, correlation).alias("correlation"),
        held_out_rmse("coalesce(train_mean, mu)").alias("rmse"),
    )
    return (
        windows_df.groupBy("grid_index")
        .agg(metrics.alias("measures"))
        .selectExpr(
            "map_from_entries(collect_list((grid_index, measures))) AS by_width"
        )
        .selectExpr(
            "by_width",
            f"posexplode(array({', '.join(map(str, widths))})) AS (grid_index, width)",
        )
        .selectExpr("BIGINT(width) AS width", "by_width[grid_index] AS measures")
        .selectExpr(
            "width",
            "coalesce(measures.n_windows, 0) AS n_windows",
            "measures.correlation",
            "measures.rmse",
        )
    )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct ``keys``, followed by the per-key sums of each of ``columns``."""
    order = np.argsort(keys)
    keys = keys[order]
    first_indices = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return [
        keys[first_indices],
        *(np.add.reduceat(column[order], first_indices) for column in columns),
    ]


def _unpack_moments(packed: pa.BinaryScalar) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the second offsets and all five moments, first for the training rows and then for the held-out rows."""
    arrays = (
        array.astype(np.int64) if array.dtype.kind == "u" else array
        for array in unpack(packed)
    )
    seconds, n, total, held_seconds, held_n, held_total, held_squares = arrays
    yield seconds, n, total, np.zeros_like(n), np.zeros_like(total), np.zeros_like(
        total
    )
    yield held_seconds, np.zeros_like(held_n), np.zeros_like(
        held_total
    ), held_n, held_total, held_squares
