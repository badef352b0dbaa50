"""A Parquet table maintained by a streaming query, with each micro-batch applied exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.operators.joins import bloom_prefilter
from starfit.sources import files
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import materialize, release_materialized
from starfit.sources.snapshots import (
    Snapshot,
    find_latest_snapshot,
    open_latest_snapshot,
    merge_layers,
    publish_snapshot,
    find_expired_versions,
)

TABLE_NAME = "rows"


class IncrementalTable:
    """A versioned table that holds the result of applying ``combine`` to all rows added so far.

    Each batch publishes a snapshot, and ``open_latest_snapshot(spark, folder).table("rows")`` always returns the full
    table. Rewriting a large table for every batch would be too expensive, so a snapshot stores only the rows for
    changed keys and references earlier layers for the rest. A layer is compacted into the new snapshot once it is at
    most twice the combined size of the newer layers. Both the number of layers per snapshot and the number of times
    a row is rewritten therefore grow logarithmically.

    A running job deletes the expired versions that it wrote. Versions from earlier runs are left to a retention job,
    which can list them with :func:`starfit.sources.snapshots.find_expired_versions`.

    :param combine: merges rows with the same ``keys``. It must be associative and commutative.
        If omitted, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys, self._combine = list(keys), combine

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap a new table from historical rows. If the table already exists, ``history_df`` is not read."""
        self.add_batch(-1, history_df)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Spark may replay the last batch after a failure."""
        snapshot = find_latest_snapshot(self._spark, self._folder)
        return snapshot is not None and snapshot.info["batch_id"] >= batch_id

    def add_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply a micro-batch idempotently. Readers see the previous snapshot until the new one is committed."""
        snapshot = find_latest_snapshot(self._spark, self._folder)
        if snapshot is None:
            self._publish(self._combine(batch_df), batch_id)
        elif snapshot.info["batch_id"] < batch_id:
            self._publish_on_top(snapshot, batch_df, batch_id)

    def compact(self) -> None:
        """Compact all layers into a single plain Parquet snapshot. The stream must not be running."""
        snapshot = open_latest_snapshot(self._spark, self._folder)
        if snapshot.builds_on:
            self._publish(snapshot.table(TABLE_NAME), snapshot.info["batch_id"])

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        snapshot = find_latest_snapshot(self._spark, self._folder)
        return (
            snapshot.table(TABLE_NAME)
            if snapshot
            else create_literal_df(self._spark, [], self._schema)
        )

    def _publish_on_top(
        self, snapshot: Snapshot, batch_df: DataFrame, batch_id: int
    ) -> None:
        sizes = [
            files.get_folder_size(self._spark, f"{path}/{TABLE_NAME}")
            for path in snapshot.layer_paths
        ]
        n_base_layers = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(sizes),
        )
        layers = snapshot.layers(TABLE_NAME)
        base_paths = snapshot.layer_paths[:n_base_layers]
        base_layers = layers[:n_base_layers]
        layers_to_compact = layers[n_base_layers:]
        if not self._keys:
            self._publish(
                merge_layers([*layers_to_compact, batch_df]), batch_id, base_paths
            )
            return
        updates_df = materialize(self._combine(batch_df))
        keys_df = updates_df.select(*self._keys)
        matched_dfs = [
            bloom_prefilter(df, keys_df, self._keys).join(
                keys_df, self._keys, "left_semi"
            )
            for df in base_layers
        ]
        existing_df = merge_layers([*matched_dfs, *layers_to_compact], self._keys)
        self._publish(
            self._combine(updates_df.unionByName(existing_df)), batch_id, base_paths
        )
        release_materialized(updates_df)

    def _publish(
        self, df: DataFrame, batch_id: int, base_paths: Sequence[str] = ()
    ) -> None:
        metadata = {"batch_id": batch_id}
        publish_snapshot(
            self._spark,
            self._folder,
            {TABLE_NAME: df},
            metadata,
            builds_on=base_paths,
            keys=self._keys,
        )
        for expired_path in filter(
            files.is_own_folder, find_expired_versions(self._spark, self._folder)
        ):
            files.remove_created_folder(self._spark, expired_path)


def create_running_totals_table(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
) -> IncrementalTable:
    """Create an incremental table in which every non-key column is a running total."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return IncrementalTable(spark, folder, schema, keys, sum_by_key)
