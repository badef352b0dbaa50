"""Atomic publishing of a set of tables as a versioned snapshot.

A job's output folder contains numbered versions. Each version has one Parquet folder per table and a manifest
that is written last::

    report/v000002/rating_histogram/part-....parquet
    report/v000002/_manifest.json

Readers use the latest version that has a manifest. A rerun therefore supersedes the previous output without
deleting anything, and a job that fails midway leaves the last complete output readable. An output folder supports
only one writer at a time.

A version always represents full tables. To avoid rewriting them, it may store only the changed rows and list its
base versions in ``builds_on``; :meth:`Snapshot.table` merges these layers on read.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfit.concurrency import map_concurrently
from starfit.sources import files

MANIFEST = "_manifest.json"
# A reader may still be scanning a recent version when a new one is published.
RETAINED_VERSIONS = 5
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Snapshot:
    """A complete version of an output, with its tables and the metadata that the writer recorded in ``info``."""

    spark: SparkSession
    path: str
    schemas: dict[str, dict]
    info: dict[str, Any]
    builds_on: Sequence[str] = ()
    keys: Sequence[str] = ()

    def table(self, name: str) -> DataFrame:
        """Read a table, merging all of its layers."""
        return merge_layers(self.layers(name), self.keys)

    @property
    def version(self) -> str:
        """The version's folder name. Unlike the path, it does not change when the output folder is moved."""
        return self.path.rpartition("/")[2]

    @property
    def layer_paths(self) -> list[str]:
        """The paths of the versions that store this snapshot's rows, oldest first and ending with its own."""
        return [
            *(
                f"{self.path.rpartition('/')[0]}/{base_version}"
                for base_version in self.builds_on
            ),
            self.path,
        ]

    def layers(self, name: str) -> list[DataFrame]:
        """Read a table's layers, returning one DataFrame for each path in :attr:`layer_paths`."""
        schema = StructType.fromJson(self.schemas[name])
        reader = self.spark.read.schema(schema)
        return [
            reader.parquet(f"{path}/{name}").select(*schema.names)
            for path in self.layer_paths
        ]


def merge_layers(layers: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Union the layers, dropping rows whose ``keys`` appear in a later layer. Without keys, keep all rows."""
    filtered_layers = list(layers)
    for index in range(len(layers) - 1 if keys else 0):
        newer_keys_df = reduce(
            DataFrame.union, (layer.select(*keys) for layer in layers[index + 1 :])
        )
        filtered_layers[index] = layers[index].join(
            newer_keys_df, list(keys), "left_anti"
        )
    return reduce(DataFrame.unionByName, reversed(filtered_layers))


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = (
        _VERSION_PATTERN.fullmatch(name)
        for name in files.list_entry_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:06d}"


def publish_snapshot(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    info: Mapping[str, Any] | None = None,
    partition_by: Mapping[str, str] | None = None,
    builds_on: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> Snapshot:
    """Write ``tables`` as the next version of ``folder``.

    ``info`` is stored in the manifest as JSON. ``partition_by`` maps a table name to its partition column.
    ``builds_on`` lists the paths of base versions in ``folder``, oldest first. Their rows remain in the tables
    unless a later layer has rows with the same ``keys``.
    """
    path = _version_path(
        folder, max(_list_version_numbers(spark, folder), default=0) + 1
    )
    files.create_folder(spark, path)

    def write_table(name: str) -> None:
        # Local DataFrames, such as parameter tables, are small, and writing a single file preserves their row order.
        df = tables[name].coalesce(1) if tables[name].isLocal() else tables[name]
        df.write.parquet(f"{path}/{name}", partitionBy=(partition_by or {}).get(name))

    map_concurrently(spark, write_table, tables)
    manifest = {
        "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
        "info": dict(info or {}),
        "builds_on": [base_path.rpartition("/")[2] for base_path in builds_on],
        "keys": list(keys),
    }
    files.write_text_atomically(
        spark, f"{path}/{MANIFEST}", json.dumps(manifest, indent=1)
    )
    return Snapshot(spark, path, **manifest)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Open the complete snapshot at ``path``, which need not be the latest."""
    return Snapshot(
        spark, path, **json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
    )


def _iter_complete_snapshots(spark: SparkSession, folder: str) -> Iterator[Snapshot]:
    """Iterate over the complete snapshots in ``folder``, newest first."""
    paths = (
        _version_path(folder, number)
        for number in reversed(_list_version_numbers(spark, folder))
    )
    return (
        open_snapshot(spark, path)
        for path in paths
        if files.exists(spark, f"{path}/{MANIFEST}")
    )


def find_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest complete snapshot in ``folder``, or ``None`` if there is none."""
    return next(_iter_complete_snapshots(spark, folder), None)


def find_expired_versions(
    spark: SparkSession, folder: str, keep: int = RETAINED_VERSIONS
) -> list[str]:
    """Return the paths of the versions that can be deleted without breaking the latest ``keep`` complete snapshots.

    Only the manifests are read. A version whose write may still be in progress is never listed.
    """
    if keep < 1:
        raise ValueError("at least the newest version must be kept")
    retained = {
        path
        for snapshot in islice(_iter_complete_snapshots(spark, folder), keep)
        for path in snapshot.layer_paths
    }
    paths = [
        _version_path(folder, number) for number in _list_version_numbers(spark, folder)
    ]
    last_retained_index = max(
        (index for index, path in enumerate(paths) if path in retained), default=0
    )
    return [path for path in paths[:last_retained_index] if path not in retained]


def open_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open the latest complete snapshot in ``folder``. Raises ``FileNotFoundError`` if there is none."""
    snapshot = find_latest_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"{folder} holds no completely written output")
    return snapshot


def find_finished(spark: SparkSession, folder: str, made_from: Any) -> Snapshot | None:
    """Return the latest complete snapshot if its ``info["made_from"]`` matches ``made_from``, otherwise ``None``."""
    snapshot = find_latest_snapshot(spark, folder)
    return (
        snapshot if snapshot and snapshot.info.get("made_from") == made_from else None
    )


def open_finished(spark: SparkSession, folder: str, made_from: Any) -> Snapshot:
    """Like :func:`find_finished`, but raises ``FileNotFoundError`` if the output is missing or stale."""
    snapshot = open_latest_snapshot(spark, folder)
    if snapshot.info.get("made_from") != made_from:
        raise FileNotFoundError(
            f"{snapshot.path} is stale: an earlier run made it from other inputs or settings"
        )
    return snapshot
