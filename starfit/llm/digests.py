"""Lowercase hex SHA-256 digests for comparing large results between runs."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    length,
    lit,
    sha2,
    shiftright,
    substring,
    to_json,
)

from starfit.llm.expressions import let, extract_words

_CHUNK_BITS = 10


def sha256(text: Column) -> Column:
    """Hash the UTF-8 bytes of ``text``, treating null as an empty string."""
    return sha2(coalesce(text, lit("")), 256)


def words_sha256(text: Column) -> Column:
    """Hash the words of ``text`` joined by single spaces."""
    return sha256(array_join(extract_words(text), " "))


def int_array_sha256(numbers: Column) -> Column:
    """Hash an integer array as comma-separated values. Serializing to JSON avoids allocating a string per element."""
    return let(
        to_json(numbers).cast("binary"),
        lambda json: sha2(substring(json, 2, length(json) - 2), 256),
    )


def id_list_digests(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return each ``group_col`` value with the ``sha256`` of its ``id_col`` values, sorted and comma-separated.

    Full id lists are never held in memory. Tasks serialize chunks of adjacent ids in parallel. Hashing is sequential,
    so each group's chunks are then ordered by a sort that can spill to disk and streamed through a single hasher.
    """

    def hash_chunks(batches):
        current_key, hasher = None, None
        for batch in batches:
            digests, key_type = {}, batch["group"].type
            for key, chunks in groupby(
                zip(batch["group"].to_pylist(), batch["ids"]), itemgetter(0)
            ):
                if hasher and key != current_key:
                    digests[current_key], hasher = hasher.hexdigest(), None
                for _, ids in chunks:
                    if hasher:
                        hasher.update(b"," + ids.as_py())
                    else:
                        current_key = key
                        hasher = hashlib.sha256(ids.as_py())
            yield _digest_batch(digests, key_type)
        if hasher:
            yield _digest_batch({current_key: hasher.hexdigest()}, key_type)

    chunks = (
        df.select(df[group_col].alias("group"), df[id_col].cast("long").alias("id"))
        .groupBy("group", shiftright("id", _CHUNK_BITS).alias("piece"))
        .agg(
            expr(
                "BINARY(array_join(CAST(sort_array(collect_list(id)) AS array<string>), ',')) AS ids"
            )
        )
    )
    sorted_chunks = chunks.repartition("group").sortWithinPartitions("group", "piece")
    schema = f"group {df.schema[group_col].dataType.simpleString()}, sha256 string"
    return sorted_chunks.mapInArrow(hash_chunks, schema).withColumnRenamed(
        "group", group_col
    )


def _digest_batch(digests: dict, key_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": pa.array(digests, key_type),
            "sha256": pa.array(digests.values(), pa.string()),
        }
    )
