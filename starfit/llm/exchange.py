"""Hash exchange that co-locates equal records across blocks when there are too many to shuffle as individual rows.

Each block sorts its records by hash and sends one packed *message* per hash range. Each *bucket* task evaluates all
records in its range together and responds to each block with the positions of its matching records.

Bucket size is bounded, so the bucket count grows with the data and messages would eventually shrink to one record.
Above :data:`MAX_DIRECT_BUCKETS`, messages are therefore routed in two hops. Each block sends one message to each of
about ``sqrt(n)`` coarse ranges. A *relay* collects about one bucket's worth of messages for one range from a group of
blocks and repartitions them into that range's ``sqrt(n)`` buckets. Responses return through the same relay.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, collect_list, pmod, xxhash64

from starfit.llm.tables import store_bucketed
from starfit.llm.words import counts_to_bounds, strings_to_bytes, concat_ranges
from starfit.operators.partitions import get_shuffle_partitions

MAX_DIRECT_BUCKETS = 1024
MESSAGE_SCHEMA = "range long, sender long, first long, lanes binary, records binary"

_PLACE, _LANE = np.dtype("<i4"), np.dtype("<u2")
_ADDRESS_DTYPE = np.dtype([("block", "<i8"), ("place", _PLACE)])
_RELAY_SCHEMA = "range long, sender long, addresses binary, records binary"
_RESPONSE_SCHEMA = "sender long, found binary"


@dataclass(frozen=True)
class Exchange:
    """Partitioning into ``n_ranges`` hash ranges of ``n_lanes`` buckets each, for records of NumPy dtype ``record``."""

    record: np.dtype
    n_ranges: int
    n_lanes: int

    @classmethod
    def among(
        cls,
        n_buckets: int,
        record_dtype: np.dtype,
        max_direct_buckets: int = MAX_DIRECT_BUCKETS,
    ) -> "Exchange":
        """Create an exchange with at least ``n_buckets`` buckets."""
        n_lanes = (
            1 if n_buckets <= max_direct_buckets else math.ceil(math.sqrt(n_buckets))
        )
        return cls(record_dtype, math.ceil(n_buckets / n_lanes), n_lanes)

    def parcels(
        self, block_id: int, hashes: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a block's records into :data:`MESSAGE_SCHEMA` rows, given their sorted unsigned 64-bit hashes."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(
            self.n_ranges * self.n_lanes
        ) >> np.uint64(32)
        range_ids, lanes = np.divmod(buckets.view(np.int64), self.n_lanes)
        range_ids, bounds = _sorted_key_bounds(range_ids)
        lanes = (
            _pack_binary(lanes.astype(_LANE), bounds)
            if self.n_lanes > 1
            else pa.nulls(len(range_ids), pa.binary())
        )
        columns = [
            range_ids,
            np.full(len(range_ids), block_id),
            bounds[:-1],
            lanes,
            _pack_binary(records, bounds),
        ]
        return pa.record_batch(
            columns, ["range", "sender", "first", "lanes", "records"]
        )

    def relay(self, messages: pa.Table) -> pa.Table:
        """Repartition the messages of one range and block group by bucket, adding a return address to each record."""
        records, bounds = _unpack_binary(messages["records"], self.record)
        addresses = np.empty(len(records), _ADDRESS_DTYPE)
        addresses["block"], addresses["place"] = np.repeat(
            messages["sender"], np.diff(bounds)
        ), _places(messages, bounds)
        lanes = _unpack_binary(messages["lanes"], _LANE)[0]
        first_bucket = messages["range"][0].as_py() * self.n_lanes
        order = np.argsort(lanes, kind="stable")
        lanes, bounds = _sorted_key_bounds(lanes[order].astype(np.int64))
        sender = np.full(len(lanes), messages["group"][0].as_py())
        columns = [
            first_bucket + lanes,
            sender,
            _pack_binary(addresses[order], bounds),
            _pack_binary(records[order], bounds),
        ]
        return pa.table(columns, ["range", "sender", "addresses", "records"])

    def answer(
        self, messages: pa.Table, match_fn: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        """Build one bucket's responses: the addresses (for a relay) or positions (for a block) of matching records."""
        records, bounds = _unpack_binary(messages["records"], self.record)
        addresses = (
            _unpack_binary(messages["addresses"], _ADDRESS_DTYPE)[0]
            if self.n_lanes > 1
            else _places(messages, bounds)
        )
        is_match = match_fn(records)
        bounds = counts_to_bounds(is_match)[bounds]
        responses = pa.table(
            {
                "sender": messages["sender"],
                "found": _pack_binary(addresses[is_match], bounds),
            }
        )
        return responses.filter(np.diff(bounds) > 0)


def exchange_messages(
    messages: DataFrame,
    exchange: Exchange,
    match_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each ``block`` with its matches in ``found``, stored bucketed by block. See :func:`decode_match_positions`.

    ``match_fn`` receives all records in a bucket and returns a boolean mask of the matches.
    """
    if exchange.n_lanes > 1:
        relay_id = col("range") * exchange.n_lanes + pmod(
            xxhash64("sender"), exchange.n_lanes
        )
        messages = _group_round_robin(messages, relay_id).applyInArrow(
            lambda table: exchange.relay(table), _RELAY_SCHEMA
        )
    buckets = _group_round_robin(messages, col("range"))
    responses = buckets.applyInArrow(
        lambda table: exchange.answer(table, match_fn), _RESPONSE_SCHEMA
    )
    if exchange.n_lanes > 1:
        responses = _group_round_robin(responses, col("sender")).applyInArrow(
            _group_responses_by_block, _RESPONSE_SCHEMA
        )
    partitioned = responses.withColumnRenamed("sender", "block").repartition(
        get_shuffle_partitions(messages), "block"
    )
    return store_bucketed(
        partitioned.groupBy("block").agg(collect_list("found").alias("found")), "block"
    )


def decode_match_positions(found: pa.ListArray) -> np.ndarray:
    """Decode a block's ``found`` value into the positions of matches among the records it sent."""
    return _unpack_binary(found.flatten(), _PLACE)[0]


def _group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Assign groups to partitions round-robin. They are equal in size and few per task, so hashing would cause skew."""
    with_group = df.withColumn("group", group_id.cast("int"))
    return with_group.repartitionById(get_shuffle_partitions(df), "group").groupBy(
        "group"
    )


def _group_responses_by_block(answers: pa.Table) -> pa.Table:
    addresses = _unpack_binary(answers["found"], _ADDRESS_DTYPE)[0]
    addresses = addresses[np.argsort(addresses["block"])]
    block_ids, bounds = _sorted_key_bounds(addresses["block"])
    return pa.table(
        {"sender": block_ids, "found": _pack_binary(addresses["place"], bounds)}
    )


def _places(messages: pa.Table, bounds: np.ndarray) -> np.ndarray:
    return concat_ranges(messages["first"].to_numpy(), np.diff(bounds)).astype(_PLACE)


def _sorted_key_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the bounds of their runs. ``keys`` must be sorted and non-negative."""
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[run_starts], np.append(run_starts, len(keys))


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer((values.itemsize * bounds).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = strings_to_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), bounds // dtype.itemsize
