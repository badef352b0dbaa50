"""Bloom filters built with Spark and probed inside tasks, and filter cascades that are exact over a known key set.

The cascade follows Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017). A filter of any size is hash-partitioned into *shards* of bounded size. The driver holds one shard at a time
and broadcasts each separately. A task caches a few in memory and loads the rest one by one from the executor's disk.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starfit.llm.tables import store
from starfit.llm.words import coalesce_arrays, xxh64
from starfit.sources.scratch import materialize, release_materialized

SHARD_BYTES = 32 << 20
MAX_CACHED_SHARDS = 2
# Probe keys in batches of this size to amortize the cost of loading uncached shards.
KEY_BATCH_BYTES = 32 << 20

_MIN_FILTER_BYTES = 16
_MAX_HASH_FUNCTIONS = 24


def optimal_filter_bytes(n_keys: int, error_rate: float) -> int:
    """Return the size in bytes of a filter that holds ``n_keys`` keys at a false positive rate of ``error_rate``."""
    return max(
        _MIN_FILTER_BYTES,
        math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 8),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter sharded into broadcast bitsets of ``n_bits`` bits each. Only false positives are possible."""

    shards: tuple[Broadcast, ...]
    n_bits: int
    n_probes: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the unsigned ``hashes`` that the filter might contain."""
        if len(self.shards) == 1:
            return self._passing_shard(0, hashes)
        shard_ids = (hashes.view(np.int64) % len(self.shards)).astype(
            np.min_scalar_type(len(self.shards))
        )
        indices_by_shard = np.split(
            np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))
        )
        is_match = np.zeros(len(hashes), bool)
        for shard_id, indices in enumerate(indices_by_shard):
            if len(indices):
                is_match[indices[self._passing_shard(shard_id, hashes[indices])]] = True
        return np.flatnonzero(is_match)

    def _passing_shard(self, shard_id: int, hashes: np.ndarray) -> np.ndarray:
        bitset = self._words(shard_id)
        indices = np.arange(len(hashes))
        low = (hashes & np.uint64(0xFFFFFFFF)).view(np.int64)
        high = (hashes >> np.uint64(32)).view(np.int64)
        for probe in range(self.n_probes):
            bit_positions = (low + probe * high) % self.n_bits
            hits = np.flatnonzero(
                bitset[bit_positions >> 6] >> (bit_positions & 63) & 1
            )
            indices = indices[hits]
            low = low[hits]
            high = high[hits]
        return indices

    def _words(self, shard_id: int) -> np.ndarray:
        """Return a shard's bitset as an array of 64-bit words.

        ``Broadcast.value`` caches its result indefinitely, so shards beyond ``MAX_CACHED_SHARDS`` are loaded from
        disk instead. An encrypted broadcast has no file to load and is always cached.
        """
        shard = self.shards[shard_id]
        path = getattr(shard, "_path", None)
        return (
            shard.load_from_path(path)
            if path and shard_id >= MAX_CACHED_SHARDS
            else shard.value
        )


def build_bloom_filter(
    keys: DataFrame,
    key_hash: Column,
    n_keys: int,
    n_bytes: int,
    shard_bytes: int = SHARD_BYTES,
) -> BloomFilter:
    """Build a filter of ``n_bytes`` bytes from the 64-bit ``key_hash`` of ``keys``, collecting only the final bitsets."""
    n_shards = math.ceil(n_bytes / shard_bytes)
    n_words = math.ceil(n_bytes / n_shards / 8)
    n_bits = 64 * n_words - 1
    n_probes = min(
        max(1, round(n_shards * n_bits / max(n_keys, 1) * math.log(2))),
        _MAX_HASH_FUNCTIONS,
    )
    low = key_hash.bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned(key_hash, 32)
    bit_positions = array(*((low + probe * high) % n_bits for probe in range(n_probes)))
    bitset_words = (
        keys.select(
            pmod(key_hash, n_shards).alias("shard"), explode(bit_positions).alias("bit")
        )
        .groupBy("shard", shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))
    )

    def broadcast_shard(shard: DataFrame) -> Broadcast:
        collected = shard.select("word", "bits").toArrow()
        bitset = np.zeros(n_words, np.int64)
        bitset[collected["word"].to_numpy()] = collected["bits"].to_numpy()
        return keys.sparkSession.sparkContext.broadcast(bitset)

    if n_shards == 1:
        return BloomFilter((broadcast_shard(bitset_words),), n_bits, n_probes)
    materialized = materialize(bitset_words.repartition("shard"), partition_by="shard")
    shards = tuple(
        broadcast_shard(materialized.where(col("shard") == shard_id))
        for shard_id in range(n_shards)
    )
    release_materialized(materialized)
    return BloomFilter(shards, n_bits, n_probes)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership test for a set of strings that is exact for any key in the universe it was built over.

    Level 0 holds the members, level 1 the false positives of level 0, level 2 the members that are false positives
    of level 1, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask. A key is a member if it matches an odd number of levels before a miss."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        indices = np.arange(len(encoded.dictionary))
        for depth, level in enumerate(self.levels):
            indices = indices[
                level.passing(_level_hashes(encoded.dictionary.take(indices), depth))
            ]
            is_member[indices] = depth % 2 == 0
        return is_member[encoded.indices.to_numpy()]


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    error_rate: float = 1 / 64,
) -> BloomFilterCascade:
    """Build a cascade from the ``key`` columns of ``members`` and ``universe``, which can be of any size.

    Level 0 is sized to yield about as many false positives as there are members, so the cascade grows linearly with
    the members but only logarithmically with the universe. Later levels have a false positive rate of ``error_rate``.
    """
    level_keys = store(members.select("key").distinct())
    probe_keys = store(universe.select("key").distinct())
    levels, n_keys = [], level_keys.count()
    level_fpp = min(error_rate, n_keys / max(probe_keys.count(), 1))
    while n_keys:
        key_hash = xxhash64(concat(lit(_salt(len(levels))), "key"))
        level = build_bloom_filter(
            level_keys,
            key_hash,
            n_keys,
            optimal_filter_bytes(n_keys, level_fpp),
            shard_bytes,
        )
        matches = _filter_by_level(probe_keys, level, len(levels))
        false_positives = store(matches if levels else matches.subtract(level_keys))
        release_materialized(probe_keys)
        levels.append(level)
        level_keys, probe_keys, n_keys, level_fpp = (
            false_positives,
            level_keys,
            false_positives.count(),
            error_rate,
        )
    release_materialized(level_keys, probe_keys)
    return BloomFilterCascade(tuple(levels))


def _salt(depth: int) -> str:
    return f"{depth} "


def _level_hashes(keys: pa.Array, depth: int) -> np.ndarray:
    return xxh64(pc.binary_join_element_wise(_salt(depth), keys.cast(pa.string()), ""))


def _filter_by_level(keys: DataFrame, level: BloomFilter, depth: int) -> DataFrame:
    def filter_batches(batches):
        for chunk in coalesce_arrays(
            (batch["key"] for batch in batches), KEY_BATCH_BYTES
        ):
            yield pa.record_batch(
                {"key": chunk.take(level.passing(_level_hashes(chunk, depth)))}
            )

    return keys.mapInArrow(filter_batches, "key string")
