"""Deterministically shuffle a corpus into shards balanced by row count, using only built-in Spark functions.

Rows are numbered from 0, and a Feistel network with cycle walking maps each number to a position in the shuffled
corpus (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Positions are assigned to shards round-robin.
The mapping is computable in both directions, so a loader can find the row in any slot without a stored permutation.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starfit.llm.expressions import let
from starfit.llm.tables import row_key, store
from starfit.operators.partitions import get_shuffle_partitions

_FEISTEL_ROUNDS = 8
# Less than half of the network's domain is out of range, so the probability of exceeding this limit is below 2 ** -128.
_MAX_CYCLE_WALK_STEPS = 128
# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the bits above.
_OFFSET_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A seeded pseudorandom permutation of the integers from 0 to ``n_rows - 1``."""

    n_rows: int
    seed: int = 0

    def position(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_number, range(_FEISTEL_ROUNDS))

    def row_number(self, position: Column) -> Column:
        """Return the row number at a shuffled position; the inverse of :meth:`position`."""
        return self._walk(position, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, number: Column, rounds: range) -> Column:
        """Apply the Feistel network repeatedly until the result is below ``n_rows`` (cycle walking)."""
        result = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
            self._network(number.cast("long"), rounds),
            lambda value, _: when(value < self.n_rows, value).otherwise(
                self._network(value, rounds)
            ),
        )
        range_error = raise_error(f"the number is not below {self.n_rows}")
        return let(
            result,
            lambda value: when(value < self.n_rows, value).otherwise(range_error),
        )

    def _network(self, number: Column, rounds: range) -> Column:
        """Apply the Feistel network: each round XORs one half of the bits with a hash of the other, alternating."""
        n_bits = max(2, (self.n_rows - 1).bit_length())
        low_mask = (1 << n_bits // 2) - 1
        masks = array(lit(low_mask), lit((1 << n_bits) - 1 - low_mask)).cast(
            "array<long>"
        )

        def apply_round(value: Column, round_: Column) -> Column:
            round_hash = xxhash64(
                lit(self.seed).cast("long"), round_, value.bitwiseAND(masks[round_ % 2])
            )
            return value.bitwiseXOR(round_hash.bitwiseAND(masks[1 - round_ % 2]))

        return aggregate(lit(list(rounds)), number, apply_round)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each document's ``row_number``, zero-based ``shard``, and ``slot`` within that shard (contiguous from 0).

    Shard sizes differ by at most one row. Rows are numbered by ``doc_id`` (nulls first) and then by a hash of
    ``text``, so the result depends on the seed and the data but not on its physical layout. Rows that tie on both get
    consecutive numbers in arbitrary order, so each still gets its own slot. Existing columns with the output names
    are overwritten. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = _assign_row_numbers(docs)
    df = numbered.withColumn(
        "slot", Permutation(n_rows, seed).position(numbered["row_number"])
    )
    return df.withColumns(
        {
            "shard": (col("slot") % n_shards).cast("int"),
            "slot": expr(f"slot DIV {n_shards}"),
        }
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Write the result of :func:`assign_shards` to the new ``output_dir`` and return a scan of the written files.

    Each shard is a ``shard=<number>`` partition directory whose Parquet files, sorted by name, are in slot order.
    Every task writes an equal-sized range of slots, so parallelism is not limited by the number of shards.
    """
    sharded = assign_shards(docs, n_shards, seed)
    n_slots = sharded.count() // n_shards + 1
    n_tasks = get_shuffle_partitions(docs)
    partition_id = expr(
        f"CAST((shard * {n_slots}L + slot) * {n_tasks} DIV {n_shards * n_slots} AS INT)"
    )
    sorted_df = sharded.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _assign_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add a contiguous ``row_number`` and return the DataFrame with its row count.

    The range-partitioned sort is materialized so that task retries cannot change the numbering.
    """
    # Use the input partition id as the last sort key, so duplicates of one row can span several range partitions.
    keyed = docs.withColumn("row_number", struct(row_key(docs), spark_partition_id()))
    sorted_df = store(
        keyed.orderBy("row_number").withColumn(
            "row_number", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("row_number", _OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    base_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return (
        sorted_df.withColumn(
            "row_number", base_offset + col("row_number") % (1 << _OFFSET_BITS)
        ),
        offsets[-1],
    )
