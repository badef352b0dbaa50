"""Per-user processing that needs wide item data for each row.

A regular join would copy the item data onto every row and then shuffle it by user. Instead, the narrow rows are
shuffled once into blocks partitioned by user, and each item is replicated once to every block that references it.
Bulk accounts (users with too many rows for one block) are separated so the caller can process them in chunks.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfit.operators.bundles import (
    pack_bundles,
    pack_replicated_bundles,
    unpack_bundles,
)
from starfit.operators.joins import with_join_hint
from starfit.operators.partitions import compute_block_count

ROWS_PER_BLOCK = 1 << 20
_FEWEST_USERS_PER_BLOCK = 4

# Takes a block's rows and the items they reference (always at least one), and returns the block's result.
BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


class UserBlocks:
    """Process ``df``, a materialized table with non-null ``user_id`` and ``item_id``, in blocks partitioned by user.

    ``bulk_accounts`` lists the users with too many rows for a block. There are at most four per block.
    """

    def __init__(self, df: DataFrame):
        is_bulk = col("count") > ROWS_PER_BLOCK // _FEWEST_USERS_PER_BLOCK
        self.bulk_accounts = [
            user_id
            for user_id, _ in df.groupBy("user_id").count().where(is_bulk).collect()
        ]
        self._rows, self._n_rows = df, df.count()

    def of_bulk_accounts(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that belong to bulk accounts."""
        return df.where(col("user_id").isin(self.bulk_accounts))

    def map_whole_users(
        self,
        func: BlockFunction,
        items_df: DataFrame,
        schema: str,
        needing: str = "true",
    ) -> DataFrame:
        """Apply ``func`` to each block of users, excluding bulk accounts.

        :param items_df: a materialized table with at most one row per ``item_id``.
        :param needing: a SQL predicate selecting the rows that need item data.
        """
        regular_users_df = self._rows.where(~col("user_id").isin(self.bulk_accounts))
        return _map_blocks(
            regular_users_df, self._n_rows, "user_id", func, items_df, schema, needing
        )

    def map_bulk_pieces(
        self, func: BlockFunction, items_df: DataFrame, schema: str
    ) -> DataFrame:
        """Apply ``func`` to the bulk accounts' rows, in blocks partitioned by ``item_id``."""
        bulk_df = self.of_bulk_accounts(self._rows)
        return _map_blocks(
            bulk_df, bulk_df.count(), "item_id", func, items_df, schema, needing="true"
        )


def map_user_blocks(
    df: DataFrame,
    n_rows: int,
    items_df: DataFrame | None,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to user blocks, shuffled as bundles. ``df`` must have about ``n_rows`` rows and no bulk accounts.

    :param items_df: at most one row per ``item_id``. It is left-joined to the rows, so unmatched items get nulls.
    """
    n_blocks = compute_block_count(df, n_rows, ROWS_PER_BLOCK)
    arrow_schema = to_arrow_schema(schema)
    df = _with_block_id(df, "user_id", n_blocks)

    def group_by_block(bundles_df: DataFrame) -> GroupedData:
        return bundles_df.repartitionById(n_blocks, "block").groupBy("block")

    def process_block(block: pa.Table) -> pa.Table:
        return func(block).select(arrow_schema.names).cast(arrow_schema)

    if items_df is None:
        return group_by_block(pack_bundles(df)).applyInArrow(
            lambda bundles: process_block(unpack_bundles(bundles)), schema
        )
    empty_items = to_arrow_schema(items_df.schema).empty_table()
    item_cols = items_df.drop("item_id").columns

    def join_and_process(bundles: pa.Table, item_bundles: pa.Table) -> pa.Table:
        block = unpack_bundles(bundles)
        block_items = unpack_bundles(item_bundles) if len(item_bundles) else empty_items
        item_indices = pc.index_in(block["item_id"], block_items["item_id"])
        for name in item_cols:
            block = block.append_column(name, block_items[name].take(item_indices))
        return process_block(block)

    item_bundles_df = pack_replicated_bundles(_with_block_bitmask(df, items_df))
    return (
        group_by_block(pack_bundles(df))
        .cogroup(group_by_block(item_bundles_df))
        .applyInArrow(join_and_process, schema)
    )


def _map_blocks(
    df: DataFrame,
    n_rows: int,
    key: str,
    func: BlockFunction,
    items_df: DataFrame,
    schema: str,
    needing: str,
) -> DataFrame:
    n_blocks = max(
        n_rows // ROWS_PER_BLOCK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    df = _with_block_id(df, key, n_blocks)
    replicated_items_df = _replicate_items_by_block(df.where(needing), items_df)
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_block(block: pa.Table, block_items: pa.Table) -> pa.Table:
        return (
            func(block, block_items).cast(empty_result.schema)
            if len(block_items)
            else empty_result
        )

    row_groups, item_groups = (
        side.repartitionById(n_blocks, "block").groupBy("block")
        for side in (df, replicated_items_df)
    )
    return row_groups.cogroup(item_groups).applyInArrow(process_block, schema)


def _with_block_id(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return df.withColumn("block", pmod(xxhash64(key), n_blocks).cast("int"))


def _with_block_bitmask(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join ``items_df`` to a bitmask (``word``, ``bits``) of the blocks that reference each item."""
    # Encode each item's blocks as bits, 64 per word, so they are combined map-side before the shuffle.
    by_item_word = df.groupBy("item_id", expr("block DIV 64 AS word"))
    bitmasks_df = by_item_word.agg(expr("bit_or(shiftleft(1L, block % 64)) AS bits"))
    return bitmasks_df.join(with_join_hint(items_df), "item_id")


def _replicate_items_by_block(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Replicate each row of ``items_df`` once for every ``block`` that references it."""
    return (
        _with_block_bitmask(df, items_df)
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)) AS bit"
        )
        .selectExpr(
            "INT(word * 64 + bit) AS block",
            *(f"{name} AS {name}" for name in items_df.columns),
        )
    )
