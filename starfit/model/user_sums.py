"""Attach per-user and per-user-genre residual sums to every rating in a single shuffle.

There are nearly as many user-genre pairs as ratings, so aggregating and joining back would shuffle tables of that size
three times, plus once more for the item lookup. Instead, the raw ratings are partitioned into blocks of complete users,
joined to their items there, and sorted and summed in memory. Hot users would overflow a block and are handled
separately: their sums are few, and are looked up without shuffling their rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from starfit.functions.scores import number
from starfit.operators.bundles import batches_cut_by_count
from starfit.operators.joins import lookup_join
from starfit.operators.moments import FITTED_SUMS, prefix_sum_columns, aggregate_sums
from starfit.operators.skew import HotKeys, KeySample
from starfit.operators.user_blocks import ROWS_PER_BLOCK, map_user_blocks
from starfit.sources.scratch import COMPACT, materialize

_USER_SUMS = "user_n bigint, user_total double, opens_user boolean"
_PAIR_SUMS = "user_genre_n bigint, user_genre_total double, opens_user_genre boolean"
_USER_COLUMNS = ("user_id", "user_n", "user_total")
_PAIR_COLUMNS = (*_USER_COLUMNS, "genres", "user_genre_n", "user_genre_total")


@dataclass(frozen=True)
class UserSums:
    """``user_n``, ``user_total``, ``user_genre_n`` and ``user_genre_total`` at rating, pair and user granularity."""

    ratings: DataFrame
    pairs: DataFrame
    users: DataFrame


@dataclass(frozen=True)
class ItemTerm:
    """Terms fitted before the user term: ``mu`` and, per ``item_id``, ``b_item`` and any columns to join to ratings."""

    mu: float | None
    items: DataFrame

    def subtract_from(self, ratings: DataFrame) -> DataFrame:
        """Join the item columns to the ratings and add the ``residual``."""
        residual = col("rating") - number(self.mu) - coalesce("b_item", lit(0.0))
        return (
            lookup_join(ratings, self.items, ["item_id"])
            .withColumn("residual", residual)
            .drop("b_item")
        )


def find_hot_users(sample: KeySample, n_rows: int) -> HotKeys:
    """Return the users who are hot keys among about ``n_rows`` ratings, or who would fill a block on their own."""
    return sample.hot_keys("user_id", n_tasks=n_rows // (2 * ROWS_PER_BLOCK))


def sum_by_user(
    df: DataFrame, hot_users: HotKeys, earlier: ItemTerm | None = None, n_rows: int = 0
) -> UserSums:
    """Sum and materialize about ``n_rows`` rows with ``user_id``, ``genres``, ``residual`` and a ``held_out`` flag.

    :param earlier: derives ``genres`` and ``residual`` from raw ratings, which avoids shuffling those columns.
    """
    sums_ddl = f"{_USER_SUMS}, {_PAIR_SUMS}"
    materialized = _materialize_by_block(
        df.where(~hot_users.is_hot()), n_rows, earlier, _rows_with_sums, sums_ddl
    )
    regular_sums = UserSums(
        materialized.drop("opens_user", "opens_user_genre"),
        materialized.where("opens_user_genre").select(*_PAIR_COLUMNS),
        materialized.where("opens_user").select(*_USER_COLUMNS),
    )
    if not hot_users:
        return regular_sums
    hot_df = df.where(hot_users.is_hot())
    hot_sums = _sum_by_user_with_joins(
        earlier.subtract_from(hot_df) if earlier else hot_df
    )
    return UserSums(
        regular_sums.ratings.unionByName(hot_sums.ratings),
        regular_sums.pairs.unionByName(hot_sums.pairs),
        regular_sums.users.unionByName(hot_sums.users),
    )


def sum_within_users(
    df: DataFrame, key: str, hot_users: HotKeys, earlier: ItemTerm, n_rows: int
) -> DataFrame:
    """Materialize ``n`` and ``total`` per ``user_id`` and ``key``, with ``user_n`` and ``user_total`` but no ratings.

    ``opens_user`` is true for exactly one row per user.

    :param earlier: adds the ``residual``, and ``key`` if it is missing, to the roughly ``n_rows`` ratings.
    """
    df = df.drop("ts")
    sums = f"n bigint, total double, {_USER_SUMS}"
    regular_df = df.where(~hot_users.is_hot())
    aggregate_fn = partial(_build_pair_sums_table, key=key)
    pairs = _materialize_by_block(
        regular_df, n_rows, earlier, aggregate_fn, sums, ["user_id", key]
    )
    if not hot_users:
        return pairs
    hot_pairs = materialize(
        aggregate_sums(
            earlier.subtract_from(df.where(hot_users.is_hot())), "user_id", key
        )
    )
    sums = (F.sum(name).alias(f"user_{name}") for name in FITTED_SUMS)
    hot_pairs = lookup_join(
        hot_pairs,
        materialize(
            hot_pairs.groupBy("user_id").agg(*sums, F.min(key).alias("first_key"))
        ),
        ["user_id"],
    )
    return pairs.unionByName(
        materialize(
            hot_pairs.selectExpr("*", f"{key} <=> first_key AS opens_user").drop(
                "first_key"
            )
        )
    )


def _materialize_by_block(
    df: DataFrame,
    n_rows: int,
    earlier: ItemTerm | None,
    aggregate_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    sums_ddl: str,
    kept: list[str] | None = None,
) -> DataFrame:
    """Apply ``aggregate_fn`` to each block and its residuals, and materialize the result.

    The output schema is the ``kept`` columns (by default all but ``residual`` and ``b_item``) plus ``sums_ddl``.
    """
    mu, items = (earlier.mu, earlier.items) if earlier else (None, None)
    fields = {
        field.name: field
        for field in (*df.schema, *(items.drop("item_id").schema if earlier else ()))
    }
    kept = kept or [name for name in fields if name not in ("residual", "b_item")]
    schema = StructType(
        [*map(fields.get, kept), *StructType.fromDDL(sums_ddl)]
    ).toNullable()

    def aggregate_block(block: pa.Table) -> pa.Table:
        if "residual" in block.column_names:
            return aggregate_fn(block, block["residual"].to_numpy())
        # mu is None only when all rows are held out, in which case no residual is summed.
        return aggregate_fn(
            block,
            block["rating"].to_numpy()
            - (mu or 0.0)
            - block["b_item"].fill_null(0.0).to_numpy(),
        )

    with batches_cut_by_count(df.sparkSession):
        return materialize(
            map_user_blocks(df, n_rows, items, aggregate_block, schema), options=COMPACT
        )


def _rows_with_sums(block: pa.Table, residuals: np.ndarray) -> pa.Table:
    order, pair_starts, sums = _sum_pairs(block, residuals, "genres")
    is_pair_start = np.bincount(pair_starts, minlength=len(order)) > 0
    pair_idx = np.cumsum(is_pair_start) - 1
    columns = {f"user_genre_{name}": sums[name][pair_idx] for name in FITTED_SUMS}
    columns |= {f"user_{name}": sums[f"user_{name}"][pair_idx] for name in FITTED_SUMS}
    columns |= {
        "opens_user": sums["opens_user"][pair_idx] & is_pair_start,
        "opens_user_genre": is_pair_start,
    }
    return pa.table(
        {name: block[name].take(order) for name in block.column_names} | columns
    )


def _build_pair_sums_table(
    block: pa.Table, residuals: np.ndarray, key: str
) -> pa.Table:
    order, pair_starts, sums = _sum_pairs(block, residuals, key)
    return pa.table(
        {name: block[name].take(order[pair_starts]) for name in ("user_id", key)} | sums
    )


def _sum_pairs(
    block: pa.Table, residuals: np.ndarray, key: str
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the sort order by user and ``key``, the start offset of each pair in that order, and each pair's sums."""
    user_ranks = _ranks(block["user_id"])
    key_ranks = _ranks(block[key])
    pair_keys = user_ranks * (key_ranks.max() + 1) + key_ranks
    order = np.argsort(pair_keys, kind="stable")
    pair_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    is_user_start = np.diff(user_ranks[order[pair_starts]], prepend=-1) != 0
    is_train = ~block["held_out"].to_numpy()
    sums = {"opens_user": is_user_start}
    for name, values in (
        ("n", is_train.astype(np.int64)),
        ("total", np.where(is_train, residuals, 0.0)),
    ):
        sums[name] = np.add.reduceat(values[order], pair_starts)
        sums[f"user_{name}"] = np.add.reduceat(
            sums[name], np.flatnonzero(is_user_start)
        )[np.cumsum(is_user_start) - 1]
    return order, pair_starts, sums


def _ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each value, treating null as a value."""
    distinct = pc.unique(values).sort()
    return pc.index_in(values, distinct).to_numpy().astype(np.int64)


def _sum_by_user_with_joins(df: DataFrame) -> UserSums:
    ratings = materialize(df)
    users = materialize(prefix_sum_columns(aggregate_sums(ratings, "user_id"), "user_"))
    pairs = materialize(
        lookup_join(
            prefix_sum_columns(
                aggregate_sums(ratings, "user_id", "genres"), "user_genre_"
            ),
            users,
            ["user_id"],
        )
    )
    return UserSums(
        lookup_join(ratings.drop("residual"), pairs, ["user_id", "genres"]),
        pairs,
        users,
    )
