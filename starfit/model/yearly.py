"""Fit the user, genre and user-genre terms of every year's model in one pass over blocks of users.

Given a year's item effects, a user's two terms depend only on that user's ratings and on the genre effects. A rating's
error is linear in its genre effect, so a few sums per year and genres string determine that effect and the errors:

* ``n`` and ``total``: the count of earlier ratings, and their residual sum after ``mu`` and the item and user effects;
* ``held_n``, ``held_total`` and ``held_squares``: the same, plus squares, for the year's ratings of known users and items;
* ``stars`` and ``star_squares``: the sum and sum of squares of those raw ratings;
* ``own_squares``, ``own_total`` and ``own_size``: with the user-genre term and a genre effect ``g``, their
  squared error is ``own_squares - g * (2 * own_total - g * own_size)``.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starfit.model.rating_model import FittedTerms
from starfit.operators.user_blocks import UserBlocks
from starfit.sources.scratch import materialize

_PAIR_SUM_COLUMNS = (
    "n",
    "total",
    "held_n",
    "held_total",
    "held_squares",
    "stars",
    "star_squares",
)
_GENRE_SUM_COLUMNS = (*_PAIR_SUM_COLUMNS, "own_squares", "own_total", "own_size")
_PAIRS_SCHEMA = ", ".join(
    [
        "part int, user_id bigint, genres string",
        *(f"{name} double" for name in _PAIR_SUM_COLUMNS),
    ]
)
_GENRES_SCHEMA = ", ".join(
    ["part int, genres string", *(f"{name} double" for name in _GENRE_SUM_COLUMNS)]
)


class _UserGenreSums(NamedTuple):
    """A year's ``sums``, net of item effects, per ``user`` and ``genre`` (indices into ``user_ids`` and ``genres``)."""

    year: int
    user: np.ndarray
    genre: np.ndarray
    user_ids: np.ndarray
    genres: pa.Array
    sums: list[np.ndarray]


def sum_by_year(
    df: DataFrame, movies: DataFrame, fits: Mapping[int, FittedTerms]
) -> DataFrame:
    """Return the sums per ``part`` and ``genres`` for materialized ratings whose ``part`` column holds the year.

    :param fits: maps at least one year to ``mu`` and the item effects fitted on the preceding years. All fits must
        have the same parameters.
    """
    means = {year: fit.mu for year, fit in fits.items()}
    shrinkages = [
        fits[min(fits)].parameter(name) for name in ("user_lambda", "user_genre_lambda")
    ]

    def aggregate_user_block(ratings: pa.Table, items: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _sum_by_genre(pairs, *shrinkages)
            for pairs in _sum_by_user_genre(ratings, items, means)
        )

    def preaggregate_hot_chunk(ratings: pa.Table, items: pa.Table) -> pa.Table:
        return pa.concat_tables(
            map(_pairs_to_arrow, _sum_by_user_genre(ratings, items, means))
        )

    def aggregate_hot_user(pairs: pa.Table) -> pa.Table:
        return _sum_by_genre(_pairs_from_arrow(pairs), *shrinkages)

    blocks = UserBlocks(df.select("user_id", "item_id", "rating", "part"))
    items = _build_item_effects(movies, fits)
    sums = blocks.map_whole_users(aggregate_user_block, items, _GENRES_SCHEMA)
    if blocks.bulk_accounts:
        pairs = _merge_partial_sums(
            blocks.map_bulk_pieces(preaggregate_hot_chunk, items, _PAIRS_SCHEMA),
            "part",
            "user_id",
            "genres",
        )
        sums = sums.unionByName(
            pairs.groupBy("part", "user_id").applyInArrow(
                aggregate_hot_user, _GENRES_SCHEMA
            )
        )
    return materialize(_merge_partial_sums(sums, "part", "genres"))


def _build_item_effects(
    movies: DataFrame, fits: Mapping[int, FittedTerms]
) -> DataFrame:
    """Return each item's ``genres`` and an ``effects`` array with one entry per fit, NaN where the item is unknown."""
    yearly_effects = (
        fit.effects("item").withColumn("part", lit(year)) for year, fit in fits.items()
    )
    effects_sql = ", ".join(
        f"coalesce(max(IF(part = {year}, effect, NULL)), DOUBLE('NaN'))"
        for year in fits
    )
    items = (
        reduce(DataFrame.union, yearly_effects)
        .groupBy("item_id")
        .agg(expr(f"array({effects_sql}) AS effects"))
    )
    return materialize(
        items.join(movies.select("item_id", "genres"), "item_id", "left")
    )


def _merge_partial_sums(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums.columns if name not in keys)
    )


def _sum_by_user_genre(
    ratings: pa.Table, items: pa.Table, means: Mapping[int, float]
) -> Iterator[_UserGenreSums]:
    item_idx = pd.Index(items["item_id"].to_numpy()).get_indexer(
        ratings["item_id"].to_numpy()
    )
    user_id, rating, rating_year = (
        ratings[name].to_numpy()[item_idx >= 0]
        for name in ("user_id", "rating", "part")
    )
    item_idx = item_idx[item_idx >= 0]
    effects = (
        items["effects"].combine_chunks().flatten().to_numpy().reshape(len(items), -1)
    )
    genres = items["genres"].combine_chunks().dictionary_encode(null_encoding="encode")
    user_idx, user_ids = pd.factorize(user_id)
    pair_idx, pair_keys = pd.factorize(
        user_idx * len(genres.dictionary) + genres.indices.to_numpy()[item_idx]
    )
    keys = *np.divmod(pair_keys, len(genres.dictionary)), user_ids, genres.dictionary

    for (year, mu), effect in zip(means.items(), effects.T):
        residual = rating - mu - np.ascontiguousarray(effect)[item_idx]
        train_idx, held_idx = np.flatnonzero(rating_year < year), np.flatnonzero(
            (rating_year == year) & ~np.isnan(residual)
        )
        held_weights = (
            None,
            residual[held_idx],
            residual[held_idx] ** 2,
            rating[held_idx],
            rating[held_idx] ** 2,
        )
        sums = [
            np.bincount(pair_idx[train_idx], weights, len(pair_keys))
            for weights in (None, residual[train_idx])
        ]
        sums += [
            np.bincount(pair_idx[held_idx], weights, len(pair_keys))
            for weights in held_weights
        ]
        yield _UserGenreSums(
            year, *keys, [column.astype(np.float64, copy=False) for column in sums]
        )


def _sum_by_genre(
    pairs: _UserGenreSums, user_lambda: float, user_genre_lambda: float
) -> pa.Table:
    """Fit the user and user-genre terms and sum the residuals by genre. ``pairs`` must be complete for each user."""
    n, total, *held_sums = pairs.sums
    user_n = np.bincount(pairs.user, n)
    b_user = (np.bincount(pairs.user, total) / (np.maximum(user_n, 1) + user_lambda))[
        pairs.user
    ]
    total = total - n * b_user
    sums = [
        np.bincount(pairs.genre, values, len(pairs.genres)) for values in (n, total)
    ]

    scored_idx = np.flatnonzero((held_sums[0] > 0) & (user_n[pairs.user] > 0))
    n, total, b_user = n[scored_idx], total[scored_idx], b_user[scored_idx]
    held_n, held_total, held_squares, *rating_sums = (
        column[scored_idx] for column in held_sums
    )

    def subtract_effect(effect: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return held_total - held_n * effect, held_squares - effect * (
            2 * held_total - held_n * effect
        )

    # The user-genre term offsets part of the genre effect; genre_share is the fraction left in the prediction.
    weight = 1 / (np.maximum(n, 1) + user_genre_lambda)
    genre_share, (own_total, own_squares) = 1 - n * weight, subtract_effect(
        b_user + total * weight
    )
    error_sums = (
        held_n,
        *subtract_effect(b_user),
        *rating_sums,
        own_squares,
        genre_share * own_total,
        genre_share**2 * held_n,
    )
    sums += [
        np.bincount(pairs.genre[scored_idx], values, len(pairs.genres))
        for values in error_sums
    ]
    keys = [np.full(len(pairs.genres), pairs.year, np.int32), pairs.genres]
    return pa.table(
        [*keys, *(column.astype(np.float64) for column in sums)],
        ["part", "genres", *_GENRE_SUM_COLUMNS],
    )


def _pairs_to_arrow(pairs: _UserGenreSums) -> pa.Table:
    keys = [
        np.full(len(pairs.user), pairs.year),
        pairs.user_ids[pairs.user],
        pairs.genres.take(pairs.genre),
    ]
    return pa.table(
        [*keys, *pairs.sums], ["part", "user_id", "genres", *_PAIR_SUM_COLUMNS]
    )


def _pairs_from_arrow(pairs: pa.Table) -> _UserGenreSums:
    user_idx, user_ids = pd.factorize(pairs["user_id"].to_numpy())
    genres = pairs["genres"].combine_chunks()
    sums = [pairs[name].to_numpy() for name in _PAIR_SUM_COLUMNS]
    return _UserGenreSums(
        pairs["part"][0].as_py(),
        user_idx,
        np.arange(len(pairs)),
        user_ids,
        genres,
        sums,
    )
