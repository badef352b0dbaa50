"""Exact order statistics and quantiles without sorting.

Each pass builds an equal-width histogram of the remaining search ranges, and the bucket containing a target
rank becomes the search range for the next pass. Tasks shuffle only bucket counts, and the number of buckets
collected to the driver is bounded regardless of the number of rows or distinct values.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

CELLS_PER_PASS = 1 << 15


class OrderStatistic(NamedTuple):
    """The value at a given rank and the count of values at or below it. Ties can make the count exceed the rank."""

    value: float
    n_up_to: int


class _SearchRange(NamedTuple):
    group: Hashable
    low: float
    high: float
    n_below: int


def compute_order_statistics(
    df: DataFrame,
    group: Column,
    value: Column,
    get_ranks: Callable[[int], Iterable[int]],
    focus: tuple[float, float] | None = None,
) -> dict[Hashable, dict[int, OrderStatistic]]:
    """Return the values at the 1-based ranks ``get_ranks(n)`` for each group of ``n`` values. Groups must be few.

    ``value`` must be finite and exactly representable as a double. ``focus`` is a hint for the range containing the
    results; an accurate hint saves a pass and an inaccurate one does not affect correctness.
    """
    values = df.select(group.alias("part"), value.cast("double").alias("value"))
    initial_bucket = _bucket_index(*focus, CELLS_PER_PASS) if focus else lit(0)
    histograms = _collect_histograms(values.withColumn("cell", initial_bucket))
    searches = [
        (key, buckets, 0, set(get_ranks(int(buckets.n.sum()))))
        for key, buckets in histograms.items()
    ]

    results = {key: {} for key in histograms}
    while True:
        pending_ranks = defaultdict(list)
        for key, buckets, n_below, target_ranks in searches:
            cum_counts = n_below + buckets.n.to_numpy().cumsum()
            for rank in target_ranks:
                idx = np.searchsorted(cum_counts, rank)
                low = float(buckets.low.iat[idx])
                high = float(buckets.high.iat[idx])
                if low == high or rank == cum_counts[idx]:
                    results[key][rank] = OrderStatistic(high, int(cum_counts[idx]))
                else:
                    pending_ranks[
                        _SearchRange(
                            key, low, high, int(cum_counts[idx] - buckets.n.iat[idx])
                        )
                    ].append(rank)
        if not pending_ranks:
            return results
        histograms = _collect_histograms(_narrow_to_ranges(values, list(pending_ranks)))
        searches = [
            (search_range.group, histograms[index], search_range.n_below, target_ranks)
            for index, (search_range, target_ranks) in enumerate(pending_ranks.items())
        ]


def exact_quantiles(
    df: DataFrame,
    group: Column,
    value: Column,
    probabilities: Sequence[Fraction],
    focus: tuple[float, float] | None = None,
) -> dict[Hashable, tuple[list[float], int]]:
    """Return the exact, linearly interpolated quantiles and the value count for each group. Groups must be few."""

    def get_positions(n: int) -> list[Fraction]:
        return [1 + probability * (n - 1) for probability in probabilities]

    def get_ranks(n: int) -> list[int]:
        return [
            n,
            *map(math.floor, get_positions(n)),
            *map(math.ceil, get_positions(n)),
        ]

    result = {}
    for key, stats in compute_order_statistics(
        df, group, value, get_ranks, focus
    ).items():
        n = max(stats)
        bounds = [
            (stats[math.floor(pos)].value, stats[math.ceil(pos)].value, float(pos % 1))
            for pos in get_positions(n)
        ]
        result[key] = [low + weight * (high - low) for low, high, weight in bounds], n
    return result


def _bucket_index(low: float, high: float, n_buckets: int) -> Column:
    return expr(f"width_bucket(value, {float(low)!r}D, {float(high)!r}D, {n_buckets})")


def _narrow_to_ranges(values: DataFrame, spans: Sequence[_SearchRange]) -> DataFrame:
    """Filter to the values within ``spans``, setting ``part`` to the range index and ``cell`` to the bucket index."""
    groups = list(dict.fromkeys(span.group for span in spans))
    when_clauses = " ".join(
        f"WHEN part = {groups.index(span.group) + 1} AND value BETWEEN {span.low!r}D AND {span.high!r}D THEN {index}"
        for index, span in enumerate(spans)
    )
    lows = ", ".join(f"{span.low!r}D" for span in spans)
    highs = ", ".join(f"{span.high!r}D" for span in spans)
    n_buckets = max(2, CELLS_PER_PASS // len(spans))
    return (
        values.withColumn("part", array_position(lit(groups), col("part")))
        .selectExpr(f"CASE {when_clauses} END AS part", "value")
        .where("part IS NOT NULL")
        .selectExpr(
            "*",
            f"width_bucket(value, array({lows})[part], array({highs})[part], {n_buckets}) AS cell",
        )
    )


def _collect_histograms(values: DataFrame) -> dict[Hashable, pd.DataFrame]:
    agg_exprs = ("count(*) AS n", "min(value) AS low", "max(value) AS high")
    buckets = (
        values.groupBy("part", "cell")
        .agg(*map(expr, agg_exprs))
        .toArrow()
        .to_pandas()
        .sort_values("cell")
    )
    return {key: buckets[buckets.part == key] for key in buckets.part.unique().tolist()}
