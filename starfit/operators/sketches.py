"""Approximate aggregates from fixed-size, mergeable sketches, for when an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from starfit.functions.times import utc_year
from starfit.operators.histograms import count_by
from starfit.operators.splits import stack

# 2**15 registers give a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_by_year(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users, items and user-item pairs per ``year_label``, including an 'all' rollup."""
    key_exprs = {
        "approx_users": "user_id",
        "approx_items": "item_id",
        "approx_pairs": "xxhash64(user_id, item_id)",
    }
    yearly_sketches = ratings.groupBy(utc_year(col("ts")).alias("year")).agg(
        count("*").alias("n_ratings"),
        *(
            expr(f"hll_sketch_agg({sql}, {_HLL_LOG_REGISTERS}) AS {name}")
            for name, sql in key_exprs.items()
        ),
    )
    labelled_df = yearly_sketches.selectExpr(
        "*", "explode(array(STRING(year), 'all')) AS year_label"
    )
    return labelled_df.groupBy("year_label").agg(
        F.sum("n_ratings").alias("n_ratings"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_exprs),
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per item, labelled by ``kind``."""
    counts = stack(
        "kind",
        user=count_by(ratings, "user_id").select("n"),
        item=count_by(ratings, "item_id").select("n"),
    )
    estimates = percentile_approx(
        "n", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles_df = counts.groupBy("kind").agg(
        count("*").alias("n_entities"), estimates.alias("estimates")
    )
    entries = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "pct", "approx_ratings"
    )
    return quantiles_df.select("*", entries).select(
        "kind", "pct", "n_entities", "approx_ratings"
    )


def find_frequent_items(ratings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the items that account for at least a ``min_support`` fraction of all ``n_total`` ratings.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives. A second pass counts
    only those candidates, so neither pass shuffles the long tail of the catalog.
    """
    [candidates] = ratings.freqItems(["item_id"], min_support / 2).first()
    candidates_sql = ", ".join(f"{item_id}L" for item_id in candidates) or "NULL"
    counts = count_by(
        ratings.selectExpr(
            f"IF(item_id IN ({candidates_sql}), item_id, NULL) AS item_id"
        ),
        "item_id",
    )
    return (
        counts.selectExpr("collect_list((item_id, n)) AS counts", "sum(n) AS n_total")
        .selectExpr("inline(counts) AS (item_id, approx_ratings)", "n_total")
        .where(f"item_id IS NOT NULL AND approx_ratings >= n_total * {min_support:f}")
    )
