"""Exact, deterministic stratified sampling of ratings.

Strata are the intervals between the distinct rating quartiles. From a stratum of ``n`` rows, the
``ceil(n / one_in)`` rows with the lowest seeded hash are sampled. Ranking within four strata would put all
rows on four tasks, so each stratum's cutoff hash is found by counting and then applied as a row filter.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from starfit.concurrency import run_concurrently
from starfit.functions.hashing import hex_prefix_to_long, rating_digest
from starfit.operators.partitions import explode_range
from starfit.operators.selection import compute_order_statistics, exact_quantiles
from starfit.sources.scratch import COMPACT, materialize
from starfit.sources.tables import MAX_RATING, MIN_RATING, RATING_COLUMNS

_QUARTILES = [Fraction(quarter, 4) for quarter in range(5)]
# The sample hash (``ticket``) is a digest prefix that fits in 32 bits. The full digest only breaks ties at the cutoff.
SAMPLE_HASH_DIGITS = 7


def stratified_sample(
    ratings: DataFrame, one_in: int, salt: str, later_salts: Sequence[str] = ()
) -> DataFrame:
    """Return every valid rating with its 1-based ``stratum`` and a ``sampled`` flag.

    The ratings are materialized with their sample hashes, which are expensive to compute and read in several passes.

    :param later_salts: salts for subsequent samples drawn from this result. Each adds a precomputed hash column, so
        those samples do not need to materialize the ratings again.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    df, quantiles = run_concurrently(
        ratings.sparkSession,
        lambda: _with_sample_hashes(ratings, [salt, *later_salts]).withColumnRenamed(
            _hash_column_name(salt), "ticket"
        ),
        lambda: exact_quantiles(
            ratings,
            lit("all"),
            col("rating"),
            _QUARTILES,
            focus=(MIN_RATING, MAX_RATING),
        ),
    )
    passthrough_cols = df.drop("ticket").columns
    if not quantiles:
        return df.selectExpr(*passthrough_cols, "1 AS stratum", "false AS sampled")
    boundaries, n = quantiles["all"]
    stratum_sql = " + ".join(
        [
            "1",
            *(
                f"INT(rating > {boundary!r}D)"
                for boundary in sorted(set(boundaries))[1:-1]
            ),
        ]
    )
    df = df.selectExpr("*", f"{stratum_sql} AS stratum")

    cutoffs = compute_order_statistics(
        df,
        col("stratum"),
        col("ticket"),
        lambda size: [-(-size // one_in)],
        _estimate_cutoff_bounds(n, one_in),
    )
    cutoff_hashes, surplus = {}, {}
    for stratum, stats_by_rank in cutoffs.items():
        [(sample_size, cutoff)] = stats_by_rank.items()
        cutoff_hashes[stratum], surplus[stratum] = (
            int(cutoff.value),
            cutoff.n_up_to - sample_size,
        )

    output_exprs = (
        *passthrough_cols,
        "stratum",
        f"ticket <= {_stratum_lookup_sql(cutoff_hashes)} AS sampled",
    )
    if not any(surplus.values()):
        return df.selectExpr(*output_exprs)
    df = df.selectExpr("*", f"{_stratum_lookup_sql(surplus)} AS surplus")
    is_tied = expr(f"surplus > 0 AND ticket = {_stratum_lookup_sql(cutoff_hashes)}")
    tied_df = materialize(
        _break_cutoff_ties(df.where(is_tied), salt).select(
            *passthrough_cols, "stratum", "sampled"
        )
    )
    return df.where(~is_tied).selectExpr(*output_exprs).unionByName(tied_df)


def _hash_column_name(salt: str) -> str:
    return f"ticket_{salt.encode().hex()}"


def _with_sample_hashes(ratings: DataFrame, salts: Sequence[str]) -> DataFrame:
    hash_cols = {
        _hash_column_name(salt): hex_prefix_to_long(
            rating_digest(salt), SAMPLE_HASH_DIGITS
        ).cast("int")
        for salt in salts
    }
    if set(hash_cols) <= set(ratings.columns):
        return ratings.select(*RATING_COLUMNS, *hash_cols)
    return materialize(
        ratings.select(*RATING_COLUMNS).withColumns(hash_cols), options=COMPACT
    )


def _estimate_cutoff_bounds(n: int, one_in: int) -> tuple[float, float]:
    """Estimate the cutoff range: hashes are uniform, so it is within a few standard errors of the sampling fraction."""
    margin = 10 / math.sqrt(n * one_in)
    return (1 / one_in - margin) * 16**SAMPLE_HASH_DIGITS, (
        1 / one_in + margin
    ) * 16**SAMPLE_HASH_DIGITS


def _stratum_lookup_sql(values: dict[int, int]) -> str:
    return f"array({', '.join(f'{values.get(stratum, 0)}L' for stratum in range(max(values) + 1))})[stratum]"


def _break_cutoff_ties(df: DataFrame, salt: str) -> DataFrame:
    """Exclude the last ``surplus`` rows tied at each stratum's cutoff hash from the sample.

    Only one in 268 million distinct ratings has a given hash, but a rating may have many duplicates. Duplicates are
    collapsed to a count, split into sampled and unsampled, and expanded again across all tasks.
    """
    descending_window = Window.partitionBy("stratum").orderBy(
        rating_digest(salt).desc(), desc("rating")
    )
    distinct_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "n_sampled", F.sum("copies").over(descending_window) - col("surplus")
        )
    )
    return explode_range(distinct_df, col("copies"), "copy").selectExpr(
        "*", "copy <= n_sampled AS sampled"
    )
