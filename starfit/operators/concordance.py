"""Count each user's concordant rating pairs without enumerating the pairs.

Distinct ratings are ordinal-encoded, and any two different codes have exactly one most significant differing bit.
Grouping a user's rows by the prefix above that bit therefore assigns each pair to exactly one group, as a *low* and
a *high* row, and a cumulative count of low rows ordered by score gives the concordant pairs. Four bits cover up to
sixteen distinct ratings.

For hot users, the cumulative count is split into two levels: across coarse score bands and within each band.
Neither level has more rows than there are score values, so a user of any size is distributed over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, when

from starfit.functions.scores import ticks
from starfit.operators.joins import lookup_join
from starfit.operators.ranking import rank_all
from starfit.operators.skew import KeySample
from starfit.sources.scratch import materialize

_BAND_BITS = 18


def encode_ratings(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct ``rating`` with its 0-based rank as ``code``, and the bit width of the codes."""
    codes = rank_all(df.select("rating").distinct(), ["rating"], "rank").selectExpr(
        "rating", "rank - 1 AS code"
    )
    return codes, max(codes.count() - 1, 1).bit_length()


def count_concordant_pairs(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Count each user's pairs with different ratings (``n_pairs``) and concordant pairs per score (``<score>_right``).

    A pair is concordant if the higher-rated row has a strictly higher score, to nine decimal places. Users with
    no pairs are omitted.
    """
    materialized_df = materialize(df.select("user_id", "rating", *score_cols))
    codes, n_bits = encode_ratings(materialized_df)
    score_ticks = array(*(ticks(col(name)) for name in score_cols)).alias("ticks")
    encoded_df = lookup_join(materialized_df, codes, ["rating"]).select(
        "user_id", "code", score_ticks
    )

    band_sql = f"shiftright(tick, {_BAND_BITS})"
    single_level = expr("array((BIGINT(NULL) AS band, tick AS step))")
    two_level = expr(
        f"array((BIGINT(NULL) AS band, {band_sql} AS step), ({band_sql} AS band, tick AS step))"
    )
    is_hot_user = KeySample(materialized_df).hot_keys("user_id").is_hot()
    exploded_df = (
        encoded_df.selectExpr("*", f"explode(sequence(0, {n_bits - 1})) AS digit")
        .selectExpr(
            "*",
            "shiftright(code, digit + 1) AS head",
            "getbit(code, digit) = 1 AS high",
        )
        .selectExpr("*", "posexplode(ticks) AS (score, tick)")
        .select("*", inline(when(is_hot_user, two_level).otherwise(single_level)))
    )
    group_cols = ["user_id", "score", "digit", "head", "band"]
    counts = exploded_df.groupBy(*group_cols, "step").agg(
        expr("count_if(NOT high) AS lows"), expr("count_if(high) AS highs")
    )
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_counts = {
        f"{side}_below": F.sum(side).over(running_window) - col(side)
        for side in ("lows", "highs")
    }

    pair_count_sql = "highs * (lows_below + lows) + lows * highs_below"
    return (
        counts.withColumns(preceding_counts)
        .groupBy("user_id")
        .agg(
            expr(
                f"sum({pair_count_sql}) FILTER (WHERE score = 0 AND band IS NULL) AS n_pairs"
            ),
            *(
                expr(
                    f"sum(highs * lows_below) FILTER (WHERE score = {index}) AS {name}_right"
                )
                for index, name in enumerate(score_cols)
            ),
        )
        .where("n_pairs > 0")
    )
