"""Per-key residual aggregates used to fit and evaluate effects.

Input rows have a ``residual`` column and a ``held_out`` flag. There are five aggregates, or *moments*:

* ``n`` and ``total``: the count and sum over training rows;
* ``held_n``, ``held_total`` and ``held_squares``: the count, sum and sum of squares over held-out rows.

The first two define an effect, ``total / (n + shrinkage)``. The other three give the held-out error of any effect
in closed form, so the cost of a grid search scales with the number of keys rather than the number of ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starfit.functions.scores import rms_from_sum_squares

FITTED_SUMS = {"n": "count_if(NOT held_out)", "total": "sum(IF(held_out, 0, residual))"}
MOMENTS = FITTED_SUMS | {
    "held_n": "count_if(held_out)",
    "held_total": "sum(IF(held_out, residual, 0))",
    "held_squares": "sum(IF(held_out, residual * residual, 0))",
}


def aggregate_sums(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n`` and ``total`` per key. Both are 0 for a key with only held-out rows."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in FITTED_SUMS.items())
    )


def aggregate_moments(
    df: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute all five moments per key, plus any additional aggregates in ``also``."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in MOMENTS.items()), *also
    )


def prefix_sum_columns(sums: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to the ``n`` and ``total`` column names, so several such pairs can coexist in one row."""
    return sums.withColumnsRenamed({name: f"{prefix}{name}" for name in FITTED_SUMS})


def shrunk_mean(shrinkage: float, prefix: str = "") -> Column:
    """Return a key's effect: its mean residual shrunk towards 0, or 0 if it has no training rows."""
    return expr(
        f"IF({prefix}n > 0, {prefix}total / ({prefix}n + {float(shrinkage)!r}D), 0D)"
    )


def held_out_sse_sql(effect_sql: str) -> str:
    """Return SQL for a key's sum of squared held-out residuals after subtracting ``effect_sql``."""
    return f"held_squares - {effect_sql} * (2 * held_total - held_n * {effect_sql})"


def held_out_rmse(effect_sql: str) -> Column:
    """Return an aggregate over a moments table that computes the held-out RMSE after subtracting ``effect_sql``."""
    return rms_from_sum_squares(
        expr(f"sum({held_out_sse_sql(effect_sql)})"), F.sum("held_n")
    )
