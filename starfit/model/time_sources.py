"""Attribution of the time effect to a user's own session, to other users, or to leakage from future ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from starfit.functions.times import time_bucket
from starfit.model.fit import ModelFit
from starfit.operators.joins import lookup_join
from starfit.operators.moments import FITTED_SUMS, held_out_rmse, aggregate_moments
from starfit.sources.scratch import materialize

# Each source's rating count and residual sum, as SQL expressions over a table of moments.
_PER_SECOND_SOURCES = {
    "none": ("0", "0"),
    "all": ("all_n", "all_total"),
    "earlier": ("earlier_n", "earlier_total"),
}
_PER_USER_SOURCES = {
    "same_user": ("n", "total"),
    "other_users": ("all_n - n", "all_total - total"),
}


def attribute_time_effect(fit: ModelFit) -> DataFrame:
    """Return the held-out ``rmse`` when the time term is the mean residual of a subset of a bucket's training ratings.

    There is one row per ``source_name``: 'none', 'all', 'same_user', 'other_users', and 'earlier' for ratings with a
    strictly earlier timestamp. Of the ``n_validation`` held-out rows, ``n_covered`` have a rating from that source.
    """
    bucket = time_bucket(col("ts"), fit.parameter("time_window"))
    residuals = fit.residuals("user_genre").withColumn("time_bucket", bucket)
    # Rows are pre-aggregated per second, which bounds the size of a window partition even for a skewed bucket.
    bucket_window = Window.partitionBy("time_bucket").orderBy("ts")
    frame_ends = {"all": Window.unboundedFollowing, "earlier": -1}
    window_sums = {
        f"{source}_{name}": F.sum(name).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for source, end in frame_ends.items()
        for name in FITTED_SUMS
    }
    per_second = materialize(
        aggregate_moments(residuals, "time_bucket", "ts")
        .withColumns(window_sums)
        .where("held_n > 0")
    )
    per_bucket = per_second.select("time_bucket", "all_n", "all_total").dropDuplicates(
        ["time_bucket"]
    )
    per_user = materialize(
        aggregate_moments(residuals, "time_bucket", "user_id").where("held_n > 0")
    )
    user_source_rmse = _rmse_by_source(
        lookup_join(per_user, per_bucket, ["time_bucket"]), _PER_USER_SOURCES
    )
    return _rmse_by_source(per_second, _PER_SECOND_SOURCES).unionByName(
        user_source_rmse
    )


def _rmse_by_source(
    moments: DataFrame, sources: dict[str, tuple[str, str]]
) -> DataFrame:
    entries = (
        struct(
            lit(name).alias("source_name"),
            expr("coalesce(sum(held_n), 0) AS n_validation"),
            expr(f"coalesce(sum(held_n) FILTER (WHERE {n} > 0), 0) AS n_covered"),
            held_out_rmse(f"IF({n} > 0, try_divide({total}, {n}), 0D)").alias("rmse"),
        )
        for name, (n, total) in sources.items()
    )
    return moments.agg(array(*entries).alias("entries")).select(inline("entries"))
