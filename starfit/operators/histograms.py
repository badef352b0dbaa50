"""Histograms with right-closed bins centred on multiples of the bin width. Empty bins are omitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, log10

RATING_AXIS_END = 5.5
# Unix timestamp at which the site began to accept half-star ratings: 2003-02-12 17:31:34 UTC.
HALF_STAR_START = 1_045_071_094

_FALLBACK_BIN_WIDTH = 0.1
# Keeps a value on a bin's right edge inside that bin despite floating-point error in the logarithm.
_BIN_EDGE_TOLERANCE = 1e-8


def rating_histogram(
    ratings: DataFrame, *group_cols: str, bins: int = 100
) -> DataFrame:
    """Return a rating histogram per group, with ``bin_index``, edges ``lo`` and ``hi``, and count ``n``."""
    width_sql = f"{RATING_AXIS_END / (bins - 1)!r}D"
    counts = ratings.groupBy(
        *group_cols, expr(f"INT(ceil(rating / {width_sql} - 0.5D)) AS bin_index")
    ).count()
    edges = (
        f"(bin_index - 0.5D) * {width_sql} AS lo",
        f"(bin_index + 0.5D) * {width_sql} AS hi",
    )
    return counts.selectExpr(*group_cols, "bin_index", *edges, "count AS n")


def rating_histogram_by_era(
    ratings: DataFrame, cutoff: int = HALF_STAR_START
) -> DataFrame:
    """Return a rating histogram per ``era``: 'before' the ``cutoff`` timestamp, and 'from' it onwards."""
    return rating_histogram(
        ratings.selectExpr("rating", f"IF(ts < {cutoff}, 'before', 'from') AS era"),
        "era",
    )


def count_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count the ratings per key as ``n``."""
    return ratings.groupBy(*keys).agg(count("*").alias("n"))


def activity_histogram(ratings: DataFrame, key: str, bins: int = 50) -> DataFrame:
    """Count the users or items (``n``) with between ``lo`` and ``hi`` ratings, using logarithmic bins."""
    frequencies = count_by(ratings, key).groupBy(log10("n").alias("x")).count()
    width_sql = (
        f"IF(max(x) > min(x), (max(x) - min(x)) / {bins - 1}, {_FALLBACK_BIN_WIDTH}D)"
    )
    with_width = frequencies.withColumn(
        "width", frequencies.selectExpr(width_sql).scalar()
    )
    grouped = with_width.groupBy(
        "width",
        expr(f"INT(ceil(x / width - 0.5D - {_BIN_EDGE_TOLERANCE})) AS bin_index"),
    )
    edges = (
        "pow(10, (bin_index - 0.5D) * width) AS lo",
        "pow(10, (bin_index + 0.5D) * width) AS hi",
    )
    return grouped.agg(F.sum("count").alias("n")).selectExpr("bin_index", *edges, "n")
