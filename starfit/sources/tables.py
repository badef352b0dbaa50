"""Schemas and readers for the input tables, and the validation rule for ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
RATING_SCALE = tuple(RATING_STEP * step for step in range(1, 11))

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "item_id bigint, title string, genres string"
FEED_SCHEMA = f"message_id bigint, {RATINGS_SCHEMA}, logged_at timestamp"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, item_id bigint, ts bigint"
LINES_SCHEMA = "file_name string, raw_line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_valid_rating() -> Column:
    """Check that all four rating columns are non-null and the rating is in range. Never null; NaN is out of range."""
    not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    return expr(
        f"{not_null_expr} AND rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"
    )


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the ratings table, including duplicates."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog, which has one row per ``item_id``."""
    return read_table(spark, data_dir, "movies")
