"""Summary statistics for valid ratings, and a data quality audit for raw ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnull,
    timestamp_seconds,
)

from starfit.functions.text import split_genres
from starfit.functions.times import nearest_day, utc_date
from starfit.operators.histograms import count_by
from starfit.operators.joins import lookup_join, measured, with_catalog
from starfit.operators.ranking import rank_all, top_k
from starfit.operators.splits import stack
from starfit.sources.tables import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    RATING_STEP,
    is_valid_rating,
)


def item_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and ``avg_rating`` for each rated item."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n"), avg("rating").alias("avg_rating")
    )


def item_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return :func:`item_means` with titles and genres, which are null for items missing from the catalog."""
    return (
        item_means(ratings)
        .join(movies, "item_id", "left")
        .select("item_id", "title", "genres", "n", "avg_rating")
    )


def with_key_count(ratings: DataFrame, key: str) -> DataFrame:
    """Add a column ``n`` with the number of ratings that share each row's key.

    A window partitioned by the key would give the same result, but would send all rows of a hot key to one task.
    """
    return lookup_join(ratings, measured(count_by(ratings, key)), [key])


def ratings_per_day(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` per ``rating_day``, the nearest UTC midnight. Days without ratings are omitted."""
    return count_by(
        ratings.select(nearest_day(col("ts")).alias("rating_day")), "rating_day"
    )


def first_and_last(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` earliest (``side`` 'first') and latest ('last') ratings, with their titles and genres."""
    tiebreakers = ("user_id", "item_id", "rating")
    first_last_df = stack(
        "side",
        first=top_k(ratings, ["ts", *tiebreakers], k),
        last=top_k(ratings, [-col("ts"), *tiebreakers], k),
    )
    return with_catalog(first_last_df.select("side", "place", *RATING_COLUMNS), movies)


def find_first_half_star(ratings: DataFrame) -> DataFrame:
    """Return the time of the first non-integer rating, and the rating counts before it and from that time on."""
    first_ts = ratings.where("rating != floor(rating)").agg(F.min("ts")).scalar()
    counts_df = ratings.withColumn("first_ts", first_ts).selectExpr(
        "min(first_ts) AS first_ts",
        "count(*) AS n",
        "count_if(ts >= first_ts) AS n_from",
    )
    first_time_expr = "timestamp_seconds(first_ts) AS first_time"
    return counts_df.selectExpr(
        "first_ts", first_time_expr, "n - n_from AS n_before", "n_from"
    )


def genre_combinations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and rated item count ``n_items`` for each distinct ``genres`` string."""
    items_df = item_profile(ratings, movies)
    return items_df.groupBy("genres").agg(
        F.sum("n").alias("n"), count("*").alias("n_items")
    )


def top_genre_combinations(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` genre strings with the most ratings. Items without genres are ranked as one group."""
    sort_cols = [-col("n"), isnull("genres"), "genres"]
    return top_k(genre_combinations(ratings, movies).drop("n_items"), sort_cols, k)


def genre_vocabulary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each distinct ``genre`` of the rated items, its rank ``place`` in code point order, and its item count."""
    exploded_df = genre_combinations(ratings, movies).withColumn(
        "genre", explode(split_genres(col("genres")))
    )
    genres_df = exploded_df.groupBy("genre").agg(F.sum("n_items").alias("n_items"))
    return rank_all(genres_df, ["genre"], "place").selectExpr(
        "genre", "INT(place) AS place", "n_items"
    )


def genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rated item count, rating count ``n``, ``avg_rating`` and its standard error ``se`` per ``genre``."""
    agg_exprs = (
        "count(*) AS n",
        "sum(rating) AS total",
        "sum(rating * rating) AS squares",
    )
    items_df = (
        ratings.groupBy("item_id").agg(*map(expr, agg_exprs)).join(movies, "item_id")
    )
    by_genre = items_df.withColumn(
        "genre", explode(split_genres(col("genres")))
    ).groupBy("genre")
    totals_df = by_genre.agg(
        count("*").alias("n_items"),
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
    )
    se_expr = (
        "sqrt(try_divide(greatest(squares - total * total / n, 0), n - 1) / n) AS se"
    )
    return totals_df.selectExpr(
        "genre", "n_items", "n", "total / n AS avg_rating", se_expr
    )


def summarize_splits(ratings: DataFrame, by: str) -> DataFrame:
    """Return rating, user and item counts, ratings per item, and the mean rating for each value of ``by``."""
    count_exprs = (
        "count(*) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT item_id) AS n_items",
    )
    mean_exprs = (
        "count(*) / count(DISTINCT item_id) AS ratings_per_item",
        "avg(rating) AS avg_rating",
    )
    return ratings.groupBy(by).agg(*map(expr, count_exprs + mean_exprs))


def dataset_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the time span, counts of ratings, items, users and genre strings, and the busiest day."""
    items_df = ratings.groupBy("item_id").agg(
        *map(expr, ("count(*) AS n", "min(ts) AS first", "max(ts) AS last"))
    )
    summary_df = items_df.join(
        movies.select("item_id", "genres"), "item_id", "left"
    ).agg(
        timestamp_seconds(F.min("first")).alias("first_time"),
        timestamp_seconds(F.max("last")).alias("last_time"),
        (datediff(utc_date(F.max("last")), utc_date(F.min("first"))) + 1)
        .cast("long")
        .alias("days_spanned"),
        expr("coalesce(sum(n), 0) AS n_ratings"),
        count("*").alias("n_items"),
        count_distinct("genres").alias("n_genre_strings"),
    )
    n_users = ratings.agg(count_distinct("user_id")).scalar()
    busiest_day = (
        ratings_per_day(ratings)
        .selectExpr("min_by((rating_day, n), (-n, rating_day))")
        .scalar()
    )
    return summary_df.withColumns(
        {"n_users": n_users, "busiest": busiest_day}
    ).selectExpr(
        "first_time",
        "last_time",
        "days_spanned",
        "n_ratings",
        "n_items",
        "n_users",
        "n_genre_strings",
        "try_divide(n_ratings, days_spanned) AS ratings_per_day",
        "try_divide(n_ratings, n_items) AS ratings_per_item",
        "try_divide(n_ratings, n_users) AS ratings_per_user",
        "busiest.rating_day AS busiest_day",
        "busiest.n AS busiest_day_ratings",
    )


def audit_ratings(raw_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with a count per data quality check. Columns after ``n_usable`` cover valid rows only."""
    checks = {
        "n_rows": "true",
        "n_null_user": "user_id IS NULL",
        "n_null_item": "item_id IS NULL",
        "n_null_rating": "rating IS NULL",
        "n_null_ts": "ts IS NULL",
        "n_off_scale": f"isnan(rating) OR rating < {MIN_RATING} OR rating > {MAX_RATING}",
        "n_usable": "usable",
        "n_off_step": f"usable AND rating % {RATING_STEP} != 0",
    }
    by_item = raw_ratings.withColumn("usable", is_valid_rating()).groupBy("item_id")
    counts_df = (
        by_item.agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            )
        )
        .join(movies.selectExpr("item_id", "true AS listed"), "item_id", "left")
        .withColumn("n_unlisted", expr("IF(listed, 0, n_usable)"))
        .selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in (*checks, "n_unlisted"))
        )
    )
    duplicate_counts_df = (
        count_by(raw_ratings.where(is_valid_rating()), *RATING_COLUMNS)
        .groupBy("user_id", "item_id")
        .agg(F.sum("n").alias("n"), count("*").alias("n_distinct"))
        .selectExpr(
            "struct(coalesce(sum(n - n_distinct), 0) AS n_repeats, count_if(n > 1) AS n_repeated_pairs)"
        )
    )
    return counts_df.withColumn("repeats", duplicate_counts_df.scalar()).select(
        *checks, "repeats.*", "n_unlisted"
    )
