"""Exploratory data analysis queries on the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import histograms, sessions, sketches, summaries
from starfit.operators.joins import with_catalog
from starfit.queries.sql import NEAREST_DAY, USABLE_CTE, to_timestamp
from starfit.sources.tables import read_movies, read_table, read_valid_ratings


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join item titles and genres onto every row of the ratings table, including invalid rows."""
    return with_catalog(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


ENRICH_RATINGS_SQL = "SELECT user_id, item_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (item_id)"


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range ratings, duplicates and ratings of items missing from the catalog."""
    return summaries.audit_ratings(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


RATINGS_AUDIT_SQL = f"""
WITH {USABLE_CTE}
SELECT count(*) AS n_rows, count(*) - count(user_id) AS n_null_user, count(*) - count(item_id) AS n_null_item,
       count(*) - count(rating) AS n_null_rating, count(*) - count(ts) AS n_null_ts,
       count(*) FILTER (rating::VARCHAR LIKE '%nan' OR rating < 0.5 OR rating > 5) AS n_off_scale,
       (SELECT count(*) FROM usable) AS n_usable,
       (SELECT count(*) FROM usable WHERE rating * 2 != floor(rating * 2)) AS n_off_step,
       (SELECT count(*) - count(DISTINCT (user_id, item_id, rating, ts)) FROM usable) AS n_repeats,
       (SELECT count(*) FROM (SELECT 1 FROM usable GROUP BY user_id, item_id HAVING count(*) > 1)) AS n_repeated_pairs,
       (SELECT count(*) FROM usable ANTI JOIN movies USING (item_id)) AS n_unlisted
FROM ratings"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ratings in one row: time span, counts, averages and the busiest day."""
    return summaries.dataset_summary(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


DATASET_SUMMARY_SQL = f"""
WITH {USABLE_CTE}, busiest AS (SELECT {NEAREST_DAY} AS day, count(*) AS n FROM usable
    GROUP BY ALL ORDER BY n DESC, day LIMIT 1)
SELECT {to_timestamp("min(ts)")} AS first_time, {to_timestamp("max(ts)")} AS last_time,
       date_diff('day', first_time::DATE, last_time::DATE) + 1 AS days_spanned,
       count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
       count(DISTINCT genres) AS n_genre_strings, n_ratings / days_spanned AS ratings_per_day,
       n_ratings / nullif(n_items, 0) AS ratings_per_item, n_ratings / nullif(n_users, 0) AS ratings_per_user,
       (SELECT day FROM busiest) AS busiest_day, (SELECT n FROM busiest) AS busiest_day_ratings
FROM usable LEFT JOIN movies USING (item_id)"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating values."""
    return histograms.rating_histogram(read_valid_ratings(spark, data_dir))


_RATING_BINS = """CAST(ceil(rating / (5.5 / 99) - 0.5) AS INTEGER) AS bin_index,
       (bin_index - 0.5) * (5.5 / 99) AS lo, (bin_index + 0.5) * (5.5 / 99) AS hi"""
RATING_HISTOGRAM_SQL = f"WITH {USABLE_CTE} SELECT *, count(*) AS n FROM (SELECT {_RATING_BINS} FROM usable) GROUP BY ALL"


def rating_histogram_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating histograms for the periods before and since half-star ratings were introduced."""
    return histograms.rating_histogram_by_era(read_valid_ratings(spark, data_dir))


RATING_HISTOGRAM_BY_ERA_SQL = f"""
WITH {USABLE_CTE}
SELECT *, count(*) AS n
FROM (SELECT if(ts < {histograms.HALF_STAR_START}, 'before', 'from') AS era, {_RATING_BINS} FROM usable) GROUP BY ALL"""


def first_half_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamp of the first non-integer rating."""
    return summaries.find_first_half_star(read_valid_ratings(spark, data_dir))


FIRST_HALF_STAR_SQL = f"""
WITH {USABLE_CTE}
SELECT first_ts, {to_timestamp("first_ts")} AS first_time,
       (SELECT count(*) FROM usable WHERE first_ts IS NULL OR ts < first_ts) AS n_before,
       (SELECT count(*) FROM usable WHERE ts >= first_ts) AS n_from
FROM (SELECT min(ts) AS first_ts FROM usable WHERE rating % 1 != 0)"""


def ratings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per day over the full history to reveal spikes and gaps."""
    return summaries.ratings_per_day(read_valid_ratings(spark, data_dir))


RATINGS_PER_DAY_SQL = f"WITH {USABLE_CTE} SELECT {NEAREST_DAY} AS rating_day, count(*) AS n FROM usable GROUP BY ALL"


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of rating counts per item."""
    return histograms.activity_histogram(read_valid_ratings(spark, data_dir), "item_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of rating counts per user."""
    return histograms.activity_histogram(read_valid_ratings(spark, data_dir), "user_id")


_ACTIVITY_HISTOGRAM_TEMPLATE = f"""
WITH {USABLE_CTE}, sizes AS (SELECT log10(count(*)) AS x FROM usable GROUP BY {{key}})
SELECT bin_index, pow(10, (bin_index - 0.5) * w) AS lo, pow(10, (bin_index + 0.5) * w) AS hi, count(*) AS n
FROM (SELECT w, CAST(ceil(x / w - 0.5 - 1e-8) AS INTEGER) AS bin_index
      FROM sizes, (SELECT if(max(x) = min(x), 0.1, (max(x) - min(x)) / 49) AS w FROM sizes))
GROUP BY ALL"""
ITEM_POPULARITY_HISTOGRAM_SQL = _ACTIVITY_HISTOGRAM_TEMPLATE.format(key="item_id")
USER_ACTIVITY_HISTOGRAM_SQL = _ACTIVITY_HISTOGRAM_TEMPLATE.format(key="user_id")


def first_and_last_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest and the ten latest ratings, with titles and genres."""
    return summaries.first_and_last(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


FIRST_AND_LAST_RATINGS_SQL = f"""
WITH {USABLE_CTE}
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY sign * ts, user_id, item_id, rating) AS INTEGER)
       AS place,
       user_id, item_id, rating, ts, title, genres
FROM usable LEFT JOIN movies USING (item_id), (VALUES ('first', 1), ('last', -1)) AS sides(side, sign)
QUALIFY place <= 10"""


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct individual genres of rated items."""
    return summaries.genre_vocabulary(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


GENRE_VOCABULARY_SQL = f"""
WITH {USABLE_CTE}
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS place, count(DISTINCT item_id) AS n_items
FROM (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies SEMI JOIN usable USING (item_id))
WHERE genre != '' GROUP BY genre"""


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per individual genre, across all combinations that include it."""
    return summaries.genre_profile(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


GENRE_RATING_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT genre, count(DISTINCT item_id) AS n_items, count(*) AS n, avg(rating) AS avg_rating,
       stddev_samp(rating) / sqrt(n) AS se
FROM usable JOIN (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies) USING (item_id)
WHERE genre != '' GROUP BY genre"""


def top_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genre combinations with the most ratings."""
    return summaries.top_genre_combinations(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


TOP_GENRE_COMBINATIONS_SQL = f"""
WITH {USABLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, genres NULLS LAST) AS INTEGER) AS place, genres, count(*) AS n
FROM usable LEFT JOIN movies USING (item_id) GROUP BY genres QUALIFY place <= 10"""


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item with its title, genres, rating count and mean rating."""
    return summaries.item_profile(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


ITEM_RATING_PROFILE_SQL = f"""
WITH {USABLE_CTE}
SELECT item_id, title, genres, count(*) AS n, avg(rating) AS avg_rating FROM usable LEFT JOIN movies USING (item_id)
GROUP BY ALL"""


def item_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the item's rating count to each rating as a popularity feature."""
    return summaries.with_key_count(read_valid_ratings(spark, data_dir), "item_id")


ITEM_COUNT_WINDOW_SQL = (
    f"WITH {USABLE_CTE} SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM usable"
)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings and compute the per-session bias (``mood``).

    ``mood`` is the session's mean rating minus the user's overall mean, the suspected cause of the time effect.
    """
    return sessions.user_sessions(read_valid_ratings(spark, data_dir))


SESSION_CTES = """
paused AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1920 AS opens FROM usable),
sittings AS (
    SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, avg(rating) AS avg_rating
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM paused)
    GROUP BY user_id, sitting)"""
USER_SESSIONS_SQL = f"""
WITH {USABLE_CTE}, {SESSION_CTES}
SELECT sittings.*, avg_rating - usual AS mood
FROM sittings JOIN (SELECT user_id, avg(rating) AS usual FROM usable GROUP BY ALL) USING (user_id)"""


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, items and user-item pairs, per year and overall."""
    return sketches.estimate_distinct_by_year(read_valid_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of rating counts per user and per item, since averages hide skew."""
    return sketches.estimate_activity_quantiles(read_valid_ratings(spark, data_dir))


def approx_most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent items that account for at least 0.2% of all ratings."""
    return sketches.find_frequent_items(read_valid_ratings(spark, data_dir))
