"""Common table expressions (CTEs) used to build the ``..._SQL`` statements of the queries.

They use row-level window functions and evaluate every candidate on every row, so they are independent of the
optimizations in the Spark jobs.
"""

from collections.abc import Mapping, Sequence

from starfit.model.parameters import DEFAULT_PARAMETERS, GRIDS

# Parquet statistics exclude NaN, and DuckDB skips numeric filters that the statistics appear to satisfy,
# so NaN is detected with a string comparison.
IS_USABLE = """user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
               AND rating BETWEEN 0.5 AND 5 AND rating::VARCHAR NOT LIKE '%nan'"""
USABLE_CTE = (
    f"usable AS (SELECT user_id, item_id, rating, ts FROM ratings WHERE {IS_USABLE})"
)
NEAREST_DAY = "DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER)"


def to_timestamp(seconds_expr: str) -> str:
    """Return a SQL expression that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(CAST({seconds_expr} AS BIGINT) * 1000000)"


def digest(salt: str) -> str:
    """Return a SQL expression for the salted hash of a rating."""
    return f"md5(concat_ws(':', '{salt}', user_id, item_id, ts))"


def split_ctes(
    source_table: str, sample_divisor: int, salt: str, train_table: str, test_table: str
) -> str:
    """Build CTEs for a warm-start split of ``source_table``. ``<test_table>_draw`` has each row's stratum and flags."""
    return f"""
{test_table}_breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM {source_table}),
{test_table}_strata AS (
    SELECT user_id, item_id, rating, ts, CAST(greatest(1, len([b FOR b IN breaks IF b < rating])) AS INTEGER) AS stratum
    FROM {source_table}, {test_table}_breaks),
{test_table}_sample AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {digest(salt)}, rating)
              <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_divisor}) AS sampled
    FROM {test_table}_strata),
{test_table}_draw AS MATERIALIZED (
    SELECT *, sampled AND NOT bool_and(sampled) OVER (PARTITION BY user_id)
                      AND NOT bool_and(sampled) OVER (PARTITION BY item_id) AS drawn
    FROM {test_table}_sample),
{train_table} AS (SELECT user_id, item_id, rating, ts FROM {test_table}_draw WHERE NOT drawn),
{test_table} AS (SELECT user_id, item_id, rating, ts FROM {test_table}_draw WHERE drawn)"""


def validation_split_ctes(seed: int) -> str:
    """Build CTEs that split ``dev`` into ``train`` and ``validation``."""
    return split_ctes("dev", 9, f"validation:{seed}", "train", "validation")


HOLDOUT_SPLIT_CTES = split_ctes("usable", 10, "holdout:1", "dev", "holdout")
TWO_WAY_SPLIT_CTES = f"{USABLE_CTE}, {HOLDOUT_SPLIT_CTES}"
THREE_WAY_SPLIT_CTES = f"{TWO_WAY_SPLIT_CTES}, {validation_split_ctes(1)}"


def grid(candidates: Sequence[float]) -> str:
    """Build an inline table with the columns ``grid_index`` and ``candidate``."""
    sql_type = "BIGINT" if isinstance(candidates[0], int) else "DOUBLE"
    rows = ", ".join(
        f"({index}, {value}::{sql_type})" for index, value in enumerate(candidates)
    )
    return f"(VALUES {rows}) AS grid(grid_index, candidate)"


def curve(errors_sql: str, candidates: Sequence[float]) -> str:
    """Build a tuning curve query from a query that returns ``grid_index`` and ``error``."""
    return f"""
    SELECT grid_index, candidate, rmse, grid_index = coalesce(min(grid_index) FILTER (good) OVER (), 0) AS is_best
    FROM (SELECT *, rmse <= min(rmse) OVER () + 1e-12 AS good
          FROM {grid(candidates)}
          LEFT JOIN (SELECT grid_index, sqrt(favg(error * error)) AS rmse FROM ({errors_sql}) GROUP BY ALL)
          USING (grid_index))"""


def loess_weights(points_sql: str, targets_sql: str, spans_sql: str) -> str:
    """Build a query for each point's LOESS ``weight`` at every combination of ``target`` and ``span``."""
    window = "OVER (PARTITION BY span, target)"
    return f"""
    WITH pairs AS (
        SELECT span, target, x, y, abs(x - target) AS distance,
               row_number() OVER (PARTITION BY span, target ORDER BY abs(x - target), x) AS nearness,
               greatest(1, floor(span * count(*) {window} + 1e-9)) AS size
        FROM ({points_sql}), (SELECT DISTINCT target FROM ({targets_sql})), ({spans_sql})),
    reached AS (
        SELECT *, max(distance) FILTER (nearness = size) {window} AS reach, x - max(x) FILTER (nearness = 1) {window} AS z
        FROM pairs),
    kernel AS (
        SELECT *, if(distance < reach, pow(1 - pow(distance / reach, 3), 3), 0) AS w FROM reached
        WHERE nearness <= size),
    line AS (SELECT *, z - sum(w * z) {window} / sum(w) {window} AS p1, count_if(w > 0) {window} AS n_weighted FROM kernel),
    bend AS (
        SELECT *, p1 + target - x AS t1, sum(w * pow(p1, 3)) {window} / sum(w * p1 * p1) {window} AS tilt,
               sum(w * p1 * p1) {window} / sum(w) {window} AS lift
        FROM line),
    parabola AS (SELECT *, p1 * (p1 - tilt) - lift AS p2, t1 * (t1 - tilt) - lift AS t2 FROM bend)
    SELECT span, target, x, y,
           if(n_weighted < 3, CAST(nearness = 1 AS DOUBLE),
              w * (1 / sum(w) {window} + t1 * p1 / sum(w * p1 * p1) {window} + t2 * p2 / sum(w * p2 * p2) {window})) AS weight
    FROM parabola"""


def parameter(name: str, presets: Mapping[str, float]) -> str:
    """Return a SQL expression for a parameter's preset value, falling back to the best candidate on its curve."""
    return (
        f"{presets[name]}::DOUBLE"
        if name in presets
        else f"(SELECT candidate FROM {name}_curve WHERE is_best)"
    )


def model(
    train_table: str,
    test_table: str | None = None,
    presets: Mapping[str, float] = DEFAULT_PARAMETERS,
) -> str:
    """Build CTEs that fit the model on ``train_table`` and score both tables, flagging test rows as ``held_out``.

    ``after_<term>`` contains every row with ``mu``, the ``residual`` and, for each term so far, ``b_<term>`` and the
    per-key aggregates ``<term>_n`` and ``<term>_total``. ``<parameter>_curve`` is a parameter's tuning curve.
    """

    def key_stats_cte(term: str, source_table: str, keys: str) -> str:
        return f"""
{term}_keys AS MATERIALIZED (
    SELECT *, fsum(residual) FILTER (NOT held_out) OVER (PARTITION BY {keys}) AS {term}_total,
              count(*) FILTER (NOT held_out) OVER (PARTITION BY {keys}) AS {term}_n
    FROM {source_table})"""

    def lambda_curve_cte(term: str) -> str:
        errors_sql = f"""SELECT grid_index, residual - coalesce({term}_total / ({term}_n + candidate), 0) AS error
                     FROM {term}_keys, {grid(GRIDS[f"{term}_lambda"])} WHERE held_out"""
        return f"{term}_lambda_curve AS MATERIALIZED ({curve(errors_sql, GRIDS[f'{term}_lambda'])})"

    def residual_cte(term: str, effect_expr: str) -> str:
        return f"""after_{term} AS MATERIALIZED (
    SELECT * REPLACE (residual - b_{term} AS residual) FROM (SELECT *, {effect_expr} AS b_{term} FROM {term}_keys))"""

    def regularized_effect(term: str) -> str:
        return f"{term}_total / ({term}_n + {parameter(f'{term}_lambda', presets)})"

    def loess_sql(spans_sql: str) -> str:
        weights_sql = loess_weights(
            "FROM count_points", "SELECT x AS target FROM count_points", spans_sql
        )
        return f"SELECT span, target AS item_n, sum(weight * y) AS smooth FROM ({weights_sql}) GROUP BY ALL"

    window_errors_sql = f"""
        SELECT grid_index, residual - coalesce(favg(residual) FILTER (NOT held_out)
                                               OVER (PARTITION BY candidate, floor(ts / candidate)), 0) AS error
        FROM after_user_genre, {grid(GRIDS["time_window"])} QUALIFY held_out"""
    span_errors_sql = f"""
        SELECT grid_index, residual - smooth AS error
        FROM after_time JOIN ({loess_sql(f"SELECT candidate AS span FROM {grid(GRIDS['loess_span'])}")}) USING (item_n)
        JOIN {grid(GRIDS["loess_span"])} ON candidate = span WHERE held_out"""
    test_union_sql = (
        f"UNION ALL BY NAME SELECT *, true AS held_out FROM {test_table}"
        if test_table
        else ""
    )
    return f"""
after_mean AS MATERIALIZED (
    SELECT *, rating - mu AS residual
    FROM (SELECT *, false AS held_out FROM {train_table} {test_union_sql}) LEFT JOIN movies USING (item_id),
         (SELECT favg(rating) AS mu FROM {train_table})),
{key_stats_cte("item", "after_mean", "item_id")}, {lambda_curve_cte("item")}, {residual_cte("item", regularized_effect("item"))},
{key_stats_cte("user", "after_item", "user_id")}, {lambda_curve_cte("user")}, {residual_cte("user", regularized_effect("user"))},
{key_stats_cte("genre", "after_user", "genres")}, {lambda_curve_cte("genre")}, {residual_cte("genre", "genre_total / genre_n")},
{key_stats_cte("user_genre", "after_genre", "user_id, genres")}, {lambda_curve_cte("user_genre")},
{residual_cte("user_genre", f"coalesce({regularized_effect('user_genre')}, 0)")},
time_window_curve AS MATERIALIZED ({curve(window_errors_sql, GRIDS["time_window"])}),
bucketed AS (
    SELECT *, CAST(floor(ts / {parameter("time_window", presets)}) AS BIGINT) AS time_bucket FROM after_user_genre),
{key_stats_cte("time", "bucketed", "time_bucket")}, {residual_cte("time", "coalesce(time_total / time_n, 0)")},
count_points AS MATERIALIZED (SELECT item_n AS x, favg(residual) AS y FROM after_time WHERE NOT held_out GROUP BY ALL),
loess_span_curve AS MATERIALIZED ({curve(span_errors_sql, GRIDS["loess_span"])}),
popularity_keys AS (
    FROM after_time LEFT JOIN ({loess_sql(f"SELECT {parameter('loess_span', presets)} AS span")}) USING (item_n)),
{residual_cte("popularity", "smooth")}"""


def parameter_ledger(seed: int, presets: Mapping[str, float]) -> str:
    """Build a query that returns the seed and the six parameters of :func:`model`."""
    selects = [
        f"SELECT 1 AS step, 'seed' AS param_name, {seed}::DOUBLE AS param_value, NULL::DOUBLE AS rmse"
    ]
    for step, name in enumerate(GRIDS, start=2):
        rmse_expr = (
            "NULL"
            if name in presets
            else f"(SELECT rmse FROM {name}_curve WHERE is_best)"
        )
        selects.append(
            f"SELECT {step}, '{name}', {parameter(name, presets)}, {rmse_expr}"
        )
    return " UNION ALL ".join(selects)


_SQUARED_ERRORS = {
    "random": "list_avg([pow(rating - half_stars / 2, 2) FOR half_stars IN range(1, 11)])",
    "mean": "pow(rating - mu, 2)",
    "item": "pow(rating - mu - item_total / item_n, 2)",
    "item_reg": "pow(rating - mu - b_item, 2)",
    "user": "pow(rating - mu - b_item - user_total / user_n, 2)",
    "user_reg": "pow(rating - mu - b_item - b_user, 2)",
    "genre": "pow(rating - mu - b_item - b_user - b_genre, 2)",
    "user_genre": "pow(rating - mu - b_item - b_user - b_genre - coalesce(user_genre_total / user_genre_n, 0), 2)",
    "user_genre_reg": "pow(rating - mu - b_item - b_user - b_genre - b_user_genre, 2)",
    "time": "pow(rating - mu - b_item - b_user - b_genre - b_user_genre - b_time, 2)",
    "popularity": "pow(residual, 2)",
}
SCORE_TABLE = " UNION ALL ".join(
    f"SELECT {step} AS step, '{name}' AS model_name, round(sqrt(favg({error_expr})), 5) AS rmse "
    "FROM after_popularity WHERE held_out"
    for step, (name, error_expr) in enumerate(_SQUARED_ERRORS.items(), start=1)
)
PREDICTION = "mu + b_item + b_user + b_genre + b_user_genre + b_time + b_popularity"
FULL_MODEL_RMSE = (
    "SELECT sqrt(favg(residual * residual)) FROM after_popularity WHERE held_out"
)


def run_summary(seed: int, presets: Mapping[str, float]) -> str:
    """Build a query that unions the parameter table and the validation scores of :func:`model`."""
    return f"""
SELECT 'parameter' AS section_name, step, param_name AS label, param_value AS amount
FROM ({parameter_ledger(seed, presets)})
UNION ALL SELECT 'validation', * FROM ({SCORE_TABLE})"""


def presets_from_table(table_name: str) -> dict[str, str]:
    """Return presets for :func:`model` as subqueries on a table built by :func:`parameter_ledger`."""
    return {
        name: f"(SELECT param_value FROM {table_name} WHERE param_name = '{name}')"
        for name in GRIDS
    }
