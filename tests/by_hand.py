"""Pandas reference implementation of the splits and model. Shares nothing with the library, including tuning grids."""

import hashlib
import math
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
TERM_KEYS = {
    "item": ["item_id"],
    "user": ["user_id"],
    "genre": ["genres"],
    "user_genre": ["user_id", "genres"],
    "time": ["bucket"],
}
DEFAULT_TERM_PARAMS = {
    "item": 2.5,
    "user": 5,
    "genre": 0,
    "user_genre": 8,
    "time": 1920,
    "popularity": 0.1,
}
WINDOW_WIDTHS = [
    15,
    21,
    30,
    42,
    60,
    85,
    120,
    170,
    240,
    339,
    480,
    679,
    960,
    1358,
    1920,
    2715,
    3840,
    5431,
    7680,
    10861,
    15360,
    21722,
    30720,
    43445,
    61140,
    86400,
]
LAMBDA_GRID = [step / 4 for step in range(41)]
# Maps each hyperparameter to its model term and search grid.
PARAM_SWEEPS = {
    "item_lambda": ("item", LAMBDA_GRID),
    "user_lambda": ("user", LAMBDA_GRID),
    "genre_lambda": ("genre", LAMBDA_GRID),
    "user_genre_lambda": ("user_genre", [step / 2 for step in range(41)]),
    "time_window": ("time", WINDOW_WIDTHS),
    "loess_span": ("popularity", [step / 10 for step in range(1, 11)]),
}


class Tables:
    """A dataset's ratings joined with titles and genres, plus its splits and default model fits."""

    def __init__(self, folder: str):
        self.raw = [
            tuple(row.values())
            for row in pq.read_table(f"{folder}/ratings.parquet").to_pylist()
        ]
        self.movies = {
            row["item_id"]: row
            for row in pq.read_table(f"{folder}/movies.parquet").to_pylist()
        }
        valid_df = pd.DataFrame(
            [row for row in self.raw if None not in row and 0.5 <= row[2] <= 5],
            columns=RATING_COLUMNS,
        )
        for column in ("title", "genres"):
            valid_df[column] = [
                self.movies.get(item_id, {}).get(column) for item_id in valid_df.item_id
            ]
        self._folder, self.usable = folder, valid_df
        self.dev, self.holdout = split(valid_df, 10, "holdout:1")
        self.train, self.validation = split(self.dev, 9, "validation:1")

    @cached_property
    def on_all(self) -> pd.DataFrame:
        return fit(self.usable)

    @cached_property
    def on_train(self) -> pd.DataFrame:
        return fit(self.train, self.validation)

    @cached_property
    def on_dev(self) -> pd.DataFrame:
        return fit(self.dev, self.holdout)

    @cached_property
    def tuned_curves(self) -> dict[str, list[tuple]]:
        return compute_tuning_curves(self.train, self.validation)

    @cached_property
    def all_scores(self) -> pd.DataFrame:
        return all_scores(self.on_all)

    def other(self, table_name: str) -> list[dict]:
        """Read the rows of another table in the dataset folder."""
        return pq.read_table(f"{self._folder}/{table_name}.parquet").to_pylist()


def compute_tuning_curves(
    train_df: pd.DataFrame, validation_df: pd.DataFrame
) -> dict[str, list[tuple]]:
    """Compute each hyperparameter's validation curve given the earlier choices. Genre effects stay unregularized."""
    rows, curves = fit(train_df, validation_df, before="item"), {}
    for name, (term, grid) in PARAM_SWEEPS.items():
        curves[name] = curve(
            grid,
            [held_out_error(fit_reference_term(rows, term, value)) for value in grid],
        )
        rows = fit_reference_term(
            rows, term, 0 if term == "genre" else get_best_value(curves[name])
        )
    return curves


def get_best_value(points: list[tuple]) -> float:
    return next(value for _, value, _, is_best in points if is_best)


def all_scores(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute baseline and personalized scores for the cross join of all fitted users and items."""
    items_df = rows[
        ["item_id", "title", "genres", "n_item", "b_item", "b_genre"]
    ].drop_duplicates("item_id")
    user_genre_df = rows[["user_id", "genres", "b_user_genre"]].drop_duplicates(
        ["user_id", "genres"]
    )
    pairs_df = (
        rows[["user_id", "mu", "b_user"]]
        .drop_duplicates("user_id")
        .merge(items_df, how="cross")
    )
    pairs_df = pairs_df.merge(user_genre_df, how="left").fillna({"b_user_genre": 0})
    pairs_df["baseline"] = (
        pairs_df.mu + pairs_df.b_user + pairs_df.b_item + pairs_df.b_genre
    )
    return pairs_df.assign(personalized=pairs_df.baseline + pairs_df.b_user_genre)


def digests(rows: pd.DataFrame, salt: str) -> list[str]:
    keys = (
        f"{salt}:{user_id}:{item_id}:{ts}"
        for user_id, item_id, ts in zip(rows.user_id, rows.item_id, rows.ts)
    )
    return [hashlib.md5(key.encode()).hexdigest() for key in keys]


def split(
    rows: pd.DataFrame, sample_divisor: int, salt: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return stratified training and holdout sets, holding out only rows whose user and item also occur unsampled."""
    bin_edges = np.unique(np.quantile(rows.rating, [0, 0.25, 0.5, 0.75, 1]))
    hashed_df = rows.assign(
        stratum=np.searchsorted(bin_edges, rows.rating).clip(1),
        digest=digests(rows, salt),
    )
    strata = hashed_df.sort_values(["digest", "rating"]).groupby("stratum")
    is_sampled = (
        strata.cumcount() < strata.rating.transform("size") / sample_divisor
    ).sort_index()
    is_held_out = is_sampled & is_warm(rows, rows[~is_sampled])
    return rows[~is_held_out], rows[is_held_out]


def is_warm(rows: pd.DataFrame, train_df: pd.DataFrame) -> pd.Series:
    return rows.user_id.isin(train_df.user_id) & rows.item_id.isin(train_df.item_id)


def fit(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame | None = None,
    before: str | None = None,
) -> pd.DataFrame:
    """Fit the default terms preceding ``before`` and return both sets with ``mu``, ``b_<term>`` and ``residual``."""
    test_df = train_df[:0] if test_df is None else test_df
    rows = pd.concat(
        [train_df.assign(held_out=False), test_df.assign(held_out=True)],
        ignore_index=True,
    )
    rows = rows.assign(
        mu=train_df.rating.mean(), residual=rows.rating - train_df.rating.mean()
    )
    for term, value in DEFAULT_TERM_PARAMS.items():
        if term == before:
            break
        rows = fit_reference_term(rows, term, value)
    return rows


def fit_reference_term(rows: pd.DataFrame, term: str, param: float) -> pd.DataFrame:
    """Fit one term to the residuals. ``param`` is a regularization strength, window width in seconds or LOESS span."""
    if term == "popularity":
        points = rows[~rows.held_out].groupby("n_item").residual.mean()
        effect = rows.n_item.map({x: loess(points, x, param) for x in points.index})
        return rows.assign(b_popularity=effect, residual=rows.residual - effect)
    if term == "time":
        rows, param = rows.assign(bucket=rows.ts // param), 0
    groups = rows.assign(
        n=~rows.held_out, total=rows.residual * ~rows.held_out
    ).groupby(TERM_KEYS[term], dropna=False)
    n = groups.n.transform("sum")
    total = groups.total.transform("sum")
    effect = (total / (n + param)).fillna(0)
    return rows.assign(
        residual=rows.residual - effect,
        **{f"n_{term}": n, f"total_{term}": total, f"b_{term}": effect},
    )


def loess(points: pd.Series, x: int, span: float) -> float:
    offsets = points.index.to_numpy() - x
    bandwidth = np.sort(abs(offsets))[max(round(span * 10) * len(points) // 10, 1) - 1]
    in_window = abs(offsets) < bandwidth
    if in_window.sum() < 3:
        return points[x]
    scaled_offsets = offsets[in_window] / bandwidth
    return np.polyfit(
        scaled_offsets, points[in_window], 2, w=(1 - abs(scaled_offsets) ** 3) ** 1.5
    )[-1]


def root_mean_square(errors: pd.Series) -> float | None:
    return math.sqrt((errors**2).mean()) if len(errors) else None


def held_out_error(rows: pd.DataFrame) -> float | None:
    return root_mean_square(rows.residual[rows.held_out])


def curve(grid: list, errors: list[float]) -> list[tuple]:
    best_index = next(
        index for index, error in enumerate(errors) if error <= min(errors) + 1e-12
    )
    return [
        (index, value, error, index == best_index)
        for index, (value, error) in enumerate(zip(grid, errors))
    ]


def rank_by_score(
    rows: pd.DataFrame, score: pd.Series, tie_breaker: str, by: str | None = None
) -> pd.DataFrame:
    """Sort by descending score, rounded to nine decimals, and add the rank ``place``, overall or per ``by`` group."""
    sorted_df = rows.assign(order=-score.round(9), everyone=0).sort_values(
        ["order", tie_breaker]
    )
    return sorted_df.assign(place=sorted_df.groupby(by or "everyone").cumcount() + 1)
