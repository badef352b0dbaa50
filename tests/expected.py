"""Expected results of the built-in queries, computed in pandas without the library's code, constants or SQL.

:data:`CHECKS` maps each query name to a function that validates its result against the input :class:`Tables`.
"""

import datetime
import math
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa

from tests import by_hand, dense
from tests.by_hand import (
    RATING_COLUMNS,
    Tables,
    rank_by_score,
    fit,
    held_out_error,
    root_mean_square,
    fit_reference_term,
)
from tests.support import assert_rows

CHECKS: dict[str, Callable[[pa.Table, Tables], None]] = {}
USER_ITEM_KEY = ["user_id", "item_id"]


def exactly(
    expected: Callable[[Tables], Iterable], name: str | None = None
) -> Callable:
    """Register a function that returns a query's expected rows."""

    def check(result: pa.Table, tables: Tables) -> None:
        rows = expected(tables)
        rows = rows.itertuples(index=False) if isinstance(rows, pd.DataFrame) else rows
        assert_rows(result, [map(plain, row) for row in rows])

    CHECKS[name or expected.__name__] = check
    return expected


def roughly(check: Callable[[pd.DataFrame, Tables], None]) -> Callable:
    """Register a function that asserts properties of a result that is approximate or not uniquely determined."""
    CHECKS[check.__name__] = lambda result, tables: check(result.to_pandas(), tables)
    return check


def plain(value):
    return (
        None
        if pd.isna(value)
        else value.item() if isinstance(value, np.generic) else value
    )


def epoch_to_datetime(seconds: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(seconds))


def extract_years(df: pd.DataFrame) -> pd.Series:
    return df.ts.map(lambda ts: epoch_to_datetime(ts).year)


def explode_genres(df: pd.DataFrame) -> pd.DataFrame:
    genre_lists = [
        sorted(set(genres.split("|")) - {""}) for genres in df.genres.fillna("")
    ]
    return df.assign(genre=genre_lists).explode("genre").dropna(subset="genre")


def compute_rating_histogram(df: pd.DataFrame) -> list[tuple]:
    width = 5.5 / 99
    bins = Counter(math.ceil(rating / width - 0.5) for rating in df.rating)
    return [
        (index, (index - 0.5) * width, (index + 0.5) * width, n)
        for index, n in bins.items()
    ]


def activity_bins(key: str, tables: Tables) -> list[tuple]:
    log_counts = np.log10(tables.usable.groupby(key).size())
    width = (log_counts.max() - log_counts.min()) / 49
    bins = Counter(math.ceil(x / width - 0.5 - 1e-8) for x in log_counts)
    return [
        (index, 10 ** ((index - 0.5) * width), 10 ** ((index + 0.5) * width), n)
        for index, n in bins.items()
    ]


def usual_curve(name: str, tables: Tables) -> list[tuple]:
    term, grid = by_hand.PARAM_SWEEPS[name]
    df = fit(tables.train, tables.validation, before=term)
    return by_hand.curve(
        grid, [held_out_error(fit_reference_term(df, term, value)) for value in grid]
    )


def rank_items_by_effect(shrinkage: float, tables: Tables) -> pd.DataFrame:
    items = fit_reference_term(
        fit(tables.usable, before="item"), "item", shrinkage
    ).drop_duplicates("item_id")
    return rank_by_score(items, items.b_item, "item_id")


def top_items(shrinkage: float, places: int, tables: Tables) -> pd.DataFrame:
    return rank_items_by_effect(shrinkage, tables)[:10].round(places)[
        ["place", "item_id", "title", "n_item", "b_item"]
    ]


def exclude_rated_pairs(pairs: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
    return pairs[
        ~pairs.set_index(USER_ITEM_KEY).index.isin(rated.set_index(USER_ITEM_KEY).index)
    ]


def get_top_ten_per_user(pairs: pd.DataFrame, personal: bool) -> pd.DataFrame:
    score = pairs.b_item + pairs.b_genre + personal * pairs.b_user_genre
    return rank_by_score(pairs, score, "item_id", by="user_id").query("place <= 10")


def assert_trend(found: pd.DataFrame, x: pd.Series, y: pd.Series) -> None:
    if x.nunique() < 10:
        assert found.empty
        return
    fitted, se = dense.fit_dense_spline(x.to_numpy(float), y.to_numpy())
    found = found.sort_values("point_index")
    np.testing.assert_allclose(found.x, np.linspace(x.min(), x.max(), 80))
    assert (abs(found.fitted - fitted) <= se / 4).all() and (
        abs(found.se - se) <= se / 4
    ).all()


def assert_holdout_pairs(found: pd.DataFrame, tables: Tables) -> None:
    holdout_df = (
        fit(tables.dev, tables.holdout, before="genre")
        .query("held_out")
        .eval("baseline = rating - residual")
    )
    expected = holdout_df.groupby(USER_ITEM_KEY)[["rating", "baseline"]].mean()
    found = found.set_index(USER_ITEM_KEY).sort_index()
    assert found.index.equals(expected.index)
    np.testing.assert_allclose(found[["actual", "baseline"]], expected)


def cells(df: pd.DataFrame) -> pd.DataFrame:
    """Return the user-item matrix of mean residuals after the item and user effects, with NaN for unrated pairs."""
    return fit(df, before="genre").groupby(USER_ITEM_KEY).residual.mean().unstack()


exactly(partial(activity_bins, "item_id"), "item_popularity_histogram")
exactly(partial(activity_bins, "user_id"), "user_activity_histogram")
exactly(partial(top_items, 0, 2), "top_items_raw")
exactly(partial(top_items, 2.5, 3), "top_items_regularized")
for parameter in by_hand.PARAM_SWEEPS:
    exactly(partial(usual_curve, parameter), f"tune_{parameter}")


@exactly
def ratings_audit(tables):
    df = tables.usable
    null_counts = [
        sum(value is None for value in column) for column in zip(*tables.raw)
    ]
    n_out_of_range = sum(
        rating is not None and not 0.5 <= rating <= 5 for _, _, rating, _ in tables.raw
    )
    issue_masks = (
        df.rating % 0.5 != 0,
        df.duplicated(RATING_COLUMNS),
        df.groupby(USER_ITEM_KEY).size() > 1,
    )
    n_unmatched = sum(item not in tables.movies for item in df.item_id)
    yield len(tables.raw), *null_counts, n_out_of_range, len(df), *map(
        sum, issue_masks
    ), n_unmatched


@exactly
def ratings_per_day(tables):
    return sorted(
        Counter(epoch_to_datetime(ts + 43200).date() for ts in tables.usable.ts).items()
    )


@exactly
def dataset_summary(tables):
    df = tables.usable
    first = epoch_to_datetime(tables.usable.ts.min())
    last = epoch_to_datetime(tables.usable.ts.max())
    counts = (
        (last.date() - first.date()).days + 1,
        df.item_id.nunique(),
        df.user_id.nunique(),
    )
    peak_day = max(ratings_per_day(tables), key=lambda day: day[1])
    yield first, last, counts[0], len(df), *counts[1:], df.genres.nunique(), *(
        len(df) / n for n in counts
    ), *peak_day


@exactly
def rating_histogram(tables):
    return compute_rating_histogram(tables.usable)


@exactly
def rating_histogram_by_era(tables):
    eras = tables.usable.groupby(
        np.where(tables.usable.ts < 1045071094, "before", "from")
    )
    return [
        (era, *row) for era, group in eras for row in compute_rating_histogram(group)
    ]


@exactly
def first_half_star(tables):
    timestamps = tables.usable.ts
    first_ts = tables.usable.query("rating % 1 != 0").ts.min()
    yield first_ts, epoch_to_datetime(first_ts), sum(timestamps < first_ts), sum(
        timestamps >= first_ts
    )


@exactly
def first_and_last_ratings(tables):
    rows = list(
        tables.usable[[*RATING_COLUMNS, "title", "genres"]].itertuples(index=False)
    )
    for side, sign in (("first", 1), ("last", -1)):
        ordered = sorted(
            rows,
            key=lambda row, sign=sign: (
                sign * row.ts,
                row.user_id,
                row.item_id,
                row.rating,
            ),
        )
        yield from ((side, rank, *row) for rank, row in enumerate(ordered[:10], 1))


@exactly
def genre_vocabulary(tables):
    n_items = explode_genres(tables.usable).groupby("genre").item_id.nunique()
    return [
        (genre, position, n_items[genre])
        for position, genre in enumerate(sorted(n_items.index), 1)
    ]


@exactly
def genre_rating_profile(tables):
    for genre, group in explode_genres(tables.usable).groupby("genre"):
        yield genre, group.item_id.nunique(), len(
            group
        ), group.rating.mean(), group.rating.sem()


@exactly
def top_genre_combinations(tables):
    counts = Counter(map(plain, tables.usable.genres))
    ordered = sorted(
        counts, key=lambda genres: (-counts[genres], genres is None, genres)
    )
    return [
        (rank, genres, counts[genres]) for rank, genres in enumerate(ordered[:10], 1)
    ]


@exactly
def item_rating_profile(tables):
    for item, group in tables.usable.groupby("item_id"):
        yield item, group.title.iloc[0], group.genres.iloc[0], len(
            group
        ), group.rating.mean()


@exactly
def item_count_window(tables):
    return tables.on_all[[*RATING_COLUMNS, "n_item"]]


@exactly
def split_summary(tables):
    for name in ("train", "validation", "holdout"):
        df = getattr(tables, name)
        n_items = df.item_id.nunique()
        yield name, len(df), df.user_id.nunique(), n_items, len(
            df
        ) / n_items, df.rating.mean()


@exactly
def genre_effect(tables):
    effects = tables.on_all.drop_duplicates("genres").eval(
        "shrunk = total_genre / (n_genre + 10)"
    )
    return effects[["genres", "n_genre", "b_genre", "shrunk"]]


@exactly
def user_genre_effect(tables):
    effects = tables.on_all.drop_duplicates(["user_id", "genres"]).eval(
        "raw = total_user_genre / n_user_genre"
    )
    return effects[["user_id", "genres", "n_user_genre", "raw", "b_user_genre"]]


@exactly
def popularity_effect(tables):
    assert tables.on_all.b_popularity.abs().max() > 0.01
    return tables.on_all.drop_duplicates("item_id")[
        ["item_id", "n_item", "b_popularity"]
    ]


@exactly
def residual_by_popularity(tables):
    for n, group in fit(tables.usable, before="popularity").groupby("n_item"):
        yield n, group.item_id.nunique(), group.residual.mean()


@exactly
def residual_by_stage(tables):
    next_terms = {"mean": "item", "item": "user", "user": "genre", "user_genre": "time"}
    df = pd.concat(
        fit(tables.usable, before=term).assign(stage=stage)
        for stage, term in next_terms.items()
    )
    return (
        df.groupby(["stage", "item_id"]).residual.agg(n="size", y="mean").reset_index()
    )


@exactly
def window_mean_rating(tables):
    df = tables.on_train.assign(
        name=np.where(tables.on_train.held_out, "validation", "train")
    )
    for (name, start), ratings in df.groupby(["name", df.ts // 480 * 480]).rating:
        yield name, epoch_to_datetime(start), len(ratings), ratings.mean()


@exactly
def window_mean_agreement(tables):
    train = tables.train
    validation = tables.validation
    for width in [*by_hand.WINDOW_WIDTHS, 604800]:
        train_means, val_means = (
            df.groupby(df.ts // width).rating.mean() for df in (train, validation)
        )
        errors = validation.rating - (validation.ts // width).map(train_means).fillna(
            train.rating.mean()
        )
        yield width, len(
            train_means.index.intersection(val_means.index)
        ), train_means.corr(val_means), root_mean_square(errors)


@exactly
def time_effect_attribution(tables):
    df = fit(tables.train, tables.validation, before="time")
    user, ts, residual = (
        df[name][~df.held_out].to_numpy() for name in ("user_id", "ts", "residual")
    )
    val_rows = list(df[df.held_out].itertuples())
    filters = {
        "none": lambda row: False,
        "all": lambda row: True,
        "same_user": lambda row: user == row.user_id,
        "other_users": lambda row: user != row.user_id,
        "earlier": lambda row: ts < row.ts,
    }
    for name, predicate in filters.items():
        window_residuals = [
            residual[(ts // 1920 == row.ts // 1920) & predicate(row)]
            for row in val_rows
        ]
        errors = pd.Series(
            [
                row.residual - matched.sum() / max(len(matched), 1)
                for row, matched in zip(val_rows, window_residuals)
            ]
        )
        yield name, len(val_rows), sum(
            len(matched) > 0 for matched in window_residuals
        ), root_mean_square(errors)


@exactly
def shrinkage_rank_shift(tables):
    items = (
        rank_items_by_effect(0, tables)
        .assign(shrunk=rank_items_by_effect(2.5, tables).place)
        .eval("gained = place - shrunk")
    )
    return items[["item_id", "n_item", "place", "shrunk", "gained"]]


@exactly
def top_genre_fans(tables):
    affinities = user_genre_effect(tables).query("genres in ['Drama', 'Comedy']")
    top_users = rank_by_score(
        affinities, affinities.b_user_genre, "user_id", by="genres"
    ).query("place <= 10")
    return top_users[["genres", "place", "user_id", "n_user_genre", "b_user_genre"]]


@exactly
def fan_catalog_scores(tables):
    scores = tables.all_scores[
        tables.all_scores.user_id.isin(
            top_genre_fans(tables).query("place == 1").user_id
        )
    ]
    return scores[[*USER_ITEM_KEY, "title", "genres", "baseline", "personalized"]]


@exactly
def personalization_overlap(tables):
    baseline_items = (
        get_top_ten_per_user(tables.all_scores, personal=False)
        .drop_duplicates("place")
        .item_id.tolist()
    )
    items_by_user = (
        get_top_ten_per_user(tables.all_scores, personal=True)
        .groupby("user_id")
        .item_id.agg(list)
    )
    for n_shared, group in items_by_user.groupby(
        items_by_user.map(lambda items: len(set(items) & set(baseline_items)))
    ):
        yield n_shared, len(group), group.tolist().count(baseline_items)


@exactly
def recommendation_reach(tables):
    for item, group in get_top_ten_per_user(tables.all_scores, personal=True).groupby(
        "item_id"
    ):
        yield item, group.title.iloc[0], len(group), sum(
            group.place == 1
        ), group.place.mean()


@exactly
def recommend_named_users(tables):
    requested_users = {
        request["user_id"] for request in tables.other("score_requests")
    } - {None}
    pairs = by_hand.all_scores(fit(tables.train))
    for name in ("baseline", "personalized"):
        top_ten = get_top_ten_per_user(
            pairs[pairs.user_id.isin(requested_users)], name == "personalized"
        ).assign(name=name)
        yield from top_ten[
            ["user_id", "name", "place", "item_id", "title", name]
        ].itertuples(index=False)
    yield from (
        (user, "unknown", 0, None, None, None)
        for user in requested_users - set(tables.train.user_id)
    )


@exactly
def recommendation_hit_rate(tables):
    relevant = (
        exclude_rated_pairs(tables.holdout.query("rating >= 4"), tables.dev)
        .groupby("user_id")
        .item_id.agg(set)
    )
    pairs = exclude_rated_pairs(by_hand.all_scores(fit(tables.dev)), tables.dev)
    pairs = pairs[pairs.user_id.isin(relevant.index)]
    rankings = {
        "baseline": get_top_ten_per_user(pairs, False),
        "personalized": get_top_ten_per_user(pairs, True),
    }
    rankings["most_rated"] = rank_by_score(
        pairs, pairs.n_item, "item_id", by="user_id"
    ).query("place <= 10")

    def compute_dcg(ranks: Iterable[int]) -> float:
        return sum(1 / math.log2(rank + 1) for rank in ranks if rank <= 10)

    def compute_metrics(recommended: pd.DataFrame, items: set) -> list[float]:
        hits = recommended.place[recommended.item_id.isin(items)]
        return [
            len(hits),
            len(hits) / 10,
            len(hits) / len(items),
            compute_dcg(hits) / compute_dcg(range(1, len(items) + 1)),
        ]

    for name, top_ten in rankings.items():
        rows = [
            compute_metrics(top_ten[top_ten.user_id == user], items)
            for user, items in relevant.items()
        ]
        metrics = pd.DataFrame(rows, columns=["hits", "precision", "recall", "ndcg"])
        yield name, len(relevant), metrics.hits.sum(), *metrics.mean()[1:]


@exactly
def seed_stability(tables):
    splits = {
        seed: by_hand.split(tables.dev, 9, f"validation:{seed}") for seed in (1, 2, 3)
    }
    curves = {1: tables.tuned_curves} | {
        seed: by_hand.compute_tuning_curves(*splits[seed]) for seed in (2, 3)
    }
    for seed, tuning_seed in ((1, 1), (2, 2), (3, 3), (2, 1), (3, 1)):
        df = fit(*splits[seed], before="item")
        best_values = [
            by_hand.get_best_value(curve) for curve in curves[tuning_seed].values()
        ]
        for term, value in zip(by_hand.DEFAULT_TERM_PARAMS, best_values):
            df = fit_reference_term(df, term, 0 if term == "genre" else value)
        yield seed, tuning_seed, *best_values, held_out_error(df)


@exactly
def effect_significance(tables):
    df = tables.on_train.query("held_out")
    errors = df.rating - df.mu
    n_users = df.user_id.nunique()
    for step, term in enumerate(by_hand.DEFAULT_TERM_PARAMS, 1):
        gains = errors**2 - (errors := errors - df[f"b_{term}"]) ** 2
        mean = gains.mean()
        se = (
            (gains - mean).groupby(df.user_id).sum().std()
            * math.sqrt(n_users)
            / len(df)
        )
        verdict = (
            "unclear"
            if abs(mean) <= 1.96 * se + 1e-9
            else "helps" if mean > 0 else "hurts"
        )
        yield step, term, len(df), n_users, mean, se, verdict


@exactly
def tune_shared_lambda(tables):
    df = fit(tables.train, tables.validation, before="item")
    fits = (
        fit_reference_term(fit_reference_term(df, "item", value), "user", value)
        for value in by_hand.LAMBDA_GRID
    )
    return by_hand.curve(by_hand.LAMBDA_GRID, list(map(held_out_error, fits)))


@exactly
def tuning_curves(tables):
    for name, points in tables.tuned_curves.items():
        yield from (
            (name, index, float(value), error, is_best)
            for index, value, error, is_best in points
        )


@exactly
def tuned_parameters(tables):
    best_params = [
        (name, value, error)
        for name, _, value, error, is_best in tuning_curves(tables)
        if is_best
    ]
    return [
        (step, *row) for step, row in enumerate([("seed", 1.0, None), *best_params], 1)
    ]


@exactly
def baseline_mean(tables):
    mu = tables.train.rating.mean()
    yield len(tables.train), len(tables.validation), mu, root_mean_square(
        tables.validation.rating - mu
    )


@exactly
def rmse_ladder(tables):
    df = fit(tables.train, tables.validation, before="item")
    random_errors = pd.concat(
        tables.validation.rating - half_stars / 2 for half_stars in range(1, 11)
    )
    errors = {"random": root_mean_square(random_errors), "mean": held_out_error(df)}
    for term, value in by_hand.DEFAULT_TERM_PARAMS.items():
        if term in ("item", "user", "user_genre"):
            errors[term] = held_out_error(fit_reference_term(df, term, 0))
        df = fit_reference_term(df, term, value)
        errors[f"{term}_reg" if term in errors else term] = held_out_error(df)
    return [
        (step, name, round(error, 5))
        for step, (name, error) in enumerate(errors.items(), 1)
    ]


@exactly
def validation_predictions(tables):
    df = tables.on_train.query("held_out").eval("prediction = rating - residual")
    return df[
        [
            *RATING_COLUMNS,
            *(f"b_{term}" for term in by_hand.DEFAULT_TERM_PARAMS),
            "prediction",
            "residual",
        ]
    ]


@exactly
def holdout_error_by_segment(tables):
    holdout_df = tables.on_dev.query("held_out")
    for digits, group in holdout_df.groupby(
        [
            holdout_df[column].map(lambda count: len(str(count)))
            for column in ("n_item", "n_user")
        ]
    ):
        errors = -group.residual
        in_range = (group.rating - group.residual).round(9).between(0.5, 5)
        yield *digits, len(group), errors.mean(), errors.abs().mean(), root_mean_square(
            errors
        ), sum(~in_range)


@exactly
def rating_order_accuracy(tables):
    holdout_df = (
        tables.on_dev.query("held_out")
        .eval("common = b_item + b_genre\nown = common + b_user_genre")
        .round(9)
    )
    for user, group in holdout_df.groupby("user_id"):
        if pairs := [
            (high, low)
            for high, low in permutations(group.itertuples(), 2)
            if high.rating > low.rating
        ]:
            yield user, len(pairs), sum(a.common > b.common for a, b in pairs), sum(
                a.own > b.own for a, b in pairs
            )


@exactly
def kfold_cross_validation(tables):
    folds = np.array(
        [
            int(digest[:8], 16) % 5 + 1
            for digest in by_hand.digests(tables.dev, "fold:1")
        ]
    )
    for fold, test_df in tables.dev.groupby(folds):
        train_df = tables.dev[folds != fold]
        warm = by_hand.is_warm(test_df, train_df)
        yield fold, len(train_df), sum(warm), sum(~warm), held_out_error(
            fit(train_df, test_df[warm])
        )


@exactly
def temporal_backtest(tables):
    years = extract_years(tables.usable)
    for year, test_df in list(tables.usable.groupby(years))[1:]:
        train_df = tables.usable[years < year]
        warm = by_hand.is_warm(test_df, train_df)
        errors = (
            held_out_error(fit(train_df, test_df[warm], before=term))
            for term in ("item", "user_genre", "time")
        )
        yield year, len(train_df), sum(warm), sum(~warm), *errors


@exactly
def item_neighbors(tables):
    return dense.compute_dense_neighbors(cells(tables.usable), k=10).drop(
        columns="weight"
    )


@roughly
def baseline_random(found, tables):
    n = len(tables.validation)
    assert (
        sorted(found.half_stars) == list(range(1, 11))
        and found.n.sum() == n
        and set(found.n_validation) == {n}
    )
    assert (abs(found.n - n / 10) <= 2 * n**0.5).all()
    np.testing.assert_allclose(
        found.expected_rmse, rmse_ladder(tables)[0][2], atol=1e-5
    )
    np.testing.assert_allclose(found.rmse, found.expected_rmse, atol=6 / n**0.5)


@roughly
def approx_distinct_by_year(found, tables):
    groups = {
        str(year): group
        for year, group in tables.usable.groupby(extract_years(tables.usable))
    } | {"all": tables.usable}
    assert sorted(found.year_label) == sorted(groups)
    for label, n_ratings, *estimates in found.itertuples(index=False):
        exact = np.array(
            [
                len(groups[label].drop_duplicates(keys))
                for keys in (*USER_ITEM_KEY, USER_ITEM_KEY)
            ]
        )
        assert (
            n_ratings == len(groups[label])
            and (abs(estimates - exact) <= np.maximum(exact / 20, 2)).all()
        )


@roughly
def approx_activity_quantiles(found, tables):
    assert found.groupby("kind").pct.agg(sorted).to_dict() == dict.fromkeys(
        ["item", "user"], [10, 25, 50, 75, 90, 99]
    )
    for kind, percentile, n, estimate in found.itertuples(index=False):
        sizes = np.sort(tables.usable.groupby(f"{kind}_id").size())
        assert (
            n == len(sizes)
            and estimate
            in sizes[abs(np.arange(1, n + 1) - n * percentile / 100) <= n / 1000 + 1]
        )


@roughly
def approx_most_rated_items(found, tables):
    counts = Counter(tables.usable.item_id)
    n = len(tables.usable)
    assert set(found.item_id) >= {
        item for item, count in counts.items() if count >= n / 500
    }
    for item, estimate, n_total in found.itertuples(index=False):
        assert (
            n_total == n
            and counts[item] >= n / 1000
            and abs(estimate - counts[item]) <= n / 2000
        )


@roughly
def rating_time_trend(found, tables):
    for name in ("train", "validation"):
        df = getattr(tables, name)
        means = df.groupby(df.ts // 480 * 480).rating.mean().reset_index()
        assert_trend(found[found.split_name == name], means.ts, means.rating)


@roughly
def rating_popularity_trend(found, tables):
    ratings = tables.usable.groupby("item_id").rating
    assert_trend(found, ratings.size(), ratings.mean())


@roughly
def residual_stage_trend(found, tables):
    for stage, items in residual_by_stage(tables).groupby("stage"):
        assert_trend(found[found.stage == stage], items.n, items.y)


@roughly
def joint_item_user_effects(found, tables):
    assert_rows(
        pa.table(found), dense.solve_joint_effects(tables.usable), tolerance=1e-7
    )


@roughly
def residual_singular_vectors(found, tables):
    dense.assert_singular_vectors(found, cells(tables.usable).fillna(0).to_numpy(), 5)


@roughly
def latent_factor_predictions(found, tables):
    assert_holdout_pairs(found, tables)
    assert (
        np.isfinite(found.prediction).all()
        and (found.prediction != found.baseline).any()
    )


def add_neighbor_correction(
    pairs: pd.DataFrame, train_df: pd.DataFrame
) -> pd.DataFrame:
    """Add the number of neighbors used (``n_used``) and their weighted adjustment to the baseline (``correction``)."""
    matrix = cells(train_df)
    residuals = (
        matrix.stack()
        .dropna()
        .rename("value")
        .rename_axis(["user_id", "neighbor_id"])
        .reset_index()
    )
    neighbors = dense.compute_dense_neighbors(matrix, k=50, caution=25)
    contributions = (
        pairs[USER_ITEM_KEY]
        .drop_duplicates()
        .merge(neighbors)
        .merge(residuals)
        .eval("pull = weight * value")
    )
    sums = contributions.groupby(USER_ITEM_KEY).agg(
        n_used=("pull", "size"), pull=("pull", "sum"), weight=("weight", "sum")
    )
    return (
        pairs.join(sums, on=USER_ITEM_KEY)
        .fillna(0)
        .eval("correction = pull / (weight + 0.25)")
    )


@roughly
def neighbor_predictions(found, tables):
    assert_holdout_pairs(found, tables)
    found = add_neighbor_correction(found, tables.dev)
    assert (found.n_neighbors == found.n_used).all()
    np.testing.assert_allclose(found.prediction, found.baseline + found.correction)


@roughly
def blend_models(found, tables):
    for name, scored in (("validation", tables.on_train), ("holdout", tables.on_dev)):
        df = scored.query("held_out").eval(
            "by_effects = rating - residual\nbaseline = mu + b_item + b_user"
        )
        grouped = df.groupby([*USER_ITEM_KEY, "ts"])
        expected = (
            grouped[["rating", "by_effects", "baseline"]]
            .mean()
            .assign(n=grouped.size())
            .reset_index()
        )
        expected = add_neighbor_correction(expected, scored.query("not held_out")).eval(
            "near = baseline + correction"
        )
        actual = found[found.split_name == name].sort_values([*USER_ITEM_KEY, "ts"])
        assert (
            actual[[*USER_ITEM_KEY, "ts", "n"]].to_numpy().tolist()
            == expected[[*USER_ITEM_KEY, "ts", "n"]].to_numpy().tolist()
        )
        np.testing.assert_allclose(
            actual[["actual", "by_effects"]], expected[["rating", "by_effects"]]
        )
        np.testing.assert_allclose(actual.by_neighbors, expected.near)

    (coefficients,) = np.unique(
        found[["intercept", "w_effects", "w_factors", "w_neighbors"]], axis=0
    )
    features = found.assign(one=1.0)[
        ["one", "by_effects", "by_factors", "by_neighbors"]
    ].to_numpy()
    np.testing.assert_allclose(found.prediction, features @ coefficients, atol=1e-6)
    scale = np.sqrt(found.n * (found.split_name == "validation")).to_numpy()
    optimal = np.linalg.lstsq(features * scale[:, None], found.actual * scale)[0]
    actual_sse, min_sse = (
        ((scale * (features @ weights - found.actual)) ** 2).sum()
        for weights in (coefficients, optimal)
    )
    assert actual_sse <= min_sse * (1 + 1e-6) + 1e-9
