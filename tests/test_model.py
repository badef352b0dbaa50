"""Model tests on a dataset small enough to compute by hand. All values are exactly representable as floats."""

import math

import pytest

from starfit.model.baselines import random_baseline
from starfit.model.fit import ModelFit
from starfit.model.parameters import DEFAULT_PARAMETERS, validate_parameters
from starfit.model.rating_model import RatingModel, Scorer
from starfit.operators.splits import union_with_held_out_flag
from starfit.sources.snapshots import MANIFEST
from starfit.sources.tables import REQUESTS_SCHEMA
from tests.support import assert_rows, to_sorted_rows

RATINGS = [
    (1, 1, 5.0, 0),
    (1, 2, 3.0, 99),
    (2, 1, 4.0, 100),
    (2, 3, 2.0, 199),
    (3, 2, 4.0, 200),
    (3, 3, 3.0, 299),
]
HELD_OUT = [(2, 2, 5.0, 150), (1, 3, 1.0, 500)]
PARAMETERS = {
    "item_lambda": 2,
    "user_lambda": 2,
    "genre_lambda": 9,
    "user_genre_lambda": 1,
    "time_window": 100,
    "loess_span": 1,
}
EXPECTED_EFFECTS = {
    "item": [(1, 2, 0.5), (2, 2, 0.0), (3, 2, -0.5)],
    "user": [(1, 2, 0.125), (2, 2, -0.25), (3, 2, 0.125)],
    "genre": [("Drama", 4, 0.21875), ("Comedy", 2, -0.4375)],
    "user_genre": [
        (1, "Drama", 2, -0.0625),
        (2, "Drama", 1, 0.015625),
        (3, "Drama", 1, 0.078125),
        (2, "Comedy", 1, -0.15625),
        (3, "Comedy", 1, 0.15625),
    ],
    "time": [(0, 2, -0.03125), (1, 2, -0.0703125), (2, 2, 0.1171875)],
    # All items have two ratings, and the residuals after the time term sum to zero.
    "popularity": [(1, 2, 0.0), (2, 2, 0.0), (3, 2, 0.0)],
}


@pytest.fixture(scope="module")
def movies(catalog):
    return catalog({1: "Drama", 2: "Drama", 3: "Comedy", 4: "Comedy"})


@pytest.fixture(scope="module")
def fit(table, movies) -> ModelFit:
    return ModelFit(
        union_with_held_out_flag(table(RATINGS), table(HELD_OUT)), movies, PARAMETERS
    )


@pytest.mark.parametrize("term", EXPECTED_EFFECTS)
def test_effects_ignore_held_out_rows_and_genre_lambda(fit, term):
    assert fit.mu == 3.5
    assert_rows(fit.effects(term), EXPECTED_EFFECTS[term])


def test_unseen_pairs_and_times_have_zero_effect_but_unseen_ids_predict_null(
    table, fit, movies
):
    requests_df = table(
        [(1, 2, 2, 150), (2, 1, 3, 500), (3, 1, 3, None), (4, 9, 1, 0), (5, 1, 4, 0)],
        REQUESTS_SCHEMA,
    )
    predictions_df = Scorer(fit, movies, last_term="time").predict(requests_df)
    assert_rows(
        predictions_df.select("request_id", "b_genre", "prediction"),
        [
            (1, 0.21875, 3.4140625),
            (2, -0.4375, 2.6875),
            (3, -0.4375, 2.6875),
            (4, 0.21875, None),
            (5, -0.4375, None),
        ],
    )


def test_predictions_are_not_clipped_to_rating_scale(table):
    ratings_df = table([(1, 1, 5.0, 0), (2, 2, 5.0, 0), (3, 2, 1.0, 0)])
    fit = ModelFit(
        ratings_df, presets=DEFAULT_PARAMETERS | {"item_lambda": 0, "user_lambda": 0}
    )
    predictions_df = Scorer(fit, last_term="user").predict(
        table([(1, 2, 1, 0)], REQUESTS_SCHEMA)
    )
    assert predictions_df.first().prediction == pytest.approx(7.0)


@pytest.mark.parametrize("term", ["genre", "user_genre", "time"])
def test_genre_and_later_terms_require_catalog(table, term):
    with pytest.raises(ValueError, match="needs the catalog"):
        ModelFit(table(RATINGS)).effects(term)


def test_load_returns_latest_complete_model_version(spark, fit, tmp_path):
    model = fit.model()
    model.save(str(tmp_path))
    RatingModel(1.0, model.n, model.parameters, model.tables).save(str(tmp_path))
    assert RatingModel.load(spark, str(tmp_path)).mu == 1.0

    (tmp_path / "v000002" / MANIFEST).unlink()
    loaded = RatingModel.load(spark, str(tmp_path))
    assert loaded.parameters == PARAMETERS
    assert to_sorted_rows(loaded.as_table()) == to_sorted_rows(model.as_table())

    (tmp_path / "v000001" / MANIFEST).unlink()
    with pytest.raises(FileNotFoundError):
        RatingModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "values",
    [
        {"lambda": 1},
        {"item_lambda": -1},
        {"user_lambda": math.nan},
        {"time_window": 0.5},
        {"loess_span": 1.5},
    ],
    ids=str,
)
def test_invalid_parameters_are_rejected(values):
    with pytest.raises(ValueError):
        validate_parameters(values)


def test_random_baseline_is_uniform_and_deterministic_with_duplicate_rows(table):
    n = 4000
    validation_df = table(
        [(1, 1, 4.0, 0)] * (n // 2) + [(user, 1, 1.0, 0) for user in range(n // 2)]
    )
    rows = random_baseline(validation_df).collect()
    expected_rmse = math.sqrt(
        sum((guess / 2 - rating) ** 2 for guess in range(1, 11) for rating in (1, 4))
        / 20
    )

    assert sorted(row.half_stars for row in rows) == list(range(1, 11))
    assert sum(row.n for row in rows) == rows[0].n_validation == n
    assert all(abs(row.n - n / 10) < 2 * math.sqrt(n) for row in rows)
    assert rows[0].expected_rmse == pytest.approx(expected_rmse)
    assert rows[0].rmse == pytest.approx(expected_rmse, abs=6 / math.sqrt(n))
    assert_rows(random_baseline(validation_df.repartition(7)), rows)
