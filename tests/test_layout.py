"""Tests for the data layout of expensive jobs: what they materialize and which partitions their scans prune."""

import re

import pytest
from starfit.operators.concordance import encode_ratings
from starfit.plans import validation
from starfit.queries.evaluation import rmse_ladder
from starfit.sources import scratch
from starfit.sources.tables import read_valid_ratings
from tests.support import physical_plan


@pytest.fixture
def full_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_splits_and_fit_materialize_ratings_only_twice(spark, standard, monkeypatch):
    row_counts, original_store = [], scratch._store

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    rmse_ladder(spark, standard)
    n_ratings = read_valid_ratings(spark, standard).count()
    assert sum(row_count > n_ratings / 2 for row_count in row_counts) == 2


def test_backtest_prunes_partitions_to_earlier_years(
    table, catalog, monkeypatch, full_plans
):
    plans = []
    monkeypatch.setattr(
        validation,
        "_next_errors",
        lambda fit, _: plans.append(physical_plan(fit.ratings)) or [0] * 3,
    )
    validation.backtest(
        table([(1, 1, 3.0, 0), (1, 1, 4.0, 10**8)]), catalog({1: "Drama"})
    )
    assert len(plans) == 1 and re.search(
        r"PartitionFilters: \[[^\]]*part#\d+ < 1973", plans[0]
    )


def test_non_half_star_rating_does_not_multiply_concordance_rows(table):
    half_stars = [(step / 2,) for step in range(1, 11)]
    assert [
        encode_ratings(table(rows, "rating double"))[1]
        for rows in (half_stars, [*half_stars, (3.7,)])
    ] == [4, 4]
