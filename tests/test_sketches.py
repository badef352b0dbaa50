import numpy as np
import pandas as pd
import pytest

from starfit.operators import sketches
from starfit.sources.scratch import materialize


@pytest.fixture(scope="module")
def ratings(spark):
    """Generate enough users and items to exceed every sketch's capacity, with a third of the rows on one hot item."""
    df = spark.range(0, 150_000, numPartitions=6).selectExpr(
        "BIGINT(60000 * pow(rand(1), 3)) AS user_id",
        "IF(id % 3 = 0, -58, BIGINT(exp(10 * rand(2)))) AS item_id",
        "3D AS rating",
        "946684800 + BIGINT(6e7 * (rand(3) - 0.5)) AS ts",
    )
    return materialize(df)


@pytest.fixture(scope="module")
def exact(ratings) -> pd.DataFrame:
    return ratings.toArrow().to_pandas()


def test_distinct_estimates_are_within_tolerance_and_deduplicated_across_years(
    ratings, exact
):
    ratings_by_year = dict(
        list(exact.groupby(pd.to_datetime(exact.ts, unit="s").dt.year.astype(str)))
    ) | {"all": exact}
    estimates = {
        row.year_label: row
        for row in sketches.estimate_distinct_by_year(ratings).collect()
    }
    assert set(estimates) == {"1999", "2000", "all"}
    for label, pdf in ratings_by_year.items():
        exact_counts = [
            pdf.user_id.nunique(),
            pdf.item_id.nunique(),
            len(pdf.drop_duplicates(["user_id", "item_id"])),
        ]
        assert estimates[label].n_ratings == len(pdf)
        assert list(estimates[label][2:]) == pytest.approx(exact_counts, rel=0.03)


def test_activity_quantiles_are_within_rank_error_bound(ratings, exact):
    rows = sketches.estimate_activity_quantiles(ratings).collect()
    assert len(rows) == 12
    for entity_type, pct, n_entities, value in rows:
        counts = exact[f"{entity_type}_id"].value_counts().to_numpy()
        rank_tolerance = 0.001 * len(counts) + 1
        assert n_entities == len(counts) and value in counts
        assert (
            np.sum(counts < value) + 1 - rank_tolerance
            <= len(counts) * pct / 100
            <= np.sum(counts <= value) + rank_tolerance
        )


def test_finds_all_frequent_items(ratings, exact):
    counts = exact.item_id.value_counts()
    expected = {
        (item, n, len(exact)) for item, n in counts.items() if n >= 0.002 * len(exact)
    }
    assert set(map(tuple, sketches.find_frequent_items(ratings).collect())) == expected
