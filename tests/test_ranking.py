import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starfit.operators import selection
from starfit.operators.ranking import (
    order_by_score_desc,
    rank_all,
    rank_per_group,
    top_k,
    top_k_per_group,
)
from tests.support import assert_rows, physical_plan

SCHEMA = "genres string, item_id bigint, score double"
ORDER_COLUMNS = ("score", "item_id")


@pytest.fixture(scope="module")
def scored() -> list[tuple]:
    """Return rows with many tied scores, sorted by descending score and then item ID."""
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "", None]), item, rng.randrange(20) / 4)
        for item in range(300)
    ]
    return sorted(rows, key=lambda row: (-row[2], row[1]))


def reference_group_ranks(rows: list[tuple]) -> list[tuple]:
    return [
        (*row, 1 + sum(other[0] == row[0] for other in rows[:index]))
        for index, row in enumerate(rows)
    ]


def test_top_k_breaks_near_ties_by_id(table):
    df = table([("a", 2, 0.1 + 0.2), ("a", 1, 0.3), ("a", 3, 0.4)], SCHEMA)
    assert_rows(
        top_k(df, order_by_score_desc(*ORDER_COLUMNS), 5).select("place", "item_id"),
        [(1, 3), (2, 1), (3, 2)],
    )


def test_top_k_per_group_applies_limit_before_shuffle(table, scored):
    top_df = top_k_per_group(
        table(scored[::-1], SCHEMA), ["genres"], order_by_score_desc(*ORDER_COLUMNS), 3
    )
    assert_rows(top_df, [row for row in reference_group_ranks(scored) if row[-1] <= 3])
    assert "3, Partial" in physical_plan(top_df)


def test_ranks_are_consecutive_across_partitions(table, scored, without_broadcasts):
    df = table(scored[::-1], SCHEMA)
    assert_rows(
        rank_all(df, order_by_score_desc(*ORDER_COLUMNS), "place"),
        [(*row, rank) for rank, row in enumerate(scored, 1)],
    )
    assert_rows(
        rank_per_group(df, ["genres"], order_by_score_desc(*ORDER_COLUMNS), "place"),
        reference_group_ranks(scored),
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.sampled_from([0.5, 3.0, 1e9]) | st.floats(-100, 100, width=32),
        min_size=1,
        max_size=60,
    ),
    focus=st.sampled_from([None, (2.0, 4.0), (1e12, 2e12)]),
)
def test_quantiles_are_exact_for_any_focus_range(table, values, focus):
    groups = {"all": values, "half": values[::2]}
    df = table(
        [
            (name, value)
            for name, group_values in groups.items()
            for value in group_values
        ],
        "name string, x double",
    )
    fractions = [Fraction(step, 3) for step in range(4)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "CELLS_PER_PASS", 64)
        actual = selection.exact_quantiles(df, col("name"), col("x"), fractions, focus)
    for name, group_values in groups.items():
        assert actual[name] == (
            pytest.approx(
                np.quantile(group_values, np.array(fractions, float)), abs=1e-6
            ),
            len(group_values),
        )
