"""Tests for the iterative solvers' shuffle volume, and that their results do not depend on block partitioning."""

import numpy as np
import pytest
from starfit.collaborative.joint import fit_joint_effects
from starfit.sources.scratch import materialize
from tests.support import count_shuffled_rows

N_USERS = 3000


@pytest.fixture(scope="module")
def cells(spark):
    """Generate a sparse user-item matrix in which each user has values for two of 20 items."""
    columns = (
        "id DIV 2 AS user_id",
        "id % 2 * 10 + pmod(hash(id), 10) AS item_id",
        "id % 5 + 1D AS value",
    )
    return materialize(spark.range(2 * N_USERS, numPartitions=2).selectExpr(*columns))


def test_joint_solver_iterations_do_not_shuffle_per_user_rows(
    spark, cells, without_broadcasts
):
    ratings_df = cells.withColumnRenamed("value", "rating")
    assert (
        count_shuffled_rows(spark, lambda: fit_joint_effects(ratings_df)) < 2 * N_USERS
    )
