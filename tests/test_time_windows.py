"""Operators that partition data by time range must match the unpartitioned result."""

import random
from collections import defaultdict
from statistics import fmean

from starfit.operators.sessions import (
    SESSION_GAP_SECONDS,
    summarize_sessions,
    merge_spans,
    build_rating_spans,
    user_sessions,
)
from starfit.operators.sweeps import window_curve
from starfit.operators.windows import window_moments
from starfit.sources.scratch import materialize
from tests.support import assert_rows, reference_sessions

RESIDUALS_SCHEMA = "ts bigint, held_out boolean, residual double"


def test_windows_crossing_partition_boundaries_are_fully_aggregated_once(table):
    rng = random.Random(2)
    widths = [1, 21, 1358, 86400, 500_000]
    boundaries = [-(2**21), 0, 2**21, 2**22, -(2**63) + 10**6, 2**63 - 10**6]
    max_offsets = [3] * 25 + [2000] * 25 + [600_000] * 25
    timestamps = [
        boundary + rng.randrange(-max_offset, max_offset)
        for boundary in boundaries
        for max_offset in max_offsets
    ]
    rows = [(ts, rng.random() < 0.4, rng.gauss(0, 1)) for ts in timestamps]

    residuals_by_window = defaultdict(lambda: ([], []))
    for ts, held_out, residual in rows:
        for index, width in enumerate(widths):
            residuals_by_window[index, ts // width][held_out].append(residual)
    expected = [
        (
            index,
            len(train),
            float(sum(train)),
            len(holdout),
            sum(holdout),
            sum(value**2 for value in holdout),
        )
        for (index, _), (train, holdout) in residuals_by_window.items()
        if holdout
    ]
    assert_rows(window_moments(table(rows, RESIDUALS_SCHEMA), widths), expected)


def test_window_curve_breaks_ties_by_candidate_order(table):
    residuals_df = table([(0, False, 1.0), (5, True, 1.0)], RESIDUALS_SCHEMA)
    assert_rows(
        window_curve(residuals_df, [2, 10, 20]),
        [(0, 2, 1.0, False), (1, 10, 0.0, True), (2, 20, 0.0, False)],
    )


def test_sessions_span_time_partitions_and_split_when_gap_is_exceeded(table):
    rng = random.Random(3)
    partition_seconds = 1024 * SESSION_GAP_SECONDS
    ratings = [(1, 1, 3.0, step * SESSION_GAP_SECONDS) for step in range(-1100, 2200)]
    for user in range(2, 60):
        ts = rng.choice([-partition_seconds, 0, partition_seconds]) - rng.choice(
            [0, 1, SESSION_GAP_SECONDS, SESSION_GAP_SECONDS + 1, 5000]
        )
        for _ in range(6):
            ratings.append((user, 1, rng.randrange(1, 11) / 2, ts))
            ts += rng.choice([0, 1, SESSION_GAP_SECONDS, SESSION_GAP_SECONDS + 1])

    user_means = {
        user: fmean(row[2] for row in ratings if row[0] == user)
        for user in range(1, 60)
    }
    expected = [
        (*session, session[-1] - user_means[session[0]])
        for session in reference_sessions(ratings)
    ]
    assert_rows(user_sessions(table(ratings)), expected)


def test_sessions_spanning_time_partitions_merge_ratings_from_later_batches(table):
    rng = random.Random(4)
    partition_seconds = 1024 * SESSION_GAP_SECONDS
    long_session = [
        (1, 1, 3.0, step * SESSION_GAP_SECONDS) for step in range(-1100, 2200)
    ]
    late_ratings = [
        (1, 1, 5.0, ts)
        for ts in (
            partition_seconds // 2,
            2100 * SESSION_GAP_SECONDS,
            2200 * SESSION_GAP_SECONDS,
        )
    ]
    boundary_ratings = [
        (user, 1, 4.0, rng.randrange(-4000, 12_000))
        for user in range(2, 80)
        for _ in range(15)
    ]

    spans_df = build_rating_spans(table([]))
    for batch in (
        long_session + boundary_ratings[::3],
        boundary_ratings[1::3],
        late_ratings + boundary_ratings[2::3],
    ):
        spans_df = materialize(
            merge_spans(spans_df.unionByName(build_rating_spans(table(batch))))
        )
    assert_rows(
        summarize_sessions(spans_df),
        reference_sessions(long_session + late_ratings + boundary_ratings),
    )
