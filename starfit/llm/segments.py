"""Find all maximal-scoring segments of score sequences in linear time.

A segment is *maximal* if all its proper subsegments score less, and no longer segment with that property contains it.
The highest-scoring segment of a sequence is maximal, as are, recursively, the highest-scoring ones to its left and
right (Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999).
"""

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import numpy as np

from starfit.llm.words import counts_to_bounds


def maximal_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and scores of all maximal segments, in order.

    Sequence ``i`` is ``scores[bounds[i]:bounds[i + 1]]``. Scores are integers, so prefix sums are exact and no
    sequence affects another. A segment never ends inside a run of positive scores, so the scan processes each run in
    one step.
    """
    cumsum = counts_to_bounds(scores)
    is_positive = np.pad(scores > 0, 1)
    inside_run = is_positive[:-1] & is_positive[1:]
    inside_run[bounds] = False
    starts = np.flatnonzero(is_positive[1:] & ~inside_run)
    ends = np.flatnonzero(is_positive[:-1] & ~inside_run)
    runs = np.column_stack(
        [
            np.searchsorted(bounds, starts, "right"),
            starts,
            ends,
            cumsum[starts],
            cumsum[ends],
        ]
    )
    segments = [
        span
        for _, group in groupby(runs.tolist(), itemgetter(0))
        for span in _merge_positive_runs(group)
    ]
    starts, ends = np.array(segments, np.int64).reshape(-1, 2).T
    return starts, ends, cumsum[ends] - cumsum[starts]


def _merge_positive_runs(runs: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge the positive runs of one sequence into maximal segments.

    Each run is repeatedly merged with the nearest earlier segment that starts at a lower prefix sum, as long as that
    segment also ends at a lower prefix sum. Each segment stores a back pointer to that nearest segment, so later
    searches skip the segments already scanned.
    """
    spans = []
    start_sums = []
    end_sums = []
    back_pointers = []
    for _, start, end, start_sum, end_sum in runs:
        index = len(spans) - 1
        while index >= 0 and (
            start_sums[index] >= start_sum or end_sums[index] < end_sum
        ):
            prev_index = back_pointers[index]
            if start_sums[index] < start_sum:
                start = spans[index][0]
                start_sum = start_sums[index]
                del (
                    spans[index:],
                    start_sums[index:],
                    end_sums[index:],
                    back_pointers[index:],
                )
            index = prev_index
        spans.append((start, end))
        start_sums.append(start_sum)
        end_sums.append(end_sum)
        back_pointers.append(index)
    return spans
