"""Detect periodic repetition in text with a seed-and-extend search, and collapse each run to its first period.

A *run* is a maximal sequence of words with smallest period ``q``, meaning that words ``q`` apart are identical. It
matches itself along the diagonal of lag ``q`` for all but ``q`` of its words. :class:`RunRule` guarantees a minimum
overlap ``k``, so every run starts with a ``k``-gram that recurs ``q`` words later. Such a pair of occurrences is a
*seed*. Each seed is extended by comparing words, unless the per-lag coverage table shows that an earlier extension
already covers it.

Pairing all occurrences of a ``k``-gram would be quadratic on exactly the texts that are repetitive. However, a
``k``-gram that contains a whole period cannot recur within that period, so for lags up to ``k`` it only needs to be
paired with its next occurrence. Longer lags guarantee a longer overlap and use an index of longer n-grams: by default
16, 34, 70 words and so on. Each index is built from the repeated n-grams of the previous one, so a text of ``n`` words
has at most ``n log n`` seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, transform, when

from starfit.llm.expressions import merge_spans, n_covered, span, remove_spans
from starfit.llm.tables import text_or_empty
from starfit.llm.words import (
    Words,
    is_repeated,
    lists,
    combine_hashes,
    text_slices,
    window_hashes,
)

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run needs at least ``min_words`` words and at least ``min_repeats`` whole periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must repeat its period at least three times")

    def min_length(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    def overlap(self, min_period: int) -> int:
        """Return the minimum self-overlap, in words, of any run whose period is at least ``min_period``."""
        periods = range(min_period, max(min_period, self.min_words) + 1)
        return min(self.min_length(period) - period for period in periods)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Find all runs in each full ``text`` and remove the words that follow the first period of each run.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. Adds ``runs`` (``start``,
    ``length`` and ``period``, ordered by start and then period; runs may overlap or nest), ``removed_spans``,
    ``n_removed`` (the number of words removed) and ``clean_text``, in which the remaining words keep their whitespace.

    A null text stays null; null and empty texts have no runs. Rows are processed independently, so duplicate rows get
    the same result and there is no shuffle. Existing columns with the output names are replaced, and empty input
    produces empty output.
    """

    def find_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_find_runs(Words.split(texts[part]), rule) for part in text_slices(texts)]
        )

    def span_after_first_period(run: Column) -> Column:
        return span(run["start"] + run["period"], run["start"] + run["length"])

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would search every text twice.
    with_runs = docs.withColumn(
        "runs",
        arrow_udf(find_runs, RUNS_TYPE).asNondeterministic()(text_or_empty(docs)),
    )
    with_spans = with_runs.withColumn(
        "removed_spans", merge_spans(transform("runs", span_after_first_period))
    )
    spans = with_spans["removed_spans"]
    return with_spans.withColumns(
        {
            "n_removed": n_covered(spans),
            "clean_text": remove_spans(with_spans["text"], spans),
        }
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if ``runs`` is empty."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _find_runs(words: Words, rule: RunRule) -> pa.ListArray:
    codes = words.values.dictionary_encode().indices.to_numpy()
    doc_ids = words.owners()
    text_ends = words.bounds[doc_ids + 1]
    covered_until = {}
    runs = []
    for start, lag in _find_seeds(words, codes, rule):
        if start >= covered_until.get(lag, 0):
            covered_until[lag] = _extend(codes, start, lag, int(text_ends[start]) - lag)
            if (length := covered_until[lag] + lag - start) >= rule.min_length(lag):
                runs.append((start, lag, length))
    starts, periods, lengths = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    fields = {
        "start": starts - words.bounds[doc_ids[starts]],
        "length": lengths,
        "period": periods,
    }
    return lists(
        np.searchsorted(starts, words.bounds),
        pa.StructArray.from_arrays(fields.values(), fields),
    )


def _find_seeds(
    words: Words, codes: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int]]:
    """Yield the start of each seed n-gram and the lag to its next occurrence in the same text. Starts ascend per lag.

    The first seed of a run is at its first word, and a multiple of its period is never the lag of a seed inside it.
    """
    doc_ids = words.owners()
    min_lag = 1
    ngram_size = rule.overlap(1)
    starts = words.window_starts(ngram_size)
    hashes = combine_hashes(window_hashes(codes, ngram_size)[starts], doc_ids[starts])
    while (repeated := is_repeated(hashes)).any():
        starts = starts[repeated]
        hashes = hashes[repeated]
        order = np.argsort(hashes, kind="stable")
        lags = np.zeros_like(starts)
        lags[order[:-1]] = np.diff(starts[order]) * (np.diff(hashes[order]) == 0)
        is_seed = (lags >= min_lag) & (lags <= ngram_size)
        yield from zip(starts[is_seed].tolist(), lags[is_seed].tolist())

        # A longer n-gram can only repeat if all the n-grams it contains do, in which case they are adjacent in starts.
        min_lag = ngram_size + 1
        size_increase = rule.overlap(ngram_size + 1) - ngram_size
        candidates = np.flatnonzero(
            starts[size_increase:] - starts[:-size_increase] == size_increase
        )
        next_hashes = hashes[candidates + size_increase]
        for offset in range(0, size_increase, ngram_size):
            next_hashes = combine_hashes(next_hashes, hashes[candidates + offset])
        starts = starts[candidates]
        hashes = next_hashes
        ngram_size = ngram_size + size_increase


def _extend(codes: np.ndarray, start: int, lag: int, end: int) -> int:
    """Return the first index from ``start`` that mismatches at ``lag``, or ``end``. Scans in doubling strides."""
    stride = 64
    while start < end:
        stop = min(start + stride, end)
        is_mismatch = codes[start:stop] != codes[start + lag : stop + lag]
        if is_mismatch.any():
            return start + int(is_mismatch.argmax())
        start, stride = stop, 2 * stride
    return end
