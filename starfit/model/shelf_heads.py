"""Whole lists from the first few items of every shelf, for one batch of users at a time.

The rows that describe users have a ``user_id``, a ``shelf``, a ``position`` and a ``value``, and are of three kinds:
shelf 0 gives the user's level, position 0 gives their liking for a shelf, and any other row bars an item.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from starfit.functions.arrays import downcast_unsigned
from starfit.functions.scores import TICKS_PER_STAR

RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, place int, item_id bigint, title string, prediction double"
)


class GenreTopItems:
    """``items`` has the ``shelf``, ``position``, ``item_id``, ``title`` and ``merit`` of each shelf's first items."""

    def __init__(self, items: pa.Table, k: int):
        items = items.sort_by([("shelf", "ascending"), ("position", "ascending")])
        self._item_ids = items["item_id"].to_numpy().astype(np.int64)
        self._merits = items["merit"].to_numpy()
        self._titles = items["title"].combine_chunks()
        self._k = k
        self._id_ranks = np.argsort(np.argsort(self._item_ids, kind="stable"))
        self._sizes = np.bincount(items["shelf"].to_numpy(), minlength=1)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best ``k`` items of every user who has a level, from distinct rows in the order of their users."""
        unfinished = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*unfinished, batch])
            user_ids = rows["user_id"].to_numpy()
            n_finished = np.searchsorted(user_ids, user_ids[-1])
            unfinished = [rows[n_finished:]]
            yield self._lists(rows[:n_finished])
        yield from map(self._lists, unfinished)

    def _lists(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        user_id, shelf, position, value = (
            rows[name].to_numpy() for name in ("user_id", "shelf", "position", "value")
        )
        user_ids = user_id[shelf == 0]
        levels = value[shelf == 0]
        n_shelves = len(self._sizes)
        user = pd.Index(user_ids).get_indexer(user_id)
        touches = (shelf > 0) & (user >= 0)
        user = user[touches]
        shelf = shelf[touches]
        position = position[touches]
        value = value[touches]

        # An option is a user and a shelf. Whoever has touched d shelves has k untouched ones among the first d + k.
        reach = np.minimum(
            np.bincount(user, minlength=len(user_ids)) + self._k, n_shelves - 1
        )
        anyone, offset = _expand_ranges(reach)
        option, codes = pd.factorize(
            np.concatenate([user * n_shelves + shelf, anyone * n_shelves + offset + 1])
        )
        option, (owners, shelves) = option[: len(user)], np.divmod(codes, n_shelves)
        likings = np.bincount(option, value, len(codes))
        bars = position > 0
        n_barred = np.bincount(option[bars], minlength=len(codes))
        depth = self._sizes.max()
        barred = pd.Index(option[bars] * depth + position[bars] - 1)

        def allowed(
            options: np.ndarray, n_wanted: np.ndarray | int
        ) -> tuple[np.ndarray, np.ndarray]:
            """At least the first ``n_wanted`` items of each option that are not barred, as option and item."""
            which, offset = _expand_ranges(
                np.minimum(n_wanted + n_barred[options], self._sizes[shelves[options]])
            )
            options = options[which]
            free = barred.get_indexer(options * depth + offset) < 0
            return options[free], (self._starts[shelves[options]] + offset)[free]

        def ticks(options: np.ndarray, items: np.ndarray) -> np.ndarray:
            return np.rint((self._merits[items] + likings[options]) * TICKS_PER_STAR)

        def best(
            options: np.ndarray, items: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            # Score and id become one whole number, which sorts several times faster than the two keys in turn.
            _, score_ranks = np.unique(-ticks(options, items), return_inverse=True)
            order = np.argsort(
                score_ranks * len(self._id_ranks) + self._id_ranks[items]
            )
            order = order[
                np.argsort(downcast_unsigned(owners[options[order]]), kind="stable")
            ]
            places = _expand_ranges(np.bincount(owners[options]))[1] + 1
            order = order[places <= self._k]
            return options[order], items[order], places[places <= self._k]

        # The touched options come first. The untouched ones follow in each user's order of merit, so k of them do.
        n_touched = option.max(initial=-1) + 1
        _, n_better = _expand_ranges(np.bincount(owners[n_touched:]))
        options, items = allowed(
            np.append(
                np.arange(n_touched), n_touched + np.flatnonzero(n_better < self._k)
            ),
            1,
        )
        is_first = np.diff(options, prepend=-1) != 0
        leading, items, places = best(options[is_first], items[is_first])
        floors = np.full(len(user_ids), -np.inf)
        last = places == self._k
        floors[owners[leading[last]]] = ticks(leading[last], items[last])

        options, items = allowed(leading, self._k + 1 - places)
        high_enough = ticks(options, items) >= floors[owners[options]]
        options, items, places = best(options[high_enough], items[high_enough])
        predictions = levels[owners[options]] + (self._merits[items] + likings[options])
        columns = [
            user_ids[owners[options]],
            places.astype(np.int32),
            self._item_ids[items],
            self._titles.take(items),
        ]
        return pa.record_batch(
            [*columns, predictions],
            ["user_id", "place", "item_id", "title", "prediction"],
        )


def _expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index into ``sizes`` as often as it says, beside a count from 0."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which]
