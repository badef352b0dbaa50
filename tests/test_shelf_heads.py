"""Tests that recommendations built from each genre's top items match a brute-force ranking of all items."""

import numpy as np
import pyarrow as pa
import pytest

from starfit.model.shelf_heads import GenreTopItems
from tests.support import assert_rows


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_matches_full_ranking_with_ties_and_excluded_items(k):
    rng = np.random.default_rng(k)
    ids = rng.permutation(120).reshape(30, 4) - 60
    base_scores = rng.integers(0, 5, (30, 4)) / 4
    genre_groups = sorted(
        sorted(zip(*group)) for group in zip((-base_scores).tolist(), ids.tolist())
    )
    items = [
        (genre, position, item, f"Title {item}", -neg_score)
        for genre, top_items in enumerate(genre_groups, start=1)
        for position, (neg_score, item) in enumerate(top_items, start=1)
    ]
    rows, expected = [], []
    for user in range(60):
        affinities = {
            genre: rng.integers(-4, 3) / 4
            for genre in range(1, 31)
            if rng.random() < user / 50
        }
        excluded = [item[:2] for item in items if rng.random() < user % 3 / 5]
        rows += [
            (user, 0, 0, 3.0),
            *((user, genre, 0, affinity) for genre, affinity in affinities.items()),
        ]
        rows += [(user, *item_key, 0.0) for item_key in excluded]
        ranked = sorted(
            (-item[4] - affinities.get(item[0], 0), *item[2:4])
            for item in items
            if item[:2] not in excluded
        )
        expected += [
            (user, rank, item, title, 3 - neg_score)
            for rank, (neg_score, item, title) in enumerate(ranked[:k], 1)
        ]

    genre_top_items = GenreTopItems(
        pa.table(list(zip(*items)), ["shelf", "position", "item_id", "title", "merit"]),
        k,
    )
    batches = pa.table(
        list(zip(*rows)), ["user_id", "shelf", "position", "value"]
    ).to_batches(200)
    assert_rows(pa.Table.from_batches(genre_top_items.lists(iter(batches))), expected)
