"""Tests for packing rows into per-block bundles and unpacking them."""

from starfit.operators.bundles import pack_replicated_bundles, unpack_bundles
from tests.support import assert_rows


def test_row_is_replicated_to_every_block_in_its_bitmask(table):
    rows = [(1, "Drama", 0, 0b101), (2, None, 0, -(2**63) + 1), (1, "Drama", 2, 0b10)]
    bundles = pack_replicated_bundles(
        table(rows, "item_id bigint, genres string, word bigint, bits bigint")
    ).toArrow()
    expected = {
        0: [(1, "Drama"), (2, None)],
        2: [(1, "Drama")],
        63: [(2, None)],
        129: [(1, "Drama")],
    }
    assert set(bundles["block"].to_pylist()) == set(expected)
    for block, items in expected.items():
        assert_rows(
            unpack_bundles(bundles.filter(bundles["block"].to_numpy() == block)), items
        )
