"""Tests for the conversation prefix trie against a dict-based reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starfit.llm.digests import id_list_digests
from starfit.llm.prefix_trie import build_prefix_trie, encode_conversations
from starfit.llm.queries import describe_trie
from starfit.llm.radix_tree import RadixTree
from tests.llm.corpora import (
    assert_records_equal,
    sha256,
    run_concurrently,
    create_partitioned_df,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TURN_SEQUENCES_SCHEMA = "conv_id long, turns array<struct<turn_id: long, n_bytes: int>>"
COUNT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves"
SUMMARY_COLUMNS = f"{COUNT_COLUMNS} saved_tokens ends_sha256"

EDGE_CASE_TURNS = [
    (-7, 1, "user", "second"),
    (-7, None, None, None),
    (-6, 5, "", ""),
    (-6, 9, "user", "second"),
    (-5, 0, "user", "b"),
    (-5, 0, "user", "a"),
    (-5, 0, "user", "a"),
    (-5, 0, "bot", "z"),
    *(
        (-4, turn, role, text)
        for turn, (role, text) in enumerate(
            [("bot", "z"), ("user", "a"), ("user", "a")]
        )
    ),
    (-3, 0, "us", "era"),
    (-2, 0, "user", "é東😀" * 50_000),
    (None, 0, "user", "nobody's"),
    *(
        (2**63 - 1 - offset, turn, "user", f"step {turn}")
        for offset in (0, 1)
        for turn in range(1500 + offset)
    ),
]


def generate_conversations(n_convs: int) -> list[tuple]:
    """Generate short conversations from a few distinct turns. A third share a system prompt; many are duplicates."""
    rng, rows = random.Random(1), []
    for conv_id in range(0, 700 * n_convs, 700):
        messages = [("system", "Be kind.")] * (conv_id % 3 == 0)
        messages += [
            (rng.choice(["user", "bot"]), rng.choice(["a", "héllo"]))
            for _ in range(rng.randint(1, 5))
        ]
        rows += [(conv_id, 2 * turn, *message) for turn, message in enumerate(messages)]
    return rows


TURNS = generate_conversations(300) + EDGE_CASE_TURNS


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
        if key is not None
    }


def reference_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    node_ids = {}
    members = defaultdict(list)
    ends = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        node = None
        for depth, (role, text) in enumerate([("", ""), *turns]):
            node = node_ids.setdefault((node, depth, role, text), len(node_ids))
            members[node].append(conv_id)
        ends[node].append(conv_id)
    rows = []
    for (parent, depth, _, text), node in reversed(node_ids.items()):
        n_leaves = sum(child[0] for child in children[node]) or 1
        saved_bytes = (len(members[node]) - 1) * len(text.encode()) + sum(
            child[1] for child in children[node]
        )
        children[parent].append((n_leaves, saved_bytes))
        ids = (min(members[node]), depth, min(members[parent], default=None))
        digest = sha256(",".join(map(str, sorted(ends[node]))))
        rows.append(
            (
                *ids,
                len(members[node]),
                len(children[node]),
                n_leaves,
                saved_bytes,
                digest,
            )
        )
    return rows


@pytest.fixture(scope="module")
def results(spark):
    def collect_records(df) -> list[dict]:
        return df.toArrow().to_pylist()

    def collect_trie(conversations_df, *args: int) -> tuple[list[dict], list[dict]]:
        trie = build_prefix_trie(conversations_df, *args)
        return collect_records(trie.nodes), collect_records(trie.ends)

    encoded_df = encode_conversations(
        create_partitioned_df(spark, TURNS, TURNS_SCHEMA).selectExpr(
            "*", "0 AS digest", "0 AS has_tie"
        )
    )
    single_turn = [{"turn_id": 2**40, "n_bytes": 5}]
    edge_case_rows = [
        (3, None),
        (2, []),
        (None, single_turn),
        (4, single_turn),
        (4, single_turn),
    ]
    return run_concurrently(
        spark,
        described=lambda: collect_records(describe_trie(encoded_df)),
        one_tree=lambda: collect_trie(encoded_df),
        many_trees=lambda: collect_trie(encoded_df, 7),
        a_tree_per_key=lambda: collect_trie(encoded_df, 1),
        turnless=lambda: collect_trie(
            create_partitioned_df(spark, edge_case_rows, TURN_SEQUENCES_SCHEMA), 1
        ),
        empty=lambda: collect_records(
            describe_trie(
                encode_conversations(create_partitioned_df(spark, [], TURNS_SCHEMA))
            )
        ),
    )


@pytest.mark.parametrize("layout", ["one_tree", "many_trees", "a_tree_per_key"])
def test_nodes_match_reference_for_any_partitioning(results, layout):
    nodes, ends = results[layout]
    assert_records_equal(
        nodes,
        f"{COUNT_COLUMNS} saved_bytes",
        [
            node[:-1]
            for node in reference_trie_nodes(group_turns_by_conversation(TURNS))
        ],
    )
    nodes_by_id = {node["node_id"]: node for node in nodes} | {
        None: {"depth": -1, "conv_id": None}
    }
    for node in nodes:
        parent = nodes_by_id[node["parent_id"]]
        assert (parent["depth"] + 1, parent["conv_id"]) == (
            node["depth"],
            node["parent_conv_id"],
        )
    depths = {end["conv_id"]: nodes_by_id[end["node_id"]]["depth"] for end in ends}
    assert depths == {
        conv_id: len(turns)
        for conv_id, turns in group_turns_by_conversation(TURNS).items()
    }


def test_describe_trie_hashes_conversation_ids_ending_at_each_node(results):
    assert_records_equal(
        results["described"],
        SUMMARY_COLUMNS,
        reference_trie_nodes(group_turns_by_conversation(TURNS)),
    )


def test_empty_conversations_end_at_root_and_duplicate_rows_are_counted(results):
    assert_records_equal(
        results["turnless"][0],
        f"{COUNT_COLUMNS} saved_bytes",
        [(2, 0, None, 4, 1, 1, 5), (4, 1, 2, 2, 0, 1, 5)],
    )


def test_empty_input_returns_no_nodes(results):
    assert results["empty"] == []


def test_skewed_turn_and_parent_keys_join_correctly_without_broadcasts(
    spark, without_broadcasts
):
    rows = generate_conversations(1500)
    summary_df = describe_trie(
        encode_conversations(create_partitioned_df(spark, rows, TURNS_SCHEMA))
    )
    assert_records_equal(
        summary_df.toArrow().to_pylist(),
        SUMMARY_COLUMNS,
        reference_trie_nodes(group_turns_by_conversation(rows)),
    )


def test_null_and_duplicate_turn_numbers_are_ordered_by_role_and_text(
    spark, without_broadcasts
):
    rng = random.Random(2)
    texts = [None, "", "a", "B", "ab", "é", "\uffff", "😀"]
    rows = [
        (
            rng.choice([0, i % 60, i]),
            rng.choice([None, 2, 10]),
            rng.choice("uv"),
            rng.choice(texts),
        )
        for i in range(900)
    ]
    summary_df = describe_trie(
        encode_conversations(create_partitioned_df(spark, rows, TURNS_SCHEMA))
    )
    assert_records_equal(
        summary_df.toArrow().to_pylist(),
        SUMMARY_COLUMNS,
        reference_trie_nodes(group_turns_by_conversation(rows)),
    )


def test_id_list_digests_span_chunks_and_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    df = spark.range(-9000, 30_000, 7).selectExpr(
        "IF(id % 3 = 0, NULL, id DIV 5000) AS owner", "id"
    )
    ids_by_owner = defaultdict(list)
    for owner, member_id in df.orderBy("id").collect():
        ids_by_owner[owner].append(str(member_id))
    actual = id_list_digests(df, "owner", "id").toArrow().to_pylist()
    assert_records_equal(
        actual,
        "owner sha256",
        [(owner, sha256(",".join(ids))) for owner, ids in ids_by_owner.items()],
    )


def get_trie_items(tree: RadixTree) -> list[tuple]:
    items = []
    for node, parent in tree.walk():
        items.append(((items[parent][0] if items else b"") + node.path, node.value))
    return [item for item in items if item[1] is not None]


@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes) | st.binary(),
            st.integers(),
        )
    )
)
def test_radix_tree_matches_dict_and_has_no_redundant_nodes(items):
    tree = RadixTree(items)
    assert get_trie_items(tree) == sorted(dict(items).items())
    assert all(
        node.value is not None or node.n_children() > 1
        for node, parent in tree.walk()
        if parent >= 0
    )


def test_node_uses_smallest_capacity_that_fits_its_children():
    tree = RadixTree([(b"stem", 0)])
    keys = [b"stem" + bytes([byte, 1]) for byte in range(256)]
    for n_children, key in enumerate(random.Random(0).sample(keys, 256), 1):
        tree.insert(key, 0)
        tree.insert(key[:-1], 0)
        node = tree.root.find(ord("s"))
        assert (node.path, node.n_children()) == (b"stem", n_children)
        assert node.capacity == min(
            size for size in (4, 16, 48, 256) if size >= n_children
        )
    assert [key for key, _ in get_trie_items(tree)] == sorted(
        [b"stem", *keys, *(key[:-1] for key in keys)]
    )
