"""Merge conversations into a trie of turns, so that each shared prefix is processed only once.

Each distinct turn gets an integer id, and a conversation's *key* is the concatenation of its turn ids as fixed-width
big-endian integers. Keys therefore sort in the same order as their turn sequences. The distinct keys are sorted and
split into equal-sized ranges, and a task loads each range into an adaptive radix tree. That tree branches on bytes; it
emits a trie node at every depth that is a whole number of turns, including inside compressed paths.

This avoids skew: a system prompt shared by a third of all conversations simply spans many trees. Each tree also gets
the last key of the previous range, so it overlaps earlier trees only along the path of that key. Subtracting the
counts of that path alone from each tree and summing across trees gives the counts of the full trie.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    left,
    lit,
    lpad,
    sha2,
    transform,
    unhex,
)

from starfit.llm.radix_tree import RadixTree
from starfit.llm.tables import store, text_or_empty
from starfit.operators.joins import lookup_join
from starfit.operators.ranking import rank_all
from starfit.sources.scratch import release_materialized

KEYS_PER_TREE = 4096

_ID_BYTES = 16
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NUMERIC_COLUMNS = ("depth", "conv_id", "parent_conv_id", *_SUM_COLUMNS)
_PARTIAL_NODE_SCHEMA = f"node_id binary, parent_id binary, {' long, '.join(_NUMERIC_COLUMNS)} long, on_seam boolean"
_PARTIAL_NODE_ARROW_SCHEMA = pa.schema(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "on_seam": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    :param nodes: ``node_id`` and ``parent_id`` (128-bit hashes of the key prefix); ``depth`` in turns, 0 at the root;
        ``conv_id``, the smallest member id, whose first ``depth`` turns are the prefix, and ``parent_conv_id``;
        ``n_convs``, the member count; ``n_children``; ``n_leaves``, the number of leaves in the subtree; and
        ``saved_bytes``, the UTF-8 bytes of text saved by processing each node of the subtree once instead of once
        per member. A subtree includes the node itself, and the root's parent columns are null.
    :param ends: each ``conv_id`` with the ``node_id`` at which the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


def encode_conversations(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an ordered ``turns`` array per ``conv_id``.

    Each turn is encoded as a ``turn_id``, shared by turns with the same role and text, and the ``n_bytes`` of its text.
    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by role and
    then text; duplicate rows count as separate turns. Rows with a null ``conv_id`` and all other columns are ignored,
    and empty input produces empty output.

    Turns are identified by their SHA-256 digests, truncated to 128 bits. Texts are never shuffled by conversation.
    """
    role = coalesce(turns["role"], lit("")).alias("role")
    rows = turns.select("conv_id", "turn", role, text_or_empty(turns)).where(
        "conv_id IS NOT NULL"
    )
    rows = rows.withColumn(
        "digest", _short_digest(expr("concat(octet_length(role), ':', role, text)"))
    )
    digests = store(
        rows.selectExpr("conv_id", "turn", "digest", "octet_length(text) AS n_bytes")
    )
    with_turn_ids = lookup_join(digests, _assign_turn_ids(rows, digests), ["digest"])
    ordered_turns_sql = "sort_array(collect_list(struct(turn, struct(turn_id, n_bytes) AS said))).said AS turns"
    conversations = store(with_turn_ids.groupBy("conv_id").agg(expr(ordered_turns_sql)))
    release_materialized(digests)
    return conversations


def build_prefix_trie(
    conversations: DataFrame, keys_per_tree: int = KEYS_PER_TREE
) -> PrefixTrie:
    """Build the trie from the output of :func:`encode_conversations`, ignoring any extra columns.

    Every row counts as a member, including duplicates. Rows with null or empty ``turns`` end at the root, and rows
    with a null ``conv_id`` are ignored. Empty input produces no nodes, not even a root.

    :param keys_per_tree: the number of distinct conversations a task holds in memory at a time, at about ten bytes
        per turn. Does not affect the result.
    """
    if keys_per_tree < 1:
        raise ValueError("a tree needs at least one key")
    members = conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id", "coalesce(turns, array()) AS turns"
    )
    members = store(members)
    id_width = (
        (
            members.selectExpr("max(array_max(turns.turn_id))").first()[0] or 1
        ).bit_length()
        + 7
    ) // 8
    hex_ids = transform(
        "turns.turn_id", lambda turn_id: lpad(F.hex(turn_id), 2 * id_width, "0")
    )
    keyed = members.select(
        "conv_id", unhex(array_join(hex_ids, "")).alias("key"), col("turns.n_bytes")
    )

    def build_partial_trie(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _partial_nodes(
            [entry for batch in batches for entry in _iter_entries(batch)], id_width
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.record_batch(
                list(zip(*batch_rows)), schema=_PARTIAL_NODE_ARROW_SCHEMA
            )

    distinct = keyed.groupBy("key", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    tree_ids_sql = (
        f"sequence((place - 1) DIV {keys_per_tree}, place DIV {keys_per_tree})"
    )
    assigned = rank_all(distinct, ["key"], "place").selectExpr(
        "*", f"posexplode({tree_ids_sql}) AS (is_borrowed, tree)"
    )
    partial_nodes = store(
        assigned.groupBy("tree").applyInArrow(build_partial_trie, _PARTIAL_NODE_SCHEMA)
    )
    return PrefixTrie(
        _merge_partial_nodes(partial_nodes),
        keyed.select("conv_id", _short_digest(col("key")).alias("node_id")),
    )


def _assign_turn_ids(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Assign a ``turn_id`` to each distinct ``digest``.

    Turns that tie with a different turn in any conversation are ranked by role and text, so that their ids break the
    ties. No other text is sorted.
    """
    # With turn cast to a string, null turns match each other in the lookup join.
    positions = digests.selectExpr("conv_id", "STRING(turn) AS turn", "digest")
    ties = store(
        positions.groupBy("conv_id", "turn")
        .agg(expr("min(digest) < max(digest) AS is_tied"))
        .where("is_tied")
    )
    if ties.isEmpty():
        release_materialized(ties)
        return rank_all(digests.select("digest").distinct(), ["digest"], "turn_id")
    tied = store(
        lookup_join(positions, ties, ["conv_id", "turn"])
        .where("is_tied")
        .select("digest", "is_tied")
        .distinct()
    )
    sort_keys = lookup_join(rows, tied, ["digest"]).selectExpr(
        "digest", "IF(is_tied, struct(role, text), NULL) AS wording"
    )
    ranked = rank_all(sort_keys.distinct(), ["wording", "digest"], "turn_id")
    release_materialized(ties, tied)
    return ranked.drop("wording")


def _short_digest(value: Column) -> Column:
    return unhex(left(sha2(value, 256), lit(2 * _ID_BYTES)))


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate the boundary nodes, on the paths of each tree's first and last key. Trees share no other nodes."""
    min_conv_id = F.min("conv_id").alias("conv_id")
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    boundary = store(
        partial_nodes.where("on_seam")
        .groupBy("node_id", "parent_id", "depth")
        .agg(min_conv_id, *sums)
    )
    nodes = partial_nodes.where("NOT on_seam").unionByName(
        boundary, allowMissingColumns=True
    )
    joined = lookup_join(
        nodes,
        boundary.selectExpr("node_id AS parent_id", "conv_id AS seam_conv_id"),
        ["parent_id"],
    )
    parent_conv_id_sql = "coalesce(seam_conv_id, parent_conv_id) AS parent_conv_id"
    return joined.selectExpr(
        "node_id", "parent_id", "depth", "conv_id", parent_conv_id_sql, *_SUM_COLUMNS
    )


class _Entry(NamedTuple):
    """A distinct conversation. ``is_borrowed`` marks the overlapping entry copied from the previous tree."""

    key: bytes
    n_bytes: np.ndarray
    conv_id: int
    n_convs: int
    is_borrowed: bool


@dataclass(slots=True)
class _Branch:
    """A radix tree node whose path ends at byte depth ``n_key_bytes`` and covers the trie nodes at ``depths``.

    Those trie nodes all have the same members. ``entry`` is the member with the smallest id, and the counts are
    aggregated over the subtree.
    """

    parent: "_Branch | None"
    n_key_bytes: int
    depths: range
    entry: _Entry | None
    n_convs: int
    on_seam: bool
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    # The hash state, node id and smallest member id of the last trie node at or above the end of the path.
    last_node: tuple[Any, bytes | None, int | None] | None = None

    def saving(self, depth: int) -> int:
        return (self.n_convs - 1) * int(self.entry.n_bytes[depth - 1]) if depth else 0

    def close(self) -> None:
        """Add this branch's own trie nodes to its totals, then propagate the totals to the parent."""
        self.n_leaves = self.n_leaves or 1
        self.saved_bytes += sum(map(self.saving, self.depths))
        if parent := self.parent:
            if parent.entry is None or self.entry.conv_id < parent.entry.conv_id:
                parent.entry = self.entry
            parent.n_convs += self.n_convs
            parent.on_seam |= self.on_seam
            parent.n_children += 1 if self.depths else self.n_children
            parent.n_leaves += self.n_leaves
            parent.saved_bytes += self.saved_bytes


def _iter_entries(batch: pa.RecordBatch) -> Iterator[_Entry]:
    return map(
        _Entry,
        *(
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in _Entry._fields
        ),
    )


def _partial_nodes(entries: list[_Entry], id_width: int) -> Iterator[tuple]:
    overlap = [entry for entry in entries if entry.is_borrowed]
    return chain(
        _trie_nodes(entries, id_width, 1),
        _trie_nodes(overlap, id_width, -1) if overlap else (),
    )


def _build_branches(entries: list[_Entry], id_width: int) -> list[_Branch]:
    keys = [entry.key for entry in entries]
    branches = []
    boundary_keys = (min(keys), max(keys))
    for node, parent_idx in RadixTree(zip(keys, entries)).walk():
        parent, entry = branches[parent_idx] if branches else None, node.value
        n_key_bytes = parent.n_key_bytes + len(node.path) if parent else 0
        depths = range(parent.depths.stop if parent else 0, n_key_bytes // id_width + 1)
        n_convs, on_boundary = (
            (entry.n_convs, entry.key in boundary_keys) if entry else (0, False)
        )
        branches.append(
            _Branch(parent, n_key_bytes, depths, entry, n_convs, on_boundary)
        )
    for branch in reversed(branches):
        branch.close()
    return branches


def _trie_nodes(entries: list[_Entry], id_width: int, sign: int) -> Iterator[tuple]:
    """Yield the trie of ``entries`` as :data:`_PARTIAL_NODE_SCHEMA` rows, with the sums multiplied by ``sign``."""
    for branch in _build_branches(entries, id_width):
        hasher, parent_id, parent_conv_id = (
            branch.parent.last_node if branch.parent else (hashlib.sha256(), None, None)
        )
        hasher = hasher.copy()
        conv_id = branch.entry.conv_id
        saved_bytes = branch.saved_bytes
        for depth in branch.depths:
            hasher.update(branch.entry.key[(depth - 1) * id_width : depth * id_width])
            node_id = hasher.digest()[:_ID_BYTES]
            n_children = branch.n_children if depth == branch.depths[-1] else 1
            sums = (
                sign * branch.n_convs,
                sign * n_children,
                sign * branch.n_leaves,
                sign * saved_bytes,
            )
            yield node_id, parent_id, depth, conv_id, parent_conv_id, *sums, branch.on_seam
            parent_id = node_id
            parent_conv_id = conv_id
            saved_bytes = saved_bytes - branch.saving(depth)
        branch.last_node = hasher, parent_id, parent_conv_id
