"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

If the 64 bits are split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits agree on at least
``b - d`` whole blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Joining on each
combination of ``b - d`` blocks therefore finds candidate pairs with no false negatives; their Hamming distance is then
verified.

Fingerprints are deduplicated before the joins. Skewed buckets are split into chunks, each pair of chunks is verified
independently, and only enough edges to preserve connectivity are emitted.
"""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starfit.llm.components import connected_components, reduce_to_star_edges
from starfit.llm.tables import (
    join_on_row_key,
    row_key,
    unused_column_name,
    store,
    text_or_empty,
)
from starfit.llm.words import (
    Words,
    counts_to_bounds,
    concat_ranges,
    slices_by_size,
    text_slices,
    xxh64,
)
from starfit.operators.joins import with_join_hint, lookup_join
from starfit.operators.partitions import get_shuffle_partitions
from starfit.sources.scratch import release_materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CHUNK_SIZE = 1024

_FINGERPRINT_BITS = 64
_BUCKET_SIZE = 16
_PAIR_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are word n-grams, duplicates included, ASCII-lowercased and joined with single spaces. A text shorter than
    ``shingle_words`` words is treated as one shingle. A null text or one without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        word_batches = (
            Words.split(pc.ascii_lower(texts[batch_slice]))
            for batch_slice in text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(words, shingle_words) for words in word_batches]
            )
        )

    return arrow_udf(fingerprint_batch, "long")(coalesce(text, lit("")))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's ``fingerprint``, ``component_id`` and an ``is_first`` flag for the component representative.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. A text without words has
    fingerprint 0 and is matched like any other. Each connected component is identified by its smallest ``doc_id``, or
    null if all its ids are null. The representative is the document with that id, with ties broken by a hash of the
    text. Equal ids alone do not create an edge, and duplicate rows get the same values. Existing columns with the
    output names are overwritten. Empty input returns an empty DataFrame.
    """
    return join_on_row_key(
        docs, _assign_components(docs, shingle_words, max_distance).drop("n_rows")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component of :func:`group_near_duplicates`: its representative.

    If several rows share that id and text, an arbitrary one is kept. No columns are added. Empty input returns an
    empty DataFrame.
    """
    key = unused_column_name(docs)
    keyed = docs.withColumn(key, row_key(docs))
    first_rows = (
        _assign_components(docs, shingle_words, max_distance)
        .where("is_first")
        .withColumnRenamed("row", key)
    )
    unique_df = keyed.join(
        with_join_hint(first_rows.where("n_rows = 1").select(key)), key, "left_semi"
    ).drop(key)
    # dropDuplicates sorts full rows, including the text, so apply it only to representatives that have duplicates.
    flag = unused_column_name(keyed)
    dup_keys = store(first_rows.where("n_rows > 1").select(key, lit(True).alias(flag)))
    if dup_keys.isEmpty():
        return unique_df
    return unique_df.union(
        lookup_join(keyed, dup_keys, [key])
        .where(flag)
        .dropDuplicates([key])
        .drop(key, flag)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_blocks: int | None = None,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. ``n_blocks`` and ``piece_size`` (the chunk
    size for skewed buckets) only affect how the work is partitioned. More blocks mean more joins on longer keys; the
    default is just enough to keep buckets of unrelated fingerprints small.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    masks = _block_masks(
        n_blocks or _choose_block_count(fingerprints.count(), max_distance),
        max_distance,
    )
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    # Repartition before the explode: the compact input scans as a few tasks, each of which would emit too many rows.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    bucketed = repartitioned.select("fingerprint", explode(buckets).alias("bucket"))

    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / piece_size).cast("int").alias("n_pieces")
    )
    skewed_buckets = store(chunk_counts.where("n_pieces > 1"))
    chunks = store(
        lookup_join(bucketed, skewed_buckets, ["bucket"])
        .fillna(1, ["n_pieces"])
        .groupBy(
            "bucket", "n_pieces", pmod(F.hash("fingerprint"), "n_pieces").alias("piece")
        )
        .agg(collect_list("fingerprint").alias("members"))
        .where("n_pieces > 1 OR size(members) > 1")
    )
    left = chunks.selectExpr(
        "bucket",
        "piece AS a",
        "explode(sequence(piece, n_pieces - 1)) AS b",
        "members AS left",
    )
    right = chunks.selectExpr(
        "bucket", "explode(sequence(0, piece)) AS a", "piece AS b", "members AS right"
    )

    def verify_candidates(batches):
        for batch in batches:
            n_pairs = np.prod(
                [column.value_lengths().to_numpy() for column in batch.columns], axis=0
            )
            for batch_slice in slices_by_size(n_pairs, _PAIR_BATCH_SIZE):
                close_pairs = _find_close_pairs(
                    *batch[batch_slice].columns, max_distance
                )
                yield pa.record_batch(
                    list(reduce_to_star_edges(*close_pairs)), ["left", "right"]
                )

    chunk_pairs = left.join(right.hint("merge"), ["bucket", "a", "b"]).select(
        "left", "right"
    )
    edges = store(chunk_pairs.mapInArrow(verify_candidates, "left long, right long"))
    release_materialized(skewed_buckets, chunks)
    return edges


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprinted = docs.select(
        row_key(docs), fingerprint(text_or_empty(docs), shingle_words).alias("node")
    )
    fingerprinted = store(
        fingerprinted.groupBy("row", "node").agg(count("*").alias("n_rows"))
    )
    distinct_fingerprints = store(
        fingerprinted.selectExpr("node AS fingerprint").distinct()
    )
    edges = find_near_duplicate_edges(distinct_fingerprints, max_distance)
    with_roots = lookup_join(fingerprinted, connected_components(edges), ["node"])
    members = store(
        with_roots.selectExpr(
            "row", "n_rows", "node AS fingerprint", "coalesce(root, node) AS root"
        )
    )
    release_materialized(fingerprinted, distinct_fingerprints, edges)
    first_rows = store(
        members.groupBy("root").agg(
            expr("min(struct(row.doc_id IS NULL, row)).row AS first")
        )
    )
    label_exprs = ("first.doc_id AS component_id", "row = first AS is_first")
    result = store(
        lookup_join(members, first_rows, ["root"]).selectExpr(
            "row", "n_rows", "fingerprint", *label_exprs
        )
    )
    release_materialized(members, first_rows)
    return result


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    word_counts = words.counts()
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = np.repeat(words.bounds[1:], n_shingles)
    columns = [
        words.values.take(pa.array(starts + i, mask=starts + i >= ends))
        for i in range(shingle_words)
    ]
    hashes = xxh64(
        pc.binary_join_element_wise(
            *columns, pa.scalar(" ", words.values.type), null_handling="skip"
        )
    )

    # A per-text histogram of each hash byte gives the set-bit counts for eight bit positions at once.
    histogram_offsets = 256 * np.repeat(np.arange(len(word_counts)), n_shingles)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(word_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)


def _choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    key_bits = math.log2(max(n_fingerprints / _BUCKET_SIZE, 1))
    return max(
        max_distance + 2,
        math.ceil(_FINGERPRINT_BITS * max_distance / (_FINGERPRINT_BITS - key_bits)),
    )


def _block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``n_blocks - max_distance`` blocks."""
    bounds = (_FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1))
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_close_pairs(
    lefts: pa.ListArray, rights: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cross join each left list with its right list and return the unequal pairs within ``max_distance`` bits."""
    n_left = lefts.value_lengths().to_numpy()
    n_right = rights.value_lengths().to_numpy()
    n_candidates = np.repeat(n_right, n_left)
    left = np.repeat(lefts.flatten().to_numpy(), n_candidates)
    right = rights.flatten().to_numpy()[
        concat_ranges(np.repeat(counts_to_bounds(n_right)[:-1], n_left), n_candidates)
    ]
    distance = np.bitwise_count((left ^ right).view(np.uint64))
    is_close = (distance > 0) & (distance <= max_distance)
    return left[is_close], right[is_close]
