"""Substring deduplication: remove passages that occur in an earlier document, using window-length doubling.

A word window can occur in two documents only if all of its sub-windows do. The search therefore starts with short
windows, keeps the candidate *passages* in which every window also occurs in another document, and checks windows of
twice the length within those passages only. It stops at the full window length, or as soon as no candidates remain.

Text is never shuffled: documents are packed into blocks that stay in place. At each level, a block sends the hashes
of its distinct windows through :mod:`starfit.llm.exchange`, receives the matches with other blocks, and is filtered
to the remaining candidate passages. This limits skew: even a window that makes up a third of the corpus is sent only
once per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, size

from starfit.llm.exchange import (
    MAX_DIRECT_BUCKETS,
    MESSAGE_SCHEMA,
    Exchange,
    exchange_messages,
    decode_match_positions,
)
from starfit.llm.expressions import (
    SPANS_TYPE,
    merge_spans,
    n_covered,
    span,
    remove_spans,
)
from starfit.llm.packing import (
    BLOCK_BYTES,
    PackedDocuments,
    to_single_row_list,
    iter_blocks,
    join_blocks,
    pack_documents,
)
from starfit.llm.tables import store_bucketed
from starfit.llm.words import (
    Words,
    counts_to_bounds,
    is_repeated,
    lists,
    concat_ranges,
    window_hashes,
    word_hashes,
)
from starfit.operators.partitions import get_shuffle_partitions
from starfit.sources.scratch import release_materialized

WINDOW = 50
SHORTEST_WINDOW = 10

_TEXT_BYTES_PER_BUCKET = 6 << 20
_BUCKETS_PER_TASK = 4
# doc_ids and texts have one element per passage. spans has one list of passage spans per document in the block.
_PASSAGES_SCHEMA = f"block long, n_bytes long, doc_ids array<long>, texts array<string>, spans array<{SPANS_TYPE}>"
_HINT = np.dtype("<u4")
_PROOF = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    shortest_window: int = SHORTEST_WINDOW,
    block_bytes: int = BLOCK_BYTES,
    max_direct_buckets: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, not the cleaned text, and are considered equal if two independent 64-bit hashes match. Adds
    ``removed_spans``, ``n_removed`` (the number of words in those spans) and ``clean_text``, which preserves the
    whitespace of the remaining words.

    Null texts stay null, and texts shorter than the window are unchanged. A document is never matched against itself
    or a row with the same id, so duplicate rows get the same result. Rows with a null id are excluded from matching.
    Existing columns with the output names are overwritten, and empty input returns an empty DataFrame.

    :param shortest_window: lower bound on the initial window length, which is found by repeatedly halving ``window``.
    :param block_bytes: the amount of text a task holds in memory at a time.
    :param max_direct_buckets: above this bucket count, hashes are shuffled in two stages. None of these three
        parameters affects the result.
    """
    lengths = window_lengths(window, shortest_window)
    packed = pack_documents(docs, block_bytes)
    passages = _initial_passages(packed)
    materialized = []
    for length in lengths:
        if not (n_bytes := passages.agg(F.sum("n_bytes")).first()[0]):
            break
        n_buckets = max(
            math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
            _BUCKETS_PER_TASK * get_shuffle_partitions(docs),
        )
        exchange = Exchange.among(
            n_buckets, _PROOF if length == window else _HINT, max_direct_buckets
        )
        passages = _narrow(passages, _SearchLevel(length, window, exchange))
        release_materialized(*materialized)
        materialized = [passages]

    result = packed.unpack(passages.selectExpr("block", "spans AS removed_spans"))
    result = result.withColumn("removed_spans", merge_spans(result["removed_spans"]))
    spans = result["removed_spans"]
    return result.withColumns(
        {
            "n_removed": n_covered(spans),
            "clean_text": remove_spans(result["text"], spans),
        }
    )


def window_lengths(window: int, min_length: int) -> list[int]:
    """Return the window length at each level, e.g. 13, 25 and 50. Each is half of the next, rounded up."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    half = math.ceil(window / 2)
    return (
        [*window_lengths(half, min_length), window]
        if min_length <= half < window
        else [window]
    )


def _initial_passages(packed: PackedDocuments) -> DataFrame:
    """Return the blocks with one passage per text. Span ends are left null because only the starts are read."""
    texts = packed.column("text").alias("texts")
    spans = array_repeat(F.array(span(lit(0), lit(None))), size(texts)).alias("spans")
    doc_ids = packed.column("doc_id").cast("array<long>").alias("doc_ids")
    return packed.blocks.select("block", "n_bytes", doc_ids, texts, spans)


class _Windows:
    """All word windows of a given length in a block.

    Per window, ``starts`` holds the index of its first word, ``owners`` its passage index and ``groups`` its index
    among the distinct windows. Per distinct window, ``hashes`` holds one array per seed, sorted by the first hash, and
    ``first_ids`` the minimum ``doc_id``. ``is_later`` flags the windows whose ``doc_id`` exceeds that minimum.
    """

    def __init__(self, block: pa.RecordBatch, length: int, n_seeds: int):
        doc_ids = block["doc_ids"].flatten()
        texts = block["texts"].flatten()
        if doc_ids.null_count or texts.null_count:
            valid_indices = pa.array(
                np.arange(len(texts)), mask=np.array(doc_ids.is_null())
            )
            doc_ids = doc_ids.fill_null(0)
            texts = texts.take(valid_indices).fill_null("")
        self.words = Words.split(texts)
        self.starts = self.words.window_starts(length)
        self.owners = self.words.owners()[self.starts]
        hashes = [
            window_hashes(word_hashes(self.words.values, seed), length)[self.starts]
            for seed in range(n_seeds)
        ]
        # A collision in the first hash may list a window twice. Both entries still go to the same bucket.
        order = np.argsort(hashes[0])
        group_starts = _group_starts(order, hashes)
        self.hashes = [h[order[group_starts]] for h in hashes]
        self.groups = _assign_group_ids(order, group_starts)
        window_doc_ids = doc_ids.to_numpy()[self.owners]
        self.first_ids = np.minimum.reduceat(window_doc_ids[order], group_starts)
        self.is_later = window_doc_ids > self.first_ids[self.groups]


@dataclass(frozen=True)
class _SearchLevel:
    """One level of the search, for a single window length.

    Below the full ``window`` length, a window is kept if it occurs in any other document. A 32-bit hash (``_HINT``)
    is enough within a bucket, since a false positive only keeps an extra candidate. At the full length, a window is
    kept if it occurs in an earlier document, so its record (``_PROOF``) has both hashes and its minimum ``doc_id``
    within the block.
    """

    length: int
    window: int
    exchange: Exchange

    @property
    def is_last(self) -> bool:
        return self.length == self.window

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the exchange messages for each block's distinct windows."""
        for block, windows in self._with_windows(batches):
            if self.is_last:
                records = np.rec.fromarrays(
                    [*windows.hashes, windows.first_ids], _PROOF
                )
            else:
                records = windows.hashes[0].astype(_HINT)
            yield self.exchange.parcels(
                block["block"][0].as_py(), windows.hashes[0], records
            )

    def judge(self, records: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the records in a bucket that count as duplicates at this level."""
        if not self.is_last:
            return is_repeated(records)
        hashes = [records["high"], records["low"]]
        doc_ids = records["doc_id"]
        order = np.lexsort(hashes)
        group_starts = _group_starts(order, hashes)
        return (
            doc_ids
            > np.minimum.reduceat(doc_ids[order], group_starts)[
                _assign_group_ids(order, group_starts)
            ]
        )

    def keep_survivors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce each block, joined with its matches, to its runs of duplicate windows. Drop blocks that have none."""
        for block, windows in self._with_windows(batches):
            is_matched = np.zeros(len(windows.first_ids), bool)
            is_matched[decode_match_positions(block["found"])] = True
            if not self.is_last:
                is_matched[windows.groups[windows.is_later]] = True
            is_duplicate = is_matched[windows.groups] | windows.is_later
            passage_ids, starts, n_windows = _consecutive_runs(
                windows.owners[is_duplicate], windows.starts[is_duplicate]
            )
            n_words = n_windows + self.length - 1
            if (long_enough := n_words >= self.window).any():
                yield _slice_passages(
                    block,
                    windows.words,
                    passage_ids[long_enough],
                    starts[long_enough],
                    n_words[long_enough],
                )

    def _with_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _Windows]]:
        return (
            (block, _Windows(block, self.length, 1 + self.is_last))
            for block in iter_blocks(batches)
        )


def _narrow(passages: DataFrame, level: _SearchLevel) -> DataFrame:
    """Filter the blocks to passages that consist of duplicate windows and are at least as long as the full window."""
    messages = passages.select("block", "doc_ids", "texts").mapInArrow(
        level.ask, MESSAGE_SCHEMA
    )
    matches = exchange_messages(messages, level.exchange, level.judge)
    candidates = join_blocks(passages, matches).mapInArrow(
        level.keep_survivors, _PASSAGES_SCHEMA
    )
    result = store_bucketed(
        candidates.drop("texts") if level.is_last else candidates, "block"
    )
    release_materialized(matches)
    return result


def _group_starts(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Return the positions in ``order`` at which a new combination of ``keys`` starts."""
    is_start = np.zeros(len(order), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= np.diff(key[order]) != 0
    return np.flatnonzero(is_start)


def _assign_group_ids(order: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    return group_ids


def _consecutive_runs(
    passage_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, first word index and window count of each run of consecutive windows."""
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1) | (np.diff(passage_ids, prepend=-1) != 0)
    )
    return (
        passage_ids[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _slice_passages(
    block: pa.RecordBatch,
    words: Words,
    passage_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Build a block from slices of the passages ``passage_ids``, taking ``sizes`` words from each of ``starts``."""
    spans = block["spans"].flatten()
    doc_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())[
        passage_ids
    ]
    span_starts = (
        spans.flatten().field("start").to_numpy()[passage_ids]
        + starts
        - words.bounds[passage_ids]
    )
    sliced_spans = pa.StructArray.from_arrays(
        np.array([span_starts, span_starts + sizes], np.int32), ["start", "end"]
    )
    sliced_words = lists(
        counts_to_bounds(sizes), words.values.take(concat_ranges(starts, sizes))
    )
    texts = pc.binary_join(sliced_words, pa.scalar(" ", sliced_words.type.value_type))
    arrays = {
        "doc_ids": block["doc_ids"].flatten().take(passage_ids),
        "texts": texts,
        "spans": lists(counts_to_bounds(np.bincount(doc_indices)), sliced_spans),
    }
    list_columns = {name: to_single_row_list(array) for name, array in arrays.items()}
    return pa.record_batch(
        {"block": block["block"], "n_bytes": [texts.nbytes], **list_columns}
    )
