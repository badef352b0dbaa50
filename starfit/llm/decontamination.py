"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a *probe*: a set of word shingles with their offsets. A document span of
the same length matches if it contains enough of that set. With shingles sorted by ascending corpus frequency, any
match must contain one of the first few (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning", 2006). Only these prefix shingles are joined, so common phrases generate no candidates.

Items often share prompts, so probes are deduplicated: each is joined and verified once and carries only a digest of
its item id list. The ids are looked up afterwards, once per document and list.

The corpus is scanned twice: once to count shingles and once to locate the rare ones. The search shuffles no text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    to_json,
    transform,
    unhex,
)

from starfit.llm.bloom import BloomFilter, build_bloom_filter, optimal_filter_bytes
from starfit.llm.expressions import (
    let,
    lower_ascii,
    merge_spans,
    n_covered,
    span,
    extract_words,
)
from starfit.llm.tables import (
    ROW_KEY_TYPE,
    join_on_row_key,
    row_key,
    store,
    text_or_empty,
)
from starfit.llm.words import (
    Words,
    counts_to_bounds,
    lists,
    concat_ranges,
    text_slices,
    window_hashes,
    word_hashes,
)
from starfit.operators.joins import lookup_join, measured
from starfit.sources.scratch import release_materialized

# Matches runs of digits, lowercase letters and non-ASCII characters.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_SIEVE_BYTES = 64 << 20

_SIEVE_ERROR_RATE = 1e-6
_SIGHTINGS_SCHEMA = (
    f"row {ROW_KEY_TYPE}, n_words long, "
    "sightings array<struct<shingle: long, position: long, context_start: long, context: array<string>>>"
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a benchmark passage and flagging a document as contaminated.

    :param window: number of words per probe. A shorter, non-empty item forms a single probe.
    :param shingle: number of words per shingle. A shorter probe forms a single shingle.
    :param containment: fraction of a probe's shingles that must match at their offsets. A value of 1 requires the
        exact word sequence; lower values tolerate substituted words.
    :param min_hit_percent: minimum percentage of a document's words covered by matches to flag it as contaminated.
    """

    window: int = 13
    shingle: int = 3
    containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self):
        if not (self.window >= self.shingle >= 1 and 0 < self.containment <= 1):
            raise ValueError(
                "a shingle must fit the window, and containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark``, a table of ``item_id`` and ``text``.

    Text is ASCII-lowercased and tokenized with :data:`ALPHANUMERIC_WORD`. Adds ``n_words``, ``hit_spans`` (matched
    word spans), ``n_hit`` (matched word count), the sorted distinct matching ``item_ids``, and ``contaminated``.

    Documents and items without words never match. An item with a null id produces hits but is omitted from the ids.
    Duplicate items count once. Each document is evaluated on its own text, even if its ``doc_id`` is null or
    duplicated, so duplicate rows get the same result. Existing columns with the output names are overwritten. An empty
    corpus returns no rows, and an empty benchmark produces no hits.
    """
    texts = docs.select(row_key(docs), text_or_empty(docs))
    probes = store(_build_probes(benchmark, rule))
    shingles = store(_probe_shingles(probes, rule))
    counts = store(_build_prefilter(shingles).count(texts))
    prefixes = store(_select_prefix_shingles(shingles, counts))
    occurrences = store(_build_prefilter(prefixes).sight(texts))

    matches = _verified(_find_candidates(occurrences, prefixes))
    hit_spans = collect_set(span(col("start"), col("start") + F.size("probe"))).alias(
        "hit_spans"
    )
    hits = store(
        matches.groupBy("row").agg(
            hit_spans, collect_set("item_list").alias("item_lists")
        )
    )
    word_counts = occurrences.groupBy("row").agg(F.max("n_words").alias("n_words"))
    # Hits scale with the corpus, so force a sort-merge join instead of a broadcast.
    hits_with_ids = hits.drop("item_lists").join(
        _item_ids(hits, probes).hint("merge"), "row", "left"
    )
    results = store(word_counts.join(hits_with_ids.hint("merge"), "row", "left"))
    release_materialized(probes, shingles, counts, prefixes, occurrences, hits)

    n_hit = col("n_hit")
    return (
        join_on_row_key(docs, results)
        .withColumns(
            {
                "hit_spans": merge_spans(col("hit_spans")),
                "item_ids": coalesce("item_ids", array()),
            }
        )
        .withColumn("n_hit", n_covered(col("hit_spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * col("n_words")),
        )
    )


def _word_ngrams(words: Column, size: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, size))


def _build_probes(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each distinct ``probe`` with the ``item_ids`` containing it and their digest, ``item_list``."""
    item_words = extract_words(lower_ascii(text_or_empty(benchmark)), ALPHANUMERIC_WORD)
    windows = let(item_words, lambda words: _word_ngrams(words, lit(rule.window)))
    return (
        benchmark.select("item_id", explode(windows).alias("probe"))
        .where("size(probe) > 0")
        .groupBy("probe")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_list", unhex(sha2(to_json("item_ids"), 256)))
    )


def _probe_shingles(probes: DataFrame, rule: MatchRule) -> DataFrame:
    """Explode probes into one row per shingle offset. ``needs`` is the number of shingles required for a match."""
    return (
        probes.drop("item_ids")
        .withColumn("width", least(F.size("probe"), lit(rule.shingle)))
        .withColumn(
            "needs",
            expr(f"ceil({rule.containment:.9f}BD * (size(probe) - width + 1))").cast(
                "int"
            ),
        )
        .select(
            "*",
            posexplode(_word_ngrams(col("probe"), col("width"))).alias(
                "offset", "shingle"
            ),
        )
        .withColumn("shingle", arrow_udf(_hash_shingles, "long")("shingle"))
    )


def _item_ids(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Resolve the ``item_lists`` digests of each document with hits to sorted, distinct ``item_ids``."""
    id_lookup = measured(probes.select("item_list", "item_ids").distinct())
    doc_digests = hits.select("row", explode("item_lists").alias("item_list"))
    doc_items = lookup_join(doc_digests, id_lookup, ["item_list"]).select(
        "row", explode("item_ids").alias("item_id")
    )
    return doc_items.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _hash_shingles(shingles: pa.Array) -> pa.Array:
    widths = shingles.value_lengths().to_numpy()
    hashes = word_hashes(shingles.flatten())
    shingle_hashes = np.zeros(len(shingles), np.uint64)
    for width in np.unique(widths).tolist():
        shingle_hashes[widths == width] = window_hashes(hashes, width)[
            counts_to_bounds(widths)[:-1][widths == width]
        ]
    return pa.array(shingle_hashes.view(np.int64))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each probe's rarest shingles, one more than a match may miss, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("probe").orderBy(
        asc_nulls_first("n_in_corpus"), "offset"
    )
    return (
        lookup_join(shingles, counts, ["shingle"])
        .withColumn("rank", row_number().over(by_frequency))
        .where("rank <= size(probe) - width + 1 - needs + 1 AND n_in_corpus > 0")
        .drop("rank", "n_in_corpus")
    )


def _find_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return candidate start positions for each probe, based on where its prefix shingles occur in a document."""
    start, length = col("start"), F.size("probe")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    return (
        lookup_join(
            occurrences.select("row", "n_words", inline("sightings")),
            prefixes,
            ["shingle"],
        )
        .withColumn("start", col("position") - col("offset"))
        .where(long_enough & in_bounds)
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose document span meets the containment threshold, comparing words rather than hashes."""
    width = col("width")
    context_offset = (col("start") - col("context_start")).cast("int")
    matching_positions = F.filter(
        sequence(lit(1), F.size("probe") - width + 1),
        lambda pos: F.slice("probe", pos, width)
        == F.slice("context", context_offset + pos, width),
    )
    return candidates.where(F.size(matching_positions) >= col("needs"))


@dataclass(frozen=True)
class _ShinglePrefilter:
    """Bloom filter that lets a scan skip corpus shingles absent from a table of probe shingles.

    The filter is capped at :data:`MAX_SIEVE_BYTES`. A benchmark too large for the cap yields more false positives,
    which the join rejects. ``reach`` maps each shingle width to the maximum context size needed on either side: the
    longest probe's length minus that width.
    """

    bloom: BloomFilter
    reach: dict[int, int]

    def count(self, texts: DataFrame) -> DataFrame:
        """Count the corpus-wide occurrences of each shingle that passes the filter."""

        def count_shingles(batches):
            for _, words in _tokenize_batches(batches):
                yield pa.record_batch(
                    list(np.unique(self._passing(words)[0], return_counts=True)),
                    ["shingle", "n"],
                )

        partial_counts = texts.select("text").mapInArrow(
            count_shingles, "shingle long, n long"
        )
        return partial_counts.groupBy("shingle").agg(F.sum("n").alias("n_in_corpus"))

    def sight(self, texts: DataFrame) -> DataFrame:
        """Return each text's word count and every shingle occurrence that passes the filter, with its context."""

        def find_occurrences(batches):
            for batch, words in _tokenize_batches(batches):
                shingles, starts, widths, context_radius = self._passing(words)
                doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
                doc_starts = words.bounds[doc_indices]
                context_starts = np.maximum(starts - context_radius, doc_starts)
                sizes = (
                    np.minimum(
                        starts + widths + context_radius, words.bounds[doc_indices + 1]
                    )
                    - context_starts
                )
                contexts = lists(
                    counts_to_bounds(sizes),
                    words.values.take(concat_ranges(context_starts, sizes)),
                )
                occurrences = pa.StructArray.from_arrays(
                    [
                        shingles,
                        starts - doc_starts,
                        context_starts - doc_starts,
                        contexts,
                    ],
                    ["shingle", "position", "context_start", "context"],
                )
                by_doc = lists(np.searchsorted(starts, words.bounds), occurrences)
                yield pa.record_batch(
                    [batch["row"], words.counts(), by_doc],
                    ["row", "n_words", "sightings"],
                )

        return texts.mapInArrow(find_occurrences, _SIGHTINGS_SCHEMA)

    def _passing(self, words: Words) -> np.ndarray:
        """Return four rows (hash, start, width, context radius) for shingles that pass the filter, sorted by start."""
        hashes, matches = word_hashes(words.values), []
        for width, radius in self.reach.items():
            starts = words.window_starts(width)
            shingles = window_hashes(hashes, width)[starts]
            hits = self.bloom.passing(shingles)
            matches.append(
                np.stack(
                    np.broadcast_arrays(
                        shingles[hits].view(np.int64), starts[hits], width, radius
                    )
                )
            )
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[1])]


def _build_prefilter(shingles: DataFrame) -> _ShinglePrefilter:
    width_stats = (
        shingles.groupBy("width")
        .agg(F.max(F.size("probe") - col("width")), F.count("*"))
        .collect()
    )
    n_keys = sum(count for _, _, count in width_stats)
    n_bytes = min(optimal_filter_bytes(n_keys, _SIEVE_ERROR_RATE), MAX_SIEVE_BYTES)
    context_radii = {width: radius for width, radius, _ in width_stats}
    return _ShinglePrefilter(
        build_bloom_filter(shingles, col("shingle"), n_keys, n_bytes),
        context_radii or {1: 0},
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        yield from (
            (batch[part], Words.alphanumeric(batch["text"][part]))
            for part in text_slices(batch["text"])
        )
