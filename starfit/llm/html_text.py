"""Extract the main text of web pages using tag-path ratios.

The blocks of an article share a few root-to-leaf tag paths that contain long, punctuated text. Menus, notices and
comments have their own paths, with little text per occurrence (Wu, Li, Hu and Wu, "Web News Extraction via Path
Ratios", 2013). The algorithm has four steps:

1. Sum each path's non-link text and punctuation, and divide by the number of containers they appear in.
2. Smooth the ratios over the paths of each region, so that an article's headings, lists and tables are scored with its
   paragraphs, and combine them into one score. The top-ranked region is the *main region*.
3. Smooth the scores along the page. Blocks between those of the main region inherit its score. Other regions are
   compared with a baseline that decreases from an article's score to a sentence's as they get closer to the main
   region. Gaps between passing blocks in and around it, such as a short code listing in a subsection, are then filled.
4. Keep the blocks whose smoothed score reaches the threshold.

The markup is parsed and its layout computed in Python. The steps above use Spark array functions within each page's
row, so the job needs no shuffle and pages are processed independently.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    get,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starfit.llm.expressions import let
from starfit.llm.html_layout import LAYOUT_TYPE, describe_layout
from starfit.llm.words import text_slices

MIN_SCORE = 0.45

# Punctuation that ends or divides a sentence in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION_PATTERN = "[.,;:!?،؛؟।。、，；：！？]"
_HEADING_WEIGHT = 1 / 16
_TITLE_BOOST = 8
# Typical scores of a few words, a long sentence and a few paragraphs.
_PHRASE, _SENTENCE, _ARTICLE = 4.0, 16.0, 150.0


def extract_main_text(pages: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's full ``html``, in order and separated by blank lines.

    A block is content if its smoothed score is at least ``min_score`` (the main region scores 1), or if it is a heading
    that introduces content. The text is empty if the page is null, empty, or contains only links and a little
    boilerplate. Duplicate rows get the same text, an existing ``text`` column is overwritten, and empty input produces
    empty output.
    """

    def extract_text(layout: Column) -> Column:
        def select_from_paths(paths: Column) -> Column:
            def select_from_regions(regions: Column) -> Column:
                return let(
                    _select_main_region(regions),
                    lambda main_region: _select_content_blocks(
                        layout["blocks"], paths, regions, main_region, min_score
                    ),
                )

            return let(_score_regions(layout["regions"], paths), select_from_regions)

        return array_join(let(_path_ratios(layout), select_from_paths)["text"], "\n\n")

    return pages.withColumn("text", let(_parse_layout(pages), extract_text))


def compute_path_ratios(pages: DataFrame) -> DataFrame:
    """Add a ``paths`` column with the per-path ratios used by :func:`extract_main_text`, in order of first appearance."""
    return pages.withColumn("paths", let(_parse_layout(pages), _path_ratios))


def _parse_layout(pages: DataFrame) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(LAYOUT_TYPE))

    def parse(documents: pa.Array) -> pa.Array:
        chunks = (
            documents[chunk_slice].to_pylist() for chunk_slice in text_slices(documents)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(describe_layout, chunk)), arrow_type)
                for chunk in chunks
            ]
        )

    # Mark the UDF nondeterministic to prevent pushdown of filters on the text, which would parse every page twice.
    return arrow_udf(parse, LAYOUT_TYPE).asNondeterministic()(
        make_valid_utf8(coalesce(pages["html"], lit("")))
    )


def _path_ratios(layout: Column) -> Column:
    """Compute each path's ``text_ratio``, ``punctuation_ratio``, ``plain_share`` (non-link fraction) and ``region``."""

    def compute_ratios(path_blocks: Column) -> Column:
        first_block = path_blocks[0]
        n_chars = _array_sum(path_blocks, lambda block: length(block["text"]))
        n_punctuation = _array_sum(
            path_blocks,
            lambda block: regexp_count(block["text"], lit(_PUNCTUATION_PATTERN)),
        )
        plain_share = (
            1 - _array_sum(path_blocks, lambda block: block["link_chars"]) / n_chars
        )
        n_containers = layout["regions"][first_block["region"]]["n_boxes"]
        scale = (
            when(first_block["is_heading"], _HEADING_WEIGHT).otherwise(1.0)
            / n_containers
        )

        def build_struct(share: Column) -> Column:
            return struct(
                (scale * share * n_chars).alias("text_ratio"),
                (scale * share * n_punctuation).alias("punctuation_ratio"),
                share.alias("plain_share"),
                first_block["region"].alias("region"),
            )

        return let(plain_share, build_struct)

    return _aggregate_by_key(
        layout["blocks"], lambda block: block["path"], compute_ratios
    )


def _score_regions(regions: Column, paths: Column) -> Column:
    """Add a ``score`` to each region: the geometric mean of the two ratios, each summed over the region's paths."""

    def add_score(region_paths: Column) -> Column:
        text_ratio = _array_sum(region_paths, lambda path: path["text_ratio"])
        punctuation_ratio = _array_sum(
            region_paths, lambda path: path["punctuation_ratio"]
        )
        return regions[region_paths[0]["region"]].withField(
            "score", sqrt(text_ratio * (1 + punctuation_ratio))
        )

    return _aggregate_by_key(paths, lambda path: path["region"], add_score)


def _select_main_region(regions: Column) -> Column:
    """Return the top-ranked region, adding its ranking score as ``standing`` and its index as ``number``.

    Ties go to the first region. The ranking score grows slowly with the number of containers, which favors an article
    split across many of them but not a long list of comments.
    """

    def build_sort_key(region: Column, index: Column) -> Column:
        layout_weight = (
            region["weight"]
            * region["stature"]
            * (1 + _TITLE_BOOST * region["title_pull"])
        )
        ranking_score = region["score"] * region["n_boxes"] ** 0.25 * layout_weight
        return struct((-ranking_score).alias("lack"), index.alias("number"))

    def get_region(best: Column) -> Column:
        return (
            regions[best["number"]]
            .withField("standing", -best["lack"])
            .withField("number", best["number"])
        )

    return let(array_min(transform(regions, build_sort_key)), get_region)


def _select_content_blocks(
    blocks: Column,
    paths: Column,
    regions: Column,
    main_region: Column,
    min_score: float,
) -> Column:
    def relative_weight(block: Column) -> Column:
        return least(
            lit(1.0), regions[block["region"]]["weight"] / main_region["weight"]
        )

    def in_main_span(index: Column, prefix: str = "") -> Column:
        return (index >= main_region[f"{prefix}first"]) & (
            index < main_region[f"{prefix}end"]
        )

    def score_block(block: Column, index: Column) -> Column:
        region = regions[block["region"]]
        max_baseline = greatest(
            main_region["score"] * main_region["stature"], lit(_ARTICLE)
        )
        proximity = when(in_main_span(index), 1.0).when(
            in_main_span(index, "outer_"), main_region["seclusion"]
        )
        baseline = max_baseline * (_SENTENCE / max_baseline) ** (
            relative_weight(block) * proximity.otherwise(0.0)
        )
        is_inside = (block["region"] == main_region["number"]) | in_main_span(
            index, "text_"
        )
        relative_score = when(is_inside, 1.0).otherwise(
            region["solidity"] * region["score"] / baseline
        )
        return paths[block["path"]]["plain_share"] * least(
            lit(1.0), relative_weight(block) * relative_score
        )

    def fill_gaps(scores: Column) -> Column:
        def anchor_index(score: Column, index: Column) -> Column:
            return when((score >= min_score) & in_main_span(index, "outer_"), index)

        def fill_range(bounds: Column) -> Column:
            def adjust_score(block: Column, index: Column) -> Column:
                relative_score = when(in_main_span(index), 1.0).otherwise(
                    regions[block["region"]]["solidity"]
                )
                fill_score = (
                    paths[block["path"]]["plain_share"]
                    * relative_weight(block)
                    * relative_score
                )
                return greatest(
                    scores[index], when(index.between(bounds[0], bounds[1]), fill_score)
                )

            return transform(blocks, adjust_score)

        return let(
            let(
                transform(scores, anchor_index),
                lambda anchors: array(array_min(anchors), array_max(anchors)),
            ),
            fill_range,
        )

    def filter_blocks(scores: Column) -> Column:
        def is_content(block: Column, index: Column) -> Column:
            introduces_content = (index == main_region["title"]) | (
                scores[block["leads_to"]] >= min_score
            )
            return ((scores[index] >= min_score) & ~block["is_label"]) | (
                introduces_content & (relative_weight(block) >= min_score)
            )

        return F.filter(blocks, is_content)

    is_boilerplate = (main_region["weight"] < 1) & (main_region["standing"] < _PHRASE)
    smoothed_scores = let(transform(blocks, score_block), fill_gaps)
    return when(is_boilerplate, F.slice(blocks, 1, 0)).otherwise(
        let(smoothed_scores, filter_blocks)
    )


def _array_sum(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + value_fn(item))


def _aggregate_by_key(
    items: Column, key: Callable[[Column], Column], agg_fn: Callable[[Column], Column]
) -> Column:
    """Group an array's items by ``key`` and apply ``agg_fn`` to each group, in key order. Uses a single sort."""

    def aggregate_groups(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["key"].eqNullSafe(get(sorted_entries, index - 1)["key"]), index
            )

        def aggregate_group(
            starts: Column, start: Column, group_index: Column
        ) -> Column:
            size = (
                coalesce(get(starts, group_index + 1), F.size(sorted_entries)) - start
            )
            return let(
                transform(
                    F.slice(sorted_entries, start + 1, size),
                    lambda entry: items[entry["place"]],
                ),
                agg_fn,
            )

        starts = array_compact(transform(sorted_entries, mark_group_start))
        return let(
            starts,
            lambda offsets: transform(
                offsets, lambda start, i: aggregate_group(offsets, start, i)
            ),
        )

    entries = transform(
        items, lambda item, index: struct(key(item).alias("key"), index.alias("place"))
    )
    return let(sort_array(entries), aggregate_groups)
