"""Heuristic quality rules that depend only on the document text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    lit,
    regexp_count,
    size,
    split,
)

from starfit.llm.expressions import WORD_PATTERN, let
from starfit.llm.tables import text_or_empty
from starfit.llm.words import Words, in_repeated_window, text_slices, word_hashes

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_WORD_COUNT_COLUMNS = ("n_words", "word_chars", "n_repeat_words")


def apply_text_rules(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Compute quality metrics for each ``text`` and flag documents that are too short or too repetitive.

    Words are split on ASCII whitespace. An empty or null text gets 0 for every metric and fails. Adds these columns:

    * ``n_words`` and ``word_chars``: the number of words and of code points in them;
    * ``n_symbols``: the number of characters that match :data:`SYMBOL_PATTERN`;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words in 5-grams repeated within the text, including the first occurrence;
    * ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` percent in repeated 5-grams.

    Duplicate rows get the same result. Existing columns with the output names are overwritten, and empty input
    returns an empty DataFrame.
    """
    text = text_or_empty(docs)
    counts = arrow_udf(
        _count_words, ", ".join(f"{name} long" for name in _WORD_COUNT_COLUMNS)
    )(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    with_metrics = docs.withColumns(
        {
            **{name: counts[name] for name in _WORD_COUNT_COLUMNS},
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ).cast("long"),
        }
    )
    n_words = with_metrics["n_words"]
    n_repeat_words = with_metrics["n_repeat_words"]
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_metrics.withColumn("base_failed", failed)


def _count_words(texts: pa.Array) -> pa.Array:
    def compute_counts(words: Words) -> pa.StructArray:
        repeated = in_repeated_window(words, word_hashes(words.values), REPEAT_WINDOW)
        counts = (
            words.counts(),
            words.sums(pc.utf8_length(words.values).to_numpy()),
            words.sums(repeated),
        )
        return pa.StructArray.from_arrays(counts, _WORD_COUNT_COLUMNS)

    return pa.concat_arrays(
        [compute_counts(Words.split(texts[chunk])) for chunk in text_slices(texts)]
    )
