"""Count the words in a corpus and select the most frequent ones for broadcasting.

The full vocabulary is too large to broadcast, and joining on the most common words causes skew. A bounded set of
frequent words is therefore broadcast and looked up locally. The remaining words are rare, so they partition evenly
in a join.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from starfit.llm.tables import text_or_empty
from starfit.llm.words import Words, text_slices, word_hashes

MAX_FREQUENT_WORDS = 1 << 19
MAX_FREQUENT_BYTES = 32 << 20

_COUNT_BATCH_BYTES = 16 << 20


def count_words(
    docs: DataFrame, tokenizer_factory: Callable[[], Callable[[pa.Array], Words]]
) -> DataFrame:
    """Return each distinct ``word`` in the texts with its count ``n``. Each task calls ``tokenizer_factory`` once."""

    def count_partition(batches):
        tokenize = tokenizer_factory()
        for batch in batches:
            for texts in (
                batch["text"][chunk]
                for chunk in text_slices(batch["text"], _COUNT_BATCH_BYTES)
            ):
                words = pa.chunked_array(
                    [tokenize(texts[chunk]).values for chunk in text_slices(texts)]
                )
                yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    partial_counts = docs.select(text_or_empty(docs)).mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words in a materialized table of ``word`` and ``n``.

    Words with the same count are included or excluded together, so a threshold filter can replace a large sort.
    The selected words total at most :data:`MAX_FREQUENT_BYTES` bytes, so they are safe to collect. Words that occur
    only once are always excluded.
    """
    eligible = counts.where("n > 1")
    histogram = eligible.groupBy("n").agg(count("*"), F.sum(octet_length("word")))
    n, n_words, n_bytes = (
        column.to_numpy()
        for column in histogram.orderBy(desc("n")).limit(limit).toArrow().columns
    )
    thresholds = n[
        (np.cumsum(n_words) <= limit) & (np.cumsum(n_bytes) <= MAX_FREQUENT_BYTES)
    ]
    return (
        eligible.where(col("n") >= int(thresholds[-1]))
        if len(thresholds)
        else eligible.limit(0)
    )


class WordIndex:
    """An in-memory hash index over a list of distinct words, for lookups within a task."""

    def __init__(self, words: pa.ChunkedArray):
        self._words = words.cast(pa.string()).combine_chunks()
        hashes, indices = np.unique(word_hashes(self._words), return_index=True)
        self._hashes = pd.Index(hashes)
        self._places = np.append(indices, -1)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word in the list, or -1 if absent. Hash matches are verified by string comparison."""
        indices = self._places[self._hashes.get_indexer(word_hashes(words))]
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)),
            words.cast(pa.string()),
        )
        return np.where(
            is_match.fill_null(False).to_numpy(zero_copy_only=False), indices, -1
        )
