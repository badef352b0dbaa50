"""Estimate each word's association with a binary label as log-odds under informative Dirichlet priors.

The words of each class are modeled as a multinomial whose Dirichlet prior is centered on a baseline distribution
(Monroe, Colaresi and Quinn, "Fightin' Words", 2008). For a *stem*, the first few letters of a word, the baseline is
the class distribution over all words. For a word it is the class distribution of its stem, so rare or unseen forms of
a predictive word are also predictive. A word counts once per document, because repeats are not independent evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, left, lit, ln, octet_length, when

from starfit.llm.tables import store
from starfit.llm.vocabulary import WordIndex
from starfit.llm.words import Words, text_slices
from starfit.operators.joins import lookup_join
from starfit.sources.scratch import release_materialized

_NON_WORD_PATTERN = r"[^\pL\pM\pN\x00-\x7F]+"
_MAX_ENTRY_BYTES = 64


@dataclass(frozen=True)
class LexiconSettings:
    """Settings for selecting the stems and words in a lexicon.

    :param prior: the total pseudo-count that the two Dirichlet priors add to each stem and word.
    :param min_surprise: the minimum log-likelihood ratio statistic of an entry's counts against the prior mean.
        The default corresponds to a significance level of about 0.001.
    :param max_entries: the maximum number of stems, and separately of words. The most significant ones are kept.
    """

    stem_letters: int = 5
    prior: float = 1.0
    min_surprise: float = 10.8
    max_entries: int = 100_000


def tokenize(texts: pa.Array) -> Words:
    """Split texts in any script into lowercase runs of letters, marks and digits."""
    return Words.alphanumeric(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN, " ")
    )


def count_by_label(examples: DataFrame) -> DataFrame:
    """Compute the document frequency ``n`` per fold and ``word`` from rows of ``fold``, ``label`` and ``text``.

    ``n_marked`` is the number of those documents with label 1.
    """

    def count_batches(batches):
        for batch in batches:
            for rows in (batch[part] for part in text_slices(batch["text"])):
                words = tokenize(rows["text"])
                encoded = words.values.dictionary_encode()
                pairs = np.sort(
                    encoded.indices.to_numpy() * np.int64(len(rows)) + words.owners()
                )
                codes, doc_ids = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], len(rows)
                )
                postings = pa.table(
                    rows.drop_columns("text")
                    .take(doc_ids)
                    .append_column("code", pa.array(codes))
                )
                grouped = postings.group_by(["fold", "code"], use_threads=False)
                sums = grouped.aggregate([("label", "count"), ("label", "sum")])
                columns = [
                    sums["fold"],
                    encoded.dictionary.take(sums["code"]),
                    sums["label_count"],
                    sums["label_sum"],
                ]
                yield from pa.table(
                    columns, ["fold", "word", "n", "n_marked"]
                ).to_batches()

    schema = "fold int, word string, n long, n_marked long"
    return _sum_counts(
        examples.select("fold", "label", "text").mapInArrow(count_batches, schema),
        "fold",
        "word",
    )


@dataclass(frozen=True)
class Lexicon:
    """Broadcast lookup tables for stems and words, each with columns ``entry`` and ``log_odds``.

    A word with no entry falls back to the log-odds of its stem, or to 0 if the stem has no entry either.
    """

    tables: Broadcast
    stem_letters: int

    def reader(self) -> "LexiconReader":
        """Index the lexicon for lookups in the current process."""
        return LexiconReader(*self.tables.value, self.stem_letters)


class LexiconReader:
    """Looks up words in a lexicon within a task."""

    def __init__(self, stems: pa.Table, words: pa.Table, stem_letters: int):
        self._stem_letters = stem_letters
        self._stems = WordIndex(stems["entry"])
        self._words = WordIndex(words["entry"])
        self._of_stem, self._of_word = (
            np.append(table["log_odds"].to_numpy(), 0) for table in (stems, words)
        )

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's likelihood ratio, label 1 versus label 0."""
        encoded = words.dictionary_encode()
        word_idx = self._words.find(encoded.dictionary)
        stem_idx = self._stems.find(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, self._stem_letters)
        )
        return np.where(
            word_idx >= 0, self._of_word[word_idx], self._of_stem[stem_idx]
        )[encoded.indices.to_numpy()]


def learn_lexicon(
    counts: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> Lexicon:
    """Fit a lexicon to the materialized output of :func:`count_by_label`. It is empty unless both labels occur."""
    n, n_positive = counts.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(n_marked), 0)"
    ).first()
    base_rate = lit((n_positive + 0.5) / (n + 1))
    stem = left("word", lit(settings.stem_letters)).alias("stem")
    stems = store(
        _select_significant_entries(
            _sum_counts(counts, stem), "stem", base_rate, settings
        )
    )

    words = _sum_counts(
        counts.where(octet_length("word") <= _MAX_ENTRY_BYTES), "word"
    ).select("*", stem)
    words = lookup_join(
        words, stems.selectExpr("entry AS stem", "share AS stem_share"), ["stem"]
    )
    words = _select_significant_entries(
        words, "word", coalesce("stem_share", base_rate), settings
    )
    log_odds = (_logit(col("share")) - _logit(base_rate)).alias("log_odds")
    tables = [entries.select("entry", log_odds).toArrow() for entries in (stems, words)]
    release_materialized(stems)
    return Lexicon(
        counts.sparkSession.sparkContext.broadcast(tables), settings.stem_letters
    )


def _sum_counts(counts: DataFrame, *keys: str | Column) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_marked").alias("n_marked")
    )


def _select_significant_entries(
    counts: DataFrame, key: str, expected: Column, settings: LexiconSettings
) -> DataFrame:
    """Select entries whose label 1 rate differs significantly from ``expected``; ``share`` is its posterior mean."""
    n, n_positive = col("n"), col("n_marked")
    classes = ((n_positive, expected), (n - n_positive, 1 - expected))
    g_statistic = 2 * sum(
        when(count > 0, count * ln(count / (n * p))).otherwise(0)
        for count, p in classes
    )
    posterior_mean = (n_positive + settings.prior * expected) / (n + settings.prior)
    scored = counts.select(
        col(key).alias("entry"),
        posterior_mean.alias("share"),
        g_statistic.alias("surprise"),
    )
    significant = scored.where(col("surprise") >= settings.min_surprise)
    return significant.orderBy(desc("surprise"), "entry").limit(settings.max_entries)


def _logit(p: Column) -> Column:
    return ln(p / (1 - p))
