"""Toxicity detection: find maximal-scoring segments and score documents by their statistical significance.

Each word is scored by its log-odds of occurring in a toxic document, minus a small penalty. A single linear scan finds
all maximal segments of a text, so a slur in a long, otherwise non-toxic document is not averaged away. In ``n``
non-toxic words, segments scoring at least ``s`` are rare, with an expected count of ``rate * n * exp(-decay * s)``, so
the top score follows an extreme value distribution (Karlin and Altschul, "Methods for Assessing the Statistical
Significance of Molecular Sequence Features", 1990). This gives each segment a p-value adjusted for text length. The
significant segments are the *passages*. The sum of their surprisals (negative log p-values) is the document's
*evidence*, which a logistic calibration curve maps to a probability.

The distribution and the curve are fitted on out-of-fold scores, so that they reflect how unseen texts will score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    avg,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    make_valid_utf8,
    percentile,
    size,
    transform,
    when,
)

from starfit.concurrency import map_concurrently
from starfit.llm.labels import labelled_sample
from starfit.llm.log_odds import (
    Lexicon,
    LexiconSettings,
    count_by_label,
    learn_lexicon,
    tokenize,
)
from starfit.llm.minimize import fit_logistic_curve
from starfit.llm.segments import maximal_segments
from starfit.llm.tables import store, text_or_empty
from starfit.llm.words import lists, text_slices, window_hashes, word_hashes, xxh64
from starfit.sources.scratch import release_materialized

MIN_SCORE = 0.3

_TICKS_PER_NAT = 1000
_FAMILY_SHINGLE_WORDS = 8
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)
# The top fraction and minimum number of non-toxic segments used to fit the distribution. If there are fewer, use all.
_TAIL_SHARE, _FEWEST_IN_TAIL = 0.02, 200
# Exact log-odds have a decay of 1. The prior adds this many pseudo-observations with that decay.
_PRIOR_SEGMENT_COUNT = 10
# Cap the decay: if one word dominates the tail, its tied scores would imply that no higher score is possible.
_MAX_DECAY_RATE = 2.0
_MAX_EXPONENT = 500
_PRIOR_CURVE = (-4.0, 2.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model.

    :param max_examples: the maximum number of labelled documents to sample, selected by a hash of their id.
    :param word_cost: the per-word penalty on a segment's score. A higher cost gives shorter, denser passages.
    :param significance: the maximum p-value of a passage.
    :param n_folds: the number of cross-validation folds. Each fold is scored by a lexicon trained on the others, and
        those scores are used to fit the distribution and the calibration curve.
    :param label_noise: the probability that a label is wrong.
    """

    max_examples: int = 100_000
    lexicon: LexiconSettings = LexiconSettings()
    word_cost: float = 0.05
    significance: float = 0.05
    n_folds: int = 3
    label_noise: float = 0.01

    def __post_init__(self):
        if self.n_folds < 2 or self.word_cost <= 0 or not 0 < self.label_noise < 0.5:
            raise ValueError(
                "a fit needs two folds, a cost per word, and a label noise between 0 and a half"
            )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The tail distribution of segment scores in non-toxic text."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scans: DataFrame) -> "ExtremeValueLaw":
        """Fit an exponential tail to the top-scoring ``segments`` of non-toxic texts of ``n_words`` words.

        The decay is estimated from the median excess over the threshold, which is robust to occasional mislabelled
        toxic texts.
        """
        n_words, n_segments = (
            total or 0
            for total in scans.agg(F.sum("n_words"), F.sum(size("segments"))).first()
        )
        n_tail = min(n_segments, max(_FEWEST_IN_TAIL, _TAIL_SHARE * n_segments))
        tail_frac = n_tail / max(n_segments, 1)
        scores = scans.select(explode("segments.score").alias("score"))
        threshold, median = scores.agg(
            percentile("score", [1 - tail_frac, 1 - tail_frac / 2])
        ).first()[0] or (0, 0)
        mean_excess = (
            n_tail * (median - threshold) / math.log(2) + _PRIOR_SEGMENT_COUNT
        ) / (n_tail + _PRIOR_SEGMENT_COUNT)
        decay = min(1 / mean_excess, _MAX_DECAY_RATE, _MAX_EXPONENT / max(threshold, 1))
        return cls((n_tail + 1) / (n_words + 1) * math.exp(decay * threshold), decay)

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log-probability that ``n_words`` non-toxic words contain a segment scoring >= ``score``."""
        log_expected = ln(self.rate * n_words) - self.decay * score
        return -when(log_expected < -30, log_expected).otherwise(
            ln(-expm1(-exp(log_expected)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. A document's log-odds of being toxic are ``intercept + slope * ln(1 + evidence)``."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float
    settings: ToxicitySettings

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add ``passages``, ``evidence``, ``score`` and ``predicted``, computed from the full ``text`` only.

        Each passage has ``start`` and ``end`` token offsets (see :func:`starfit.llm.log_odds.tokenize`), a ``score``
        and a ``p_value``. The document's ``score`` is its probability of being toxic, and ``predicted`` is 1 if that
        is at least ``min_score``, otherwise 0.

        A text that is null or has no words gets no passages and the lowest score. Duplicate rows get the same result,
        and no shuffle is needed. Existing columns with the output names are overwritten, and empty input returns an
        empty DataFrame.
        """
        scanned = docs.withColumn(
            "passages",
            _scan_segments(text_or_empty(docs), lit(0), [self.lexicon], self.settings),
        )
        with_evidence = scanned.withColumns(
            _compute_evidence(scanned["passages"], self.law, self.settings)
        )
        scored = with_evidence.withColumn(
            "score", 1 / (1 + exp(-self.intercept - self.slope * log1p("evidence")))
        )
        return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 1 or 0 in ``labels``, a table of ``doc_id`` and ``toxic``.

    Other label values, null ids and all other columns are ignored. Multiple labels for one id are resolved by majority
    vote, and ties are dropped. Exact duplicates and most near-duplicates are likewise merged into one example by
    majority vote, so a heavily duplicated toxic text does not bias the scores of its non-toxic words. Unless both
    classes are present, no word is informative and no passages are detected.
    """
    with labelled_sample(docs, labels, "toxic", settings.max_examples) as sample:
        examples = store(_deduplicate_by_minhash(sample, settings.n_folds))
    counts = store(count_by_label(examples))
    subsets = [
        counts,
        *(counts.where(f"fold != {fold}") for fold in range(settings.n_folds)),
    ]
    lexicon, *fold_lexicons = map_concurrently(
        docs.sparkSession, partial(learn_lexicon, settings=settings.lexicon), subsets
    )
    scans = store(
        examples.select(
            "label",
            _scan_segments(col("text"), col("fold"), fold_lexicons, settings).alias(
                "scan"
            ),
        )
    )

    law = ExtremeValueLaw.fit(scans.where("label = 0").select("scan.*"))
    log_evidence = F.round(
        log1p(_compute_evidence(col("scan"), law, settings)["evidence"]), 2
    ).alias("strength")
    histogram = (
        scans.groupBy(log_evidence, "label")
        .count()
        .orderBy("strength", "label")
        .toArrow()
    )
    release_materialized(examples, counts, scans)
    curve = fit_logistic_curve(
        *(column.to_numpy() for column in histogram.columns),
        settings.label_noise,
        _PRIOR_CURVE,
    )
    return ToxicityModel(lexicon, law, *curve, settings)


def _deduplicate_by_minhash(sample: DataFrame, n_folds: int) -> DataFrame:
    """Keep one example per MinHash value (``family``) and assign it a fold, so duplicates cannot leak across folds."""

    def compute_minhash(texts: pa.Array) -> np.ndarray:
        words, min_hashes = tokenize(texts), xxh64(texts)
        starts = words.window_starts(_FAMILY_SHINGLE_WORDS)
        shingles = window_hashes(word_hashes(words.values), _FAMILY_SHINGLE_WORDS)[
            starts
        ]
        np.minimum.at(min_hashes, words.owners()[starts], shingles)
        return min_hashes.view(np.int64)

    def minhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [compute_minhash(texts[chunk]) for chunk in text_slices(texts)]
            )
        )

    return (
        sample.withColumn("text", make_valid_utf8("text"))
        .withColumn("family", arrow_udf(minhash_batch, "long")("text"))
        .groupBy("family")
        .agg(avg("label").alias("votes"), F.min("text").alias("text"))
        .where("votes != 0.5")
        .selectExpr(
            f"INT(pmod(xxhash64(family), {n_folds})) AS fold",
            "INT(votes > 0.5) AS label",
            "text",
        )
    )


def _scan_segments(
    text: Column,
    lexicon_id: Column,
    lexicons: Sequence[Lexicon],
    settings: ToxicitySettings,
) -> Column:
    """Return each text's word count and all its maximal segments, scored with ``lexicons[lexicon_id]``."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        readers = [lexicon.reader() for lexicon in lexicons]
        for texts, lexicon_ids in batches:
            for chunk in text_slices(texts):
                words = tokenize(texts[chunk])
                reader_ids = np.repeat(lexicon_ids[chunk].to_numpy(), words.counts())
                log_odds = np.empty(len(words.values))
                for i, reader in enumerate(readers):
                    log_odds[reader_ids == i] = reader.log_odds(
                        words.values.filter(reader_ids == i)
                    )
                quantized_scores = np.rint(
                    _TICKS_PER_NAT * (log_odds - settings.word_cost)
                ).astype(np.int64)
                starts, ends, totals = maximal_segments(quantized_scores, words.bounds)
                segment_bounds = np.searchsorted(starts, words.bounds)
                text_starts = np.repeat(words.bounds[:-1], np.diff(segment_bounds))
                fields = {
                    "start": starts - text_starts,
                    "end": ends - text_starts,
                    "score": totals / _TICKS_PER_NAT,
                }
                segments = lists(
                    segment_bounds, pa.StructArray.from_arrays(fields.values(), fields)
                )
                yield pa.StructArray.from_arrays(
                    [words.counts(), segments], ["n_words", "segments"]
                )

    # Marked nondeterministic to prevent pushdown of filters on the score, which would scan every text twice.
    return arrow_udf(scan, _SCAN_SCHEMA).asNondeterministic()(
        make_valid_utf8(text), lexicon_id
    )


def _compute_evidence(
    scan: Column, law: ExtremeValueLaw, settings: ToxicitySettings
) -> dict[str, Column]:
    """Return the significant segments and their total surprisal.

    If none is significant, fall back to the surprisal of the top-scoring segment so the text can still be ranked.
    """
    min_surprisal = -math.log(settings.significance)

    def surprisal(segment: Column) -> Column:
        return law.surprise(segment["score"], scan["n_words"])

    significant = F.filter(
        scan["segments"], lambda segment: surprisal(segment) >= min_surprisal
    )
    total = aggregate(
        significant, lit(0.0), lambda acc, segment: acc + surprisal(segment)
    )
    return {
        "passages": transform(
            significant,
            lambda segment: segment.withField("p_value", exp(-surprisal(segment))),
        ),
        "evidence": greatest(
            total, law.surprise(array_max(scan["segments"]["score"]), scan["n_words"])
        ),
    }
