"""Score document quality line by line with a linear-chain conditional random field (CRF).

Each line is either good or bad (Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001). Its emission score
comes from its own features and those of the previous and next lines, and transition weights encourage adjacent lines to
agree. A document's *good share* is the expected fraction of its characters that are in good lines. A logistic
calibration curve, which learns how much low-quality text the labels tolerate, maps that share to the document's score.

Labels are per document. If lines simply inherited them, the training data would contain no state changes and the model
would classify every line from its neighbors. The data is therefore augmented with sequences *spliced* from the lines of
a good and a bad document. Even a bad document has some good lines, so a line's true state is latent and its inherited
label is treated as noisy.

Spark draws a bounded sample and extracts its features, the few dozen weights are fitted in NumPy, and scoring is a
single pass with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from starfit.llm.chains import PackedSequences, Posterior
from starfit.llm.labels import labelled_sample
from starfit.llm.line_features import FEATURES, Lines
from starfit.llm.minimize import fit_logistic_curve, minimize
from starfit.llm.tables import text_or_empty
from starfit.llm.words import counts_to_bounds, lists, concat_ranges, text_slices

MAX_EXAMPLES = 10_000
EXAMPLE_LINES = 32
MIN_SCORE = 0.7

_BAD, _GOOD = 0, 1
_N_INPUT_FEATURES = 3 * len(FEATURES) + 1
_START_WEIGHTS = np.ones(2)
_SPLICED_LINES = 8
_MAX_EVIDENCE = 60
# Similar lines, such as short ones, count as good unless more than this fraction of them come from bad documents.
_GOOD_LINE_NOISE = 0.4
# Under the prior, a document with a good share of 0.5 is equally likely to be good or bad.
_PRIOR_CURVE = (-4.0, 8.0)


@dataclass(frozen=True)
class LineCrf:
    """A fitted line-quality CRF.

    :param weights: the emission weights for the good state: a bias, then the weights for the features of the current,
        previous and next line.
    :param transition: the log transition weights between the bad and good states, indexed as ``[from, to]``.
    :param curve: the intercept and slope that map a document's good share to its log-odds of being good.
    """

    weights: np.ndarray
    transition: np.ndarray
    curve: tuple[float, float] = _PRIOR_CURVE

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add ``line_scores``, ``good_share``, ``score`` and ``predicted``, computed only from each row's full ``text``.

        ``line_scores`` holds the probability that each non-blank line is good, and ``good_share`` is their mean,
        weighted by line length. ``score`` is the probability that the document is good, which increases with that
        share. Both are 0 for null or blank text. ``predicted`` is 1 if ``score`` is at least ``min_score``, and 0
        otherwise. Duplicate rows get the same result. Existing columns with these names are overwritten, so rename any
        ``score`` from another operator first. Empty input produces empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.judge(Lines.of(texts[chunk_slice]))
                    for chunk_slice in text_slices(texts)
                ]
            )

        # Mark the UDF nondeterministic to prevent pushdown of filters on the score, which would run the model twice.
        score_udf = arrow_udf(
            score_batch, "line_scores array<double>, good_share double, score double"
        )
        scored_df = docs.withColumn(
            "score", score_udf.asNondeterministic()(text_or_empty(docs))
        )
        fields = {
            name: scored_df["score"][name]
            for name in ("score", "good_share", "line_scores")
        }
        return scored_df.withColumns(
            {"predicted": (fields["score"] >= min_score).cast("int"), **fields}
        )

    def judge(self, lines: Lines) -> pa.StructArray:
        """Compute ``line_scores``, ``good_share`` and ``score`` for an in-memory batch of texts."""
        sequences = PackedSequences(lines.counts)
        logits = _add_neighbor_features(lines) @ self.weights
        good_probs = np.empty(len(logits))
        potentials = _state_potentials(logits[sequences.sources])
        good_probs[sequences.sources] = (
            self.posterior(sequences, potentials).states[:, _GOOD].clip(0, 1)
        )
        doc_indices = np.repeat(np.arange(len(lines.counts)), lines.counts)
        good_length, total_length = (
            np.bincount(doc_indices, lines.lengths * share, len(lines.counts))
            for share in (good_probs, 1)
        )
        good_shares = good_length / np.maximum(total_length, 1)
        scores = (total_length > 0) * np.exp(
            -np.logaddexp(0, -self.curve[0] - self.curve[1] * good_shares)
        )
        fields = {
            "line_scores": lists(counts_to_bounds(lines.counts), good_probs),
            "good_share": good_shares,
            "score": scores,
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def posterior(
        self, sequences: PackedSequences, potentials: np.ndarray
    ) -> Posterior:
        """Run forward-backward over lines in the packed order of ``sequences``. Overwrites the state ``potentials``."""
        return sequences.posterior(_START_WEIGHTS, np.exp(self.transition), potentials)


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label_noise: float = 0.03,
    penalty: float = 0.1,
) -> LineCrf:
    """Fit a CRF to the ``docs`` labelled 1 or 0 in ``labels``, a DataFrame of ``doc_id`` and ``quality``.

    Other labels and null ids are ignored. Multiple labels for one id are resolved by majority vote, and ties are dropped.
    With no training data, every line is equally likely to be good or bad. Warns if the fit does not converge.

    :param max_examples: the maximum sample size. Up to this many labelled documents are sampled by id hash and split
        into examples of at most :data:`EXAMPLE_LINES` lines, which are then sampled down to the same limit. An equal
        number of spliced examples is generated from those.
    :param label_noise: the probability that a label is wrong. Limits the influence of mislabelled documents.
    :param penalty: the L2 regularization strength, applied to all weights.
    """
    with labelled_sample(docs, labels, "quality", max_examples) as sample:
        lines, example_labels = _sample_examples(sample, max_examples)
    return _fit(lines, example_labels, label_noise, penalty)


def _fit(
    lines: Lines, example_labels: np.ndarray, label_noise: float, penalty: float
) -> LineCrf:
    training_data = _augment_with_splices(lines, example_labels)
    parameters = np.zeros(_N_INPUT_FEATURES + 4)
    # Warm-start from the convex noise-free fit. Otherwise a whole class of bad lines could be treated as label noise.
    for noise in ((0.0, 0.0), (label_noise, _GOOD_LINE_NOISE)):
        parameters = minimize(_CrfLoss(*training_data, noise, penalty), parameters)
    model = _model_from_parameters(parameters)
    good_shares = model.judge(lines).field("good_share").to_numpy()
    return replace(
        model,
        curve=fit_logistic_curve(
            good_shares,
            example_labels,
            np.ones(len(good_shares)),
            label_noise,
            _PRIOR_CURVE,
        ),
    )


def _model_from_parameters(parameters: np.ndarray) -> LineCrf:
    return LineCrf(
        parameters[:_N_INPUT_FEATURES], parameters[_N_INPUT_FEATURES:].reshape(2, 2)
    )


def _sample_examples(sample: DataFrame, max_examples: int) -> tuple[Lines, np.ndarray]:
    """Split documents into examples, and collect the lines and per-example labels of up to ``max_examples`` of them."""

    def build_examples(batches):
        for batch in batches:
            for chunk_slice in text_slices(batch["text"]):
                lines = Lines.of(batch["text"][chunk_slice])
                n_examples = -(-lines.counts // EXAMPLE_LINES)
                doc_indices = np.repeat(np.arange(len(n_examples)), n_examples)
                bounds = counts_to_bounds(lines.counts)
                example_indices = concat_ranges(np.zeros_like(n_examples), n_examples)
                offsets = np.append(
                    bounds[doc_indices] + EXAMPLE_LINES * example_indices, bounds[-1]
                )
                example_columns = [
                    example_indices,
                    lists(len(FEATURES) * offsets, lines.features.ravel()),
                    lists(offsets, lines.lengths),
                ]
                names = ["ticket", "label", "number", "features", "lengths"]
                yield pa.record_batch(
                    [
                        *batch[chunk_slice]
                        .drop_columns("text")
                        .take(doc_indices)
                        .columns,
                        *example_columns,
                    ],
                    names,
                )

    examples = (
        sample.selectExpr("xxhash64(doc_id, text) AS ticket", "label", "text")
        .mapInArrow(
            build_examples,
            "ticket long, label int, number long, features array<double>, lengths array<int>",
        )
        .orderBy(xxhash64("ticket", "number"))
        .limit(max_examples)
        .toArrow()
    )
    features, lengths = (
        examples[name].combine_chunks() for name in ("features", "lengths")
    )
    matrix = features.flatten().to_numpy().reshape(-1, len(FEATURES))
    return (
        Lines(matrix, lengths.flatten().to_numpy(), lengths.value_lengths().to_numpy()),
        examples["label"].to_numpy(),
    )


def _augment_with_splices(
    lines: Lines, example_labels: np.ndarray
) -> tuple[Lines, np.ndarray]:
    """Add one spliced sequence per example if both classes are present, and return all lines with per-line labels.

    Each spliced sequence interleaves the lines of one good and one bad example, in order, at a random mixing rate.
    """
    counts, line_indices, labels = (
        lines.counts,
        np.arange(len(lines.lengths)),
        np.repeat(example_labels, lines.counts),
    )
    examples_by_class = [
        np.flatnonzero(example_labels == label) for label in (_BAD, _GOOD)
    ]
    if all(map(len, examples_by_class)):
        rng = np.random.default_rng(0)
        shape = (len(counts), _SPLICED_LINES)
        is_good = rng.random(shape) < rng.random((len(counts), 1))
        sources = np.choose(
            is_good,
            [rng.choice(indices, (len(counts), 1)) for indices in examples_by_class],
        )
        offsets = rng.integers(EXAMPLE_LINES, size=(len(counts), 1)) + np.arange(
            _SPLICED_LINES
        )
        line_indices = np.append(
            line_indices, counts_to_bounds(counts)[sources] + offsets % counts[sources]
        )
        counts, labels = np.append(counts, np.full(*shape)), np.append(labels, is_good)
    return (
        Lines(lines.features[line_indices], lines.lengths[line_indices], counts),
        labels,
    )


def _add_neighbor_features(lines: Lines) -> np.ndarray:
    """Build the input matrix. The first and last lines of a text use their own features for the missing neighbor."""
    features = lines.features
    bounds = counts_to_bounds(lines.counts)
    indices = np.arange(len(lines.features))
    prev_indices = np.maximum(indices - 1, np.repeat(bounds[:-1], lines.counts))
    next_indices = np.minimum(indices + 1, np.repeat(bounds[1:] - 1, lines.counts))
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )


def _state_potentials(logits: np.ndarray) -> np.ndarray:
    """Convert each line's logit to potentials for the bad and good states, normalized to sum to 1."""
    odds = np.exp(logits.clip(-_MAX_EVIDENCE, _MAX_EVIDENCE))
    return np.column_stack([1 / (1 + odds), odds / (1 + odds)])


class _CrfLoss:
    """The L2-regularized negative log-likelihood of the line ``labels``, and its gradient.

    The true state of a line is latent. ``noise`` holds the label-flip probabilities for a bad line and for a good
    line.
    """

    def __init__(
        self,
        lines: Lines,
        labels: np.ndarray,
        noise: tuple[float, float],
        penalty: float,
    ):
        self._chains = PackedSequences(lines.counts)
        self._penalty = penalty
        self._inputs = _add_neighbor_features(lines)[self._chains.sources]
        matches_label = labels[self._chains.sources, None] == [_BAD, _GOOD]
        self._label_given_state = np.where(matches_label, 1 - np.array(noise), noise)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = _model_from_parameters(parameters)
        potentials = _state_potentials(self._inputs @ model.weights)
        clamped = model.posterior(self._chains, potentials * self._label_given_state)
        unclamped = model.posterior(self._chains, potentials)
        emission_grad = (
            clamped.states[:, _GOOD] - unclamped.states[:, _GOOD]
        ) @ self._inputs
        penalty_grad = self._penalty * parameters
        loss = (
            penalty_grad @ parameters / 2
            - (clamped.log_totals - unclamped.log_totals).sum()
        )
        return loss, penalty_grad - np.concatenate(
            [emission_grad, (clamped.transitions - unclamped.transitions).ravel()]
        )
