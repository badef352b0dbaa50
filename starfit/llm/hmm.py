"""Hidden Markov language model, trained on a full corpus with Baum-Welch and scored with the forward algorithm.

Each text is tokenized into ASCII-lowercased words followed by an end token. A hidden state emits a *symbol*: the end
token, one of the most frequent words, or a rarer word's class, which is a hash of its suffix. Within a class, word
probabilities are proportional to the add-one smoothed training counts, with one extra count reserved for unknown
words. This keeps the matrices exchanged during Baum-Welch at a fixed size while retaining every word's corpus count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    pmod,
    right,
    xxhash64,
)

from starfit.llm.chains import PackedSequences
from starfit.llm.tables import (
    ROW_KEY_TYPE,
    join_on_row_key,
    row_key,
    store,
    text_or_empty,
)
from starfit.llm.vocabulary import (
    MAX_FREQUENT_WORDS,
    WordIndex,
    count_words,
    most_frequent_words,
)
from starfit.llm.words import Words, strings_to_bytes, lists, text_slices, xxh64
from starfit.operators.joins import lookup_join
from starfit.sources.scratch import release_materialized

MAX_VOCAB_WORD_LENGTH = 256

_END_SYMBOL = 0
_SUFFIX_LENGTH = 3
_SYMBOL_DTYPE = np.dtype("<u2")
_SYMBOL_BATCH_BYTES = 512 << 10
_INITIAL_SELF_TRANSITION_PROB = 0.9
_TEXT_STATS_SCHEMA = f"row {ROW_KEY_TYPE}, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


@dataclass(frozen=True)
class HmmSettings:
    """Model size and training hyperparameters, independent of corpus size.

    :param max_own_symbols: maximum size of the vocabulary that states emit directly. It holds the most frequent words
        that occur more than once and have at most :data:`MAX_VOCAB_WORD_LENGTH` bytes, with ties broken by byte order.
    :param max_broadcast: maximum number of additional words whose counts are broadcast. The remaining counts are
        joined, so this value does not affect the model or its scores.
    :param prior: pseudo-count per symbol that smooths each state's emissions toward the corpus-wide distribution.
    """

    n_states: int = 8
    n_iterations: int = 5
    max_own_symbols: int = 30_000
    n_classes: int = 1024
    max_broadcast: int = MAX_FREQUENT_WORDS
    prior: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if self.max_own_symbols + self.n_classes > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError("there are more symbols than fit 16 bits")


@dataclass(frozen=True)
class Matrices:
    """Probabilities or expected counts: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack all three arrays into one matrix with a column per state."""
        return np.vstack([self.start, self.transition, self.emission])

    @classmethod
    def unstack(cls, stacked: np.ndarray) -> "Matrices":
        """Split the output of :meth:`stacked` into three views."""
        n_states = stacked.shape[1]
        return cls(stacked[0], stacked[1 : 1 + n_states], stacked[1 + n_states :])


@dataclass(frozen=True)
class Alphabet:
    """Symbol table: the end token, ``n_classes`` suffix classes, then the first ``n_own`` words of ``frequent``."""

    frequent: Broadcast
    n_classes: int
    n_own: int

    def spell(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Encode words as symbols, given their indices in ``frequent``, appending the end symbol to each text."""
        symbols = 1 + self.n_classes + word_indices
        oov_positions = np.flatnonzero(
            (word_indices < 0) | (word_indices >= self.n_own)
        )
        suffixes = pc.utf8_slice_codeunits(
            words.values.take(oov_positions), -_SUFFIX_LENGTH
        ).dictionary_encode()
        classes = xxh64(suffixes.dictionary).view(np.int64) % self.n_classes
        symbols[oov_positions] = 1 + classes[suffixes.indices.to_numpy()]
        return np.insert(symbols, words.bounds[1:], _END_SYMBOL)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A trained hidden Markov language model.

    :param counts: every ``word`` in the training corpus with its count ``n``.
    :param shares: for each symbol, the total add-one smoothed count of its tokens, including the unknown token.
    :param log_likelihoods: log10 likelihood of the training symbols before each iteration.
    """

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    shares: np.ndarray
    matrices: Matrices
    log_likelihoods: tuple[float, ...]

    @classmethod
    def train(
        cls, docs: DataFrame, settings: HmmSettings = HmmSettings()
    ) -> "HiddenMarkovModel":
        """Train on the full ``text`` of every row, including duplicates. Null or empty text is just the end token.

        Each iteration is one pass over the materialized symbol sequences: tasks compute partial expected counts, and
        Spark aggregates them. With empty input, all symbols remain equally likely.
        """
        counts = store(count_words(docs, lambda: _tokenize))
        n_texts = docs.count()
        alphabet = _build_alphabet(counts, settings)
        symbol_freqs, n_words, n_distinct = _symbol_frequencies(
            counts, n_texts, alphabet
        )

        sequences = store(_encode_sequences(docs, alphabet))
        matrices = _initial_matrices(symbol_freqs, settings)
        log_likelihoods = []
        for _ in range(settings.n_iterations):
            expected_counts, log_likelihood = _expectation_step(sequences, matrices)
            matrices = _maximization_step(expected_counts, symbol_freqs, settings.prior)
            log_likelihoods.append(log_likelihood)
        release_materialized(sequences)
        totals = (n_texts, n_words + n_texts, n_distinct + (n_texts > 0))
        return cls(
            counts, *totals, alphabet, symbol_freqs, matrices, tuple(log_likelihoods)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` and ``base_score`` for each full ``text``.

        ``score`` is the exact log10 probability of the tokens under the model, marginalized over all state paths.
        ``base_score`` is a baseline from an add-one unigram model with the same counts. Null or empty text is just the
        end token. Each row is scored on its own text, even if its ``doc_id`` is null or duplicated, so duplicate rows
        get the same result. Existing columns with the output names are overwritten. Empty input returns no rows.
        """
        text_stats = store(self._read(docs).dropDuplicates(["row"]))
        rare_stats = (
            lookup_join(
                text_stats.select("row", explode("rare").alias("word")),
                self.counts,
                ["word"],
            )
            .where("n IS NOT NULL")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_rare = coalesce("log_rare", lit(0.0))
        log_total = log10(lit(self.n_tokens + self.n_distinct + 1))
        scores = store(
            text_stats.join(rare_stats, "row", "left").select(
                "row",
                "n_tokens",
                expr("n_known + coalesce(n_rare, 0) AS n_known"),
                (col("log_counts") + log_rare - col("n_tokens") * log_total).alias(
                    "base_score"
                ),
                (col("score") + log_rare).alias("score"),
            )
        )
        release_materialized(text_stats)
        return join_on_row_key(docs, scores)

    def _read(self, docs: DataFrame) -> DataFrame:
        """Score each text, treating its ``rare`` (non-broadcast) words as unknown."""
        alphabet, n_texts = self.alphabet, self.n_texts
        matrices_bc = docs.sparkSession.sparkContext.broadcast(self.matrices.stacked())
        log_freqs = np.log10(self.shares)

        def score_batches(batches):
            index = WordIndex(alphabet.frequent.value["word"])
            matrices = Matrices.unstack(matrices_bc.value)
            log_count_lookup = np.append(
                np.log10(alphabet.frequent.value["n"].to_numpy() + 1), 0
            )
            for batch in _batch_by_length(batches, "text"):
                words = _tokenize(batch["text"])
                indices = index.find(words.values)
                n_tokens = words.counts() + 1
                packed = PackedSequences(n_tokens)
                symbols = alphabet.spell(words, indices)[packed.sources]
                log_probs = packed.log_totals(
                    matrices.start, matrices.transition, matrices.emission[symbols]
                )
                # P(token | symbol) = (count + 1) / symbol frequency, which is 1 for a token with a dedicated symbol.
                log_counts = np.bincount(
                    words.owners(), log_count_lookup[indices], len(batch)
                ) + np.log10(n_texts + 1)
                score = (
                    log_probs / np.log(10)
                    + log_counts
                    - np.bincount(packed.owners, log_freqs[symbols])
                )
                rare_words = Words.where(lists(words.bounds, words.values), indices < 0)
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "n_tokens": n_tokens,
                        "n_known": words.sums(indices >= 0) + (n_texts > 0),
                        "log_counts": log_counts,
                        "score": score,
                        "rare": lists(rare_words.bounds, rare_words.values),
                    }
                )

        return docs.select(row_key(docs), text_or_empty(docs)).mapInArrow(
            score_batches, _TEXT_STATS_SCHEMA
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _batch_by_length(
    batches: Iterator[pa.RecordBatch], column: str, *limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of similar-length rows, since forward-backward takes one step per token of the longest row."""
    for batch in batches:
        sorted_batch = batch.take(pc.sort_indices(pc.binary_length(batch[column])))
        yield from (
            sorted_batch[part] for part in text_slices(sorted_batch[column], *limit)
        )


def _build_alphabet(counts: DataFrame, settings: HmmSettings) -> Alphabet:
    eligible = counts.where(f"n > 1 AND octet_length(word) <= {MAX_VOCAB_WORD_LENGTH}")
    vocab = (
        eligible.orderBy(desc("n"), "word").limit(settings.max_own_symbols).toArrow()
    )
    top_words = most_frequent_words(counts, settings.max_broadcast).toArrow()
    frequent = pa.concat_tables(
        [vocab, top_words.filter(pc.invert(pc.is_in(top_words["word"], vocab["word"])))]
    )
    return Alphabet(
        counts.sparkSession.sparkContext.broadcast(frequent),
        settings.n_classes,
        len(vocab),
    )


def _symbol_frequencies(
    counts: DataFrame, n_texts: int, alphabet: Alphabet
) -> tuple[np.ndarray, int, int]:
    """Return the smoothed frequency of each symbol, the total word count and the distinct word count."""
    word_class = pmod(xxhash64(right("word", lit(_SUFFIX_LENGTH))), alphabet.n_classes)
    by_class = counts.groupBy(word_class).agg(F.sum("n"), count("*")).toArrow()
    classes, n_words, n_distinct = (column.to_numpy() for column in by_class.columns)
    vocab = alphabet.frequent.value.slice(0, alphabet.n_own)
    vocab_freqs = vocab["n"].to_numpy() + 1

    symbol_freqs = np.concatenate(
        [[n_texts + 1], np.ones(alphabet.n_classes, np.int64), vocab_freqs]
    )
    symbol_freqs[1 + classes] += n_words + n_distinct
    vocab_words = Words(vocab["word"].combine_chunks(), np.array([0, len(vocab)]))
    np.subtract.at(
        symbol_freqs,
        alphabet.spell(vocab_words, np.full(len(vocab), -1))[:-1],
        vocab_freqs,
    )
    return symbol_freqs, int(n_words.sum()), int(n_distinct.sum())


def _encode_sequences(docs: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Encode texts as packed 16-bit symbols (about 4x smaller), so iterations skip tokenization and word lookups."""

    def encode_batches(batches):
        index = WordIndex(alphabet.frequent.value["word"][: alphabet.n_own])
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = _tokenize(batch["text"][part])
                symbols = alphabet.spell(words, index.find(words.values)).astype(
                    _SYMBOL_DTYPE
                )
                bounds = (
                    _SYMBOL_DTYPE.itemsize
                    * (words.bounds + np.arange(len(words.bounds)))
                ).astype(np.int32)
                buffers = [None, pa.py_buffer(bounds), pa.py_buffer(symbols)]
                yield pa.record_batch(
                    [pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)],
                    ["symbols"],
                )

    return docs.select(text_or_empty(docs)).mapInArrow(encode_batches, "symbols binary")


def _initial_matrices(symbol_freqs: np.ndarray, settings: HmmSettings) -> Matrices:
    """Initialize with high self-transition probability and random emissions, so states soon specialize by text type."""
    n_states = settings.n_states
    emission = symbol_freqs[:, None] * np.random.default_rng(settings.seed).lognormal(
        size=(len(symbol_freqs), n_states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return Matrices(
        np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
    )


def _expectation_step(
    sequences: DataFrame, matrices: Matrices
) -> tuple[Matrices, float]:
    """Run the E-step over all sequences and return the expected counts and log10 likelihood."""
    matrices_bc = sequences.sparkSession.sparkContext.broadcast(matrices.stacked())
    n_rows, n_states = matrices_bc.value.shape
    state_cols = [f"state_{state}" for state in range(n_states)]

    def accumulate_counts(batches):
        # An extra row after the counts holds the log-likelihood, so one aggregation sums both.
        params = Matrices.unstack(matrices_bc.value)
        sums = np.zeros((n_rows + 1, n_states))
        expected_counts = Matrices.unstack(sums[:-1])
        for batch in _batch_by_length(batches, "symbols", _SYMBOL_BATCH_BYTES):
            symbol_bytes, bounds = strings_to_bytes(batch["symbols"])
            packed = PackedSequences(np.diff(bounds) // _SYMBOL_DTYPE.itemsize)
            symbols = symbol_bytes.view(_SYMBOL_DTYPE)[packed.sources].astype(np.intp)
            posterior = packed.posterior(
                params.start, params.transition, params.emission.take(symbols, axis=0)
            )
            expected_counts.start[:] += posterior.states[: len(batch)].sum(axis=0)
            expected_counts.transition[:] += posterior.transitions
            for state, probs in enumerate(posterior.states.T):
                expected_counts.emission[:, state] += np.bincount(
                    symbols, probs, len(expected_counts.emission)
                )
            sums[-1, 0] += posterior.log_totals.sum() / np.log(10)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["place", *state_cols]
        )

    partials = sequences.mapInArrow(
        accumulate_counts,
        ", ".join(["place long", *(f"{name} double" for name in state_cols)]),
    )
    indices, *columns = (
        column.to_numpy()
        for column in partials.groupBy("place").sum(*state_cols).toArrow().columns
    )
    matrices_bc.destroy()
    sums = np.zeros((n_rows + 1, n_states))
    sums[indices] = np.column_stack(columns)
    return Matrices.unstack(sums[:-1]), float(sums[-1, 0])


def _maximization_step(
    expected_counts: Matrices, symbol_freqs: np.ndarray, prior: float
) -> Matrices:
    """Run the M-step. Pseudo-counts ensure that no text has zero probability."""
    start = expected_counts.start + prior
    transition = expected_counts.transition + prior
    emission = (
        expected_counts.emission + prior * symbol_freqs[:, None] / symbol_freqs.mean()
    )
    return Matrices(
        start / start.sum(),
        transition / transition.sum(axis=1)[:, None],
        emission / emission.sum(axis=0),
    )
