"""The scaled forward-backward algorithm, vectorized over a batch of variable-length sequences.

It applies to both hidden Markov models and linear-chain conditional random fields (Rabiner, "A Tutorial on Hidden
Markov Models", 1989). Rescaling prevents underflow at any sequence length, and the log partition function is
recovered from the logs of the scale factors.
"""

from dataclasses import dataclass

import numpy as np

from starfit.llm.words import counts_to_bounds, concat_ranges

# Timesteps between rescalings. A double does not underflow over this many steps, even at a probability of 1e-38 each.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class Posterior:
    """State marginals per packed position, expected transition counts, and each sequence's log partition function."""

    states: np.ndarray
    transitions: np.ndarray
    log_totals: np.ndarray


@dataclass(frozen=True)
class _ForwardPass:
    """Result of the forward pass.

    ``values`` holds the scaled forward variables at every packed position, ``scales`` the scale factors by timestep,
    and ``remains`` the sum of the scaled forward variables at each sequence's last position.
    """

    values: np.ndarray
    scales: dict[int, np.ndarray]
    remains: np.ndarray


class PackedSequences:
    """Sequences packed in time-major order, so that one matrix multiplication advances all of them by a timestep.

    The packed layout holds the first element of every sequence, longest sequence first, then the second element of
    every sequence that has one, and so on. For each packed position, ``owners`` gives its sequence index and
    ``sources`` its index in the concatenated sequences.

    The weight of a state path is the product of ``start[first]``, ``transition[a, b]`` for each transition from ``a``
    to ``b``, and ``emissions[position, state]`` for each position. A sequence's partition function (its *total*) is
    the sum of the weights of all its paths.
    """

    def __init__(self, lengths: np.ndarray):
        self.n_sequences = len(lengths)
        batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
        ranks = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        offsets = counts_to_bounds(batch_sizes)
        self._longest_first = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths)
        ]
        self.owners = self._longest_first[ranks]
        self.sources = counts_to_bounds(lengths)[self.owners] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self._lasts = offsets[lengths[self._longest_first] - 1] + np.arange(
            len(self._longest_first)
        )
        self._previous = concat_ranges(offsets[:-2], batch_sizes[1:])
        self._moves = list(
            zip(
                range(1, len(batch_sizes)),
                offsets.tolist(),
                offsets[1:].tolist(),
                batch_sizes[1:].tolist(),
            )
        )

    def log_totals(
        self, start: np.ndarray, transition: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each sequence's partition function, or 0 for an empty sequence."""
        return self._log_totals(self._forward(start, transition, emissions))

    def posterior(
        self, start: np.ndarray, transition: np.ndarray, emissions: np.ndarray
    ) -> Posterior:
        """Compute the posterior with the forward-backward algorithm. Overwrites ``emissions`` in place."""
        forward = self._forward(start, transition, emissions)
        backward = np.empty_like(emissions)
        transition_t = transition.T.copy()
        backward[self._lasts] = 1 / forward.remains[:, None]
        for step, prev_offset, offset, batch_size in reversed(self._moves):
            weighted_beta = emissions[offset : offset + batch_size]
            weighted_beta *= backward[offset : offset + batch_size]
            if step in forward.scales:
                weighted_beta /= forward.scales[step]
            weighted_beta.dot(
                transition_t, backward[prev_offset : prev_offset + batch_size]
            )
        pairwise_sums = (
            forward.values.take(self._previous, axis=0).T
            @ emissions[len(self._lasts) :]
        )
        backward *= forward.values
        return Posterior(
            backward, transition * pairwise_sums, self._log_totals(forward)
        )

    def _forward(
        self, start: np.ndarray, transition: np.ndarray, emissions: np.ndarray
    ) -> _ForwardPass:
        alpha = np.empty_like(emissions)
        scales = {}
        ones = np.ones((len(start), 1))
        alpha[: len(self._lasts)] = start * emissions[: len(self._lasts)]
        for step, prev_offset, offset, batch_size in self._moves:
            step_alpha = alpha[prev_offset : prev_offset + batch_size].dot(
                transition, alpha[offset : offset + batch_size]
            )
            step_alpha *= emissions[offset : offset + batch_size]
            if not (step + 1) % _RESCALE_INTERVAL:
                scales[step] = step_alpha.dot(ones)
                step_alpha /= scales[step]
        return _ForwardPass(alpha, scales, alpha[self._lasts].sum(axis=1))

    def _log_totals(self, forward: _ForwardPass) -> np.ndarray:
        log_z_by_rank = np.log(forward.remains)
        log_z = np.zeros(self.n_sequences)
        for scale in forward.scales.values():
            log_z_by_rank[: len(scale)] += np.log(scale[:, 0])
        log_z[self._longest_first] = log_z_by_rank
        return log_z
