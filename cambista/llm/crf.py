"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from cambista.llm.arrays import lengths_to_offsets, concat_ranges


class Posterior:
    """The CRF posterior for a batch of sequences, computed with the forward-backward algorithm.

    `scores` has one row per position of the concatenated sequences and one column per label;
    ``transitions[a, b]`` is the score of label b after label a. Sequences are packed longest first,
    so each time step is a single matrix product over the sequences that are still active.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ):
        self._n_running = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
        offsets = lengths_to_offsets(self._n_running)
        self._rows = offsets[concat_ranges(0, lengths)]
        self._rows += np.repeat(
            np.argsort(np.argsort(-lengths, kind="stable")), lengths
        )
        emissions = np.empty_like(scores)
        emissions[self._rows] = scores
        emissions -= emissions.max(axis=1, keepdims=True)
        np.exp(emissions, out=emissions)
        exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
        ones = np.ones((len(exp_transitions), 1), scores.dtype)
        step_slices = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()
            )
        ]

        forward = emissions.copy()
        for prev_step, next_step in step_slices:
            forward_message = forward[prev_step] @ exp_transitions
            forward[next_step] *= forward_message / (forward_message @ ones)
        backward = np.ones_like(emissions)
        for prev_step, next_step in reversed(step_slices):
            backward_message = (
                emissions[next_step] * backward[next_step]
            ) @ exp_transitions.T
            backward[prev_step] = backward_message / (backward_message @ ones)
        joint = np.multiply(forward, backward, out=backward)
        joint /= joint @ ones
        self._forward = forward
        self._joint = joint
        self._moves = exp_transitions

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities at each position."""
        return self._joint.take(self._rows, axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        sources = self._forward[
            concat_ranges(lengths_to_offsets(self._n_running)[:-2], self._n_running[1:])
        ]
        targets = self._joint[len(self._joint) - len(sources) :] / (
            sources @ self._moves
        )
        return self._moves * (sources.T @ targets)
