"""Batched forward-backward inference for a linear-chain conditional random field.

Sequences are concatenated into one array, which is reshaped into equal-length lanes that are
processed in parallel. A lane that starts mid-sequence depends on the previous lane's final message,
so passes repeat until those messages converge. The influence of earlier positions decays quickly,
so two passes almost always suffice. The result matches full-sequence inference at any length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LANE = 64


class Posterior(NamedTuple):
    """Forward and backward messages for a batch of sequences, with shape (labels, positions)."""

    forward: np.ndarray
    evidence: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    first: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.evidence
        joint *= self.backward
        joint /= joint.sum(axis=0)
        return joint

    def expected_moves(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        alpha = (self.forward * self.evidence)[:, :-1]
        beta = (self.backward * self.evidence)[:, 1:]
        normalizer = (self.moves.T @ alpha * beta).sum(axis=0)
        return self.moves * ((alpha * (~self.first[1:] / normalizer)) @ beta.T)


def forward_backward(
    emissions: np.ndarray, transition_weights: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute label posteriors for the sequences delimited by ``offsets``.

    ``emissions`` holds each label's :func:`potentials` at each position, and
    ``transition_weights[i, j]`` is the weight of the transition from label ``i`` to label ``j``.
    """
    is_boundary = np.zeros(emissions.shape[1] + 1, bool)
    is_boundary[offsets] = True
    transitions = np.exp(transition_weights - transition_weights.max())
    forward = _forward_messages(emissions, transitions, is_boundary[:-1])
    backward = _forward_messages(emissions[:, ::-1], transitions.T, is_boundary[:0:-1])[
        :, ::-1
    ]
    return Posterior(forward, emissions, backward, transitions, is_boundary[:-1])


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label scores, scaled so that the maximum at each position is 1."""
    return np.exp(scores - scores.max(axis=0), dtype=np.float64)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Compute the label distribution at each position given the preceding positions."""
    n_labels, n_positions = emissions.shape
    n_lanes = -(-n_positions // _LANE)
    padding = -n_positions % _LANE
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    step_emissions = padded.reshape(n_labels, n_lanes, _LANE).transpose(2, 0, 1).copy()
    is_start = (
        np.pad(first, (0, padding), constant_values=True).reshape(n_lanes, _LANE).T
    )
    messages = padded.reshape(step_emissions.shape)
    incoming = np.full((n_labels, n_lanes), 1 / n_labels)
    converged = False
    while not converged:
        message = incoming
        for step in range(_LANE):
            messages[step] = np.where(is_start[step], 1 / n_labels, message)
            message = transitions.T @ (messages[step] * step_emissions[step])
            message /= message.sum(axis=0)
        prev_incoming = incoming
        incoming = np.roll(message, 1, axis=1)
        converged = np.allclose(
            prev_incoming, incoming, rtol=1e-9, atol=0, equal_nan=True
        )
    return messages.transpose(1, 2, 0).reshape(n_labels, n_lanes * _LANE)[
        :, :n_positions
    ]
