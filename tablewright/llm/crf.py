"""Forward-backward algorithm for a linear-chain conditional random field, over concatenated sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_STEPS = 128
_TOLERANCE = 1e-9


class Posteriors:
    """Posterior label distribution, given emission scores per position and label, and transition scores per label pair.

    ``sequence_ids`` identifies the sequence of each position; labels in different sequences are independent.
    ``labels`` holds the marginal probability of each label at each position. If a sequence continues past either end
    of the input, ``left_message`` and ``right_message`` are the incoming messages from those sides. ``onward`` and
    ``backward`` are the outgoing messages to the right and left.
    """

    def __init__(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        sequence_ids: np.ndarray,
        left_message: np.ndarray | float = 1.0,
        right_message: np.ndarray | float = 1.0,
    ):
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), -200)
        )
        self._coupling = np.exp(transitions)
        self._continues = sequence_ids[1:] == sequence_ids[:-1]
        self._forward = potentials
        self._backward = potentials.copy()
        self._forward[:1] *= left_message
        self._backward[-1:] *= right_message
        self._forward *= _compute_forward_messages(
            self._forward, self._coupling, self._continues
        )
        backward_messages = _compute_forward_messages(
            self._backward[::-1], self._coupling.T, self._continues[::-1]
        )[::-1]
        self._backward *= backward_messages
        joint = self._forward * backward_messages
        joint[-1:] *= right_message
        self.labels = joint / joint.sum(axis=1, keepdims=True)

    @property
    def onward(self) -> np.ndarray:
        return self._forward[-1] / self._forward[-1].sum() @ self._coupling

    @property
    def backward(self) -> np.ndarray:
        return self._coupling @ (self._backward[0] / self._backward[0].sum())

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:-1][self._continues]
        backward = self._backward[1:][self._continues]
        normalizers = ((forward @ self._coupling) * backward).sum(axis=1, keepdims=True)
        return self._coupling * ((forward / normalizers).T @ backward)


def labels_in_blocks(
    get_scores: Callable[[slice], np.ndarray],
    transitions: np.ndarray,
    sequence_ids: np.ndarray,
    block_length: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``Posteriors.labels`` block by block in reverse order, holding only one block in memory at a time.

    A first pass stores only each block's incoming forward message, so the result matches that of the full chain.
    """
    blocks = [
        slice(start, start + block_length)
        for start in range(0, len(sequence_ids), block_length)
    ]
    left_messages, right_message = [1.0], 1.0
    for block in blocks[:-1]:
        continues = sequence_ids[block.stop - 1] == sequence_ids[block.stop]
        left_messages.append(
            Posteriors(
                get_scores(block), transitions, sequence_ids[block], left_messages[-1]
            ).onward
            if continues
            else 1
        )
    for block in reversed(blocks):
        posteriors = Posteriors(
            get_scores(block),
            transitions,
            sequence_ids[block],
            left_messages.pop(),
            right_message,
        )
        right_message = (
            posteriors.backward
            if sequence_ids[block.start - 1] == sequence_ids[block.start]
            else 1
        )
        yield block, posteriors.labels


def _compute_forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, continues: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each position from the earlier positions of its sequence.

    The chain is split into fixed-length chunks that are processed in lockstep, so one long text takes no more steps
    than many short ones. Each chunk starts from the preceding chunk's outgoing message in the previous sweep, until
    these messages converge. The influence of the initial message decays quickly, so two sweeps usually suffice.
    """
    n_positions, n_labels = potentials.shape
    n_chunks = n_positions // _STEPS + 1
    padded = np.ones((n_chunks * _STEPS, n_labels))
    is_sequence_start = np.ones(n_chunks * _STEPS, bool)
    padded[:n_positions], is_sequence_start[1:n_positions] = potentials, ~continues
    chunks = np.ascontiguousarray(
        padded.reshape(n_chunks, _STEPS, n_labels).transpose(1, 2, 0)
    )
    is_sequence_start = is_sequence_start.reshape(n_chunks, _STEPS).T
    messages = np.empty_like(chunks)
    incoming = np.ones((n_labels, n_chunks))
    while True:
        message = incoming
        for step in range(_STEPS):
            messages[step] = np.where(is_sequence_start[step], 1.0, message)
            belief = messages[step] * chunks[step]
            message = transition_potentials.T @ (belief / belief.sum(axis=0))
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(
            next_incoming, incoming, rtol=_TOLERANCE, atol=0, equal_nan=True
        ):
            return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
        incoming = next_incoming
