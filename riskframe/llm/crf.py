"""Batched forward-backward inference for linear-chain CRFs.

``emissions`` has one row of label scores per word, with all sequences concatenated. ``transitions[i, j]`` is the
score of label ``j`` following label ``i``.
"""

import numpy as np

from riskframe.llm.arrays import cut, concat_ranges

# Sequences are vectorised together, with one NumPy call per word position. Long ones are split into chunks that run
# in parallel and are combined exactly via transfer matrices, so this caps the number of steps for a long document.
STRETCH_WORDS = 128


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each word, conditioned on the full sequence."""
    forward, potentials, backward = _forward_backward(
        emissions, lengths, np.exp(transitions)
    )
    return _normalise_rows(forward * potentials * backward)


def compute_expectations(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and the expected transition counts summed over all sequences."""
    exp_transitions = np.exp(transitions)
    forward, potentials, backward = _forward_backward(
        emissions, lengths, exp_transitions
    )
    next_positions = np.flatnonzero(concat_ranges(0, lengths))
    left = (forward * potentials)[next_positions - 1]
    right = (potentials * backward)[next_positions]
    normalisers = (left @ exp_transitions * right).sum(axis=1, keepdims=True)
    return _normalise_rows(forward * potentials * backward), exp_transitions * (
        (left / normalisers).T @ right
    )


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward messages, emission potentials and backward messages for each word."""
    potentials = np.exp(
        emissions - np.ascontiguousarray(emissions.T).max(axis=0)[:, None],
        dtype=np.float64,
    )
    return (
        _forward(potentials, lengths, exp_transitions),
        potentials,
        _forward(potentials[::-1].copy(), lengths[::-1], exp_transitions.T)[::-1],
    )


def _forward(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    n_labels = len(exp_transitions)
    sequence_ids, starts, sizes = cut(lengths, STRETCH_WORDS)

    non_final_chunks = np.flatnonzero(sequence_ids[:-1] == sequence_ids[1:])
    transfers = np.tile(np.eye(n_labels), (len(non_final_chunks), 1, 1))
    for step in range(STRETCH_WORDS if len(non_final_chunks) else 0):
        propagated = (
            transfers
            * potentials.take(starts[non_final_chunks] + step, axis=0)[:, None]
        ).reshape(-1, n_labels) @ exp_transitions
        transfers = _normalise_rows(
            propagated.reshape(len(non_final_chunks), -1)
        ).reshape(transfers.shape)
    incoming = np.ones((len(starts), n_labels))
    for chunk, transfer in zip(non_final_chunks, transfers):
        outgoing = incoming[chunk] @ transfer
        incoming[chunk + 1] = outgoing / outgoing.sum()

    longest_first = np.argsort(-sizes)
    incoming = incoming[longest_first]
    starts = starts[longest_first]
    messages = np.empty_like(potentials)
    for step in range(sizes.max(initial=0)):
        positions = starts[: np.count_nonzero(sizes > step)] + step
        messages[positions] = incoming[: len(positions)]
        incoming = _normalise_rows(
            incoming[: len(positions)]
            * potentials.take(positions, axis=0)
            @ exp_transitions
        )
    return messages


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
