"""Linear-chain conditional random fields in numpy.

A chain has one row of label scores (emissions) per position and one score
per pair of neighbouring labels (transitions).  Many chains are laid end to
end in one array; ``starts`` marks the first position of each.
"""

from __future__ import annotations

import numpy as np

#: Positions that a block of the parallel forward-backward pass covers.
BLOCK = 128


def marginals(emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each label at each position, by forward-backward.

    The positions are cut into equal blocks that advance together.  A first
    pass multiplies each block's transfer matrices, a short loop carries the
    messages from block to block, and a last pass fills in the positions, so
    the result is that of one sequential pass however long a chain is.
    """
    n, k = emissions.shape
    if not n:
        return np.zeros((0, k))
    blocks = -(-n // BLOCK)
    full = blocks * BLOCK
    weights = np.ones((full, k))
    weights[:n] = np.exp(emissions - emissions.max(1, keepdims=True))
    fresh = np.zeros(full, bool)
    fresh[:n] = starts
    fresh[0] = True
    fresh[n:n + 1] = True  # what fills the last block is a chain of its own
    weights, fresh = weights.reshape(blocks, BLOCK, k), fresh.reshape(blocks, BLOCK)
    step = np.exp(transitions - transitions.max())

    transfer = np.broadcast_to(np.eye(k), (blocks, k, k)).copy()
    for t in range(BLOCK):
        moved = (transfer.reshape(-1, k) @ step).reshape(blocks, k, k)
        new = fresh[:, t]
        if new.any():
            moved[new] = transfer[new].sum(2, keepdims=True)
        transfer = moved * weights[:, t, None, :]
        transfer /= transfer.sum((1, 2), keepdims=True)

    first = np.empty((blocks, k))
    last = np.empty((blocks, k))
    message = np.ones(k) / k
    for b in range(blocks):
        first[b] = message
        message = message @ transfer[b]
        message = message / message.sum()
    message = np.ones(k)
    for b in range(blocks - 1, -1, -1):
        last[b] = message
        message = transfer[b] @ message
        message = message / message.sum()

    ahead = np.empty((blocks, BLOCK, k))
    message = first
    for t in range(BLOCK):
        moved = message @ step
        new = fresh[:, t]
        moved[new] = 1.0
        message = moved * weights[:, t]
        message /= message.sum(1, keepdims=True)
        ahead[:, t] = message
    message = last
    for t in range(BLOCK - 1, -1, -1):
        ahead[:, t] *= message
        message = message * weights[:, t]
        new = fresh[:, t]
        back = message @ step.T
        back[new] = message[new].sum(1, keepdims=True)
        message = back / back.sum(1, keepdims=True)
    out = ahead.reshape(full, k)[:n]
    return out / out.sum(1, keepdims=True)


def pair_expectations(labels_prob: np.ndarray, emissions: np.ndarray, starts: np.ndarray,
                      transitions: np.ndarray) -> np.ndarray:
    """Expected number of neighbouring label pairs, from the marginals.

    A pair's distribution is the transition weights with rows and columns
    scaled; only one such scaling agrees with the marginals on both sides,
    and alternating between the two finds it.
    """
    inner = np.flatnonzero(~starts[1:])
    left, right = labels_prob[inner], labels_prob[inner + 1]
    pairs = np.broadcast_to(np.exp(transitions - transitions.max()), (len(inner), *transitions.shape)).copy()
    for _ in range(6):
        pairs *= (left / np.maximum(pairs.sum(2), 1e-300))[:, :, None]
        pairs *= (right / np.maximum(pairs.sum(1), 1e-300))[:, None, :]
    return pairs.sum(0)


def best_labels(emissions: list[tuple[float, ...]], transitions: list[tuple[float, ...]]) -> list[int]:
    """The most probable label sequence of one chain (Viterbi)."""
    if not emissions:
        return []
    labels = range(len(transitions))
    back, score = [], list(emissions[0])
    for row in emissions[1:]:
        came = [max(labels, key=lambda i, j=j: score[i] + transitions[i][j]) for j in labels]
        score = [score[i] + transitions[i][j] + row[j] for j, i in enumerate(came)]
        back.append(came)
    path = [max(labels, key=score.__getitem__)]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


def train(features: np.ndarray, owners: np.ndarray, labels: np.ndarray, starts: np.ndarray, n_features: int,
          n_labels: int, rounds: int = 30, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission weights and transitions by gradient ascent on the
    conditional likelihood (steps scaled per weight by past gradients).

    ``features[i]`` is one active feature of position ``owners[i]``; owners
    ascend.  Returns weights (n_features, n_labels) and transitions.
    """
    n = len(labels)
    weights = np.zeros((n_features, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    seen_w, seen_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    truth = np.eye(n_labels)[labels]
    inner = np.flatnonzero(~starts[1:])
    true_pairs = np.zeros_like(transitions)
    np.add.at(true_pairs, (labels[inner], labels[inner + 1]), 1)
    for _ in range(rounds):
        emissions = np.stack([np.bincount(owners, weights[features, j], n) for j in range(n_labels)], 1)
        found = marginals(emissions, starts, transitions)
        error = truth - found
        slope = np.stack([np.bincount(features, error[owners, j], n_features) for j in range(n_labels)], 1) / n
        slope -= decay * weights
        seen_w += slope ** 2
        weights += rate * slope / np.sqrt(seen_w)
        slope = (true_pairs - pair_expectations(found, emissions, starts, transitions)) / n
        seen_t += slope ** 2
        transitions += rate * slope / np.sqrt(seen_t)
    return weights, transitions
