"""A linear-chain conditional random field over hashed features, in numpy.

Many sequences are worked on at once: every array has one row per place, one
column per sequence.  Shorter sequences are padded at the end; padded places
leave the state as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

RATE, EPOCHS, BATCH = 0.1, 5, 128


@dataclass
class Chain:
    """Weights of features (one row each) for every label, and of one label following another."""

    features: np.ndarray
    follows: np.ndarray

    @property
    def labels(self) -> int:
        return len(self.follows)


def layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items that lie in a row, sequence after sequence: the item at each place and sequence, and which places are real."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.max(initial=0))[:, None]
    real = place < lengths
    return np.where(real, first + place, 0), real


def similar_lengths(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences in groups whose lengths differ by less than a factor of two, so little is padded."""
    kind = np.frexp(lengths)[1]
    for k in np.unique(kind[lengths > 0]):
        yield np.flatnonzero(kind == k)


def marginals(scores: np.ndarray, real: np.ndarray, follows: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the probability of each label at each place.

    With ``count``, also how often each label is expected to follow another.
    """
    places, _, labels = scores.shape
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(follows)
    forward = np.empty_like(likely)
    forward[0] = likely[0] / likely[0].sum(1, keepdims=True)
    for t in range(1, places):
        now = (forward[t - 1] @ step) * likely[t]
        forward[t] = np.where(real[t, :, None], now / now.sum(1, keepdims=True), forward[t - 1])
    backward = np.ones_like(likely[0])
    found, pairs = np.empty_like(likely), np.zeros((labels, labels))
    for t in range(places - 1, -1, -1):
        both = forward[t] * backward
        found[t] = both / both.sum(1, keepdims=True)
        if t:
            ahead = likely[t] * backward
            if count:
                joint = forward[t - 1][:, :, None] * step * ahead[:, None, :]
                pairs += (joint / joint.sum((1, 2), keepdims=True))[real[t]].sum(0)
            back = ahead @ step.T
            backward = np.where(real[t, :, None], back / back.sum(1, keepdims=True), backward)
    return found, pairs


def best_path(scores: np.ndarray, real: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely label at each place, taken over whole sequences."""
    places, sequences, labels = scores.shape
    came = np.zeros((places, sequences, labels), dtype=np.int8)
    best = scores[0]
    for t in range(1, places):
        options = best[:, :, None] + follows
        came[t] = np.where(real[t, :, None], options.argmax(1), np.arange(labels))
        best = np.where(real[t, :, None], options.max(1) + scores[t], best)
    path = np.empty((places, sequences), dtype=np.int8)
    path[-1] = best.argmax(1)
    for t in range(places - 1, 0, -1):
        path[t - 1] = came[t, np.arange(sequences), path[t]]
    return path


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, size: int, kinds: int, seed: int = 0) -> Chain:
    """Learn a chain by gradient steps (AdaGrad) on the likelihood of the given labels.

    ``features`` has a row of feature numbers (below ``size``) for each item;
    items of a sequence lie in a row, and ``lengths`` says how many each has.
    """
    chain = Chain(np.zeros((size, kinds), dtype=np.float32), np.zeros((kinds, kinds), dtype=np.float32))
    seen = [np.full_like(w, 1e-6) for w in (chain.features, chain.follows)]
    first = np.cumsum(lengths) - lengths
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = random.permutation(len(lengths))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            items, real = layout(lengths[part])
            items = np.concatenate([np.arange(first[i], first[i] + lengths[i]) for i in part])[items]
            found, pairs = marginals(chain.features[features[items]].sum(2), real, chain.follows, count=True)
            own = labels[items]
            off = (np.eye(kinds, dtype=np.float32)[own] - found)[real]
            told = np.zeros((kinds, kinds))
            np.add.at(told, (own[:-1][real[1:]], own[1:][real[1:]]), 1)
            rows, where = np.unique(features[items][real], return_inverse=True)
            where = where.reshape(len(off), -1)
            slope = np.stack([np.bincount(where.ravel(), np.repeat(off[:, k], where.shape[1]), len(rows)) for k in range(kinds)], axis=1)
            seen[0][rows] += slope**2
            chain.features[rows] += RATE * slope / np.sqrt(seen[0][rows])
            seen[1] += (told - pairs) ** 2
            chain.follows += (RATE * (told - pairs) / np.sqrt(seen[1])).astype(np.float32)
    return chain
