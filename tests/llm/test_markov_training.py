"""Training counts of the language model against a plain forward-backward over whole texts."""

from __future__ import annotations

import numpy as np
import pytest

from stratalake.llm.markov_lm import MarkovModel, expected_counts


def plain_counts(model, classes):
    """One text at a time, in double precision, with nothing cut."""
    n = len(classes)
    forward, backward = np.zeros((n, len(model.start))), np.ones((n, len(model.start)))
    for t, c in enumerate(classes):
        a = (model.start if t == 0 else forward[t - 1] @ model.moves) * model.emit[c]
        forward[t] = a / a.sum()
    for t in range(n - 2, -1, -1):
        b = model.moves @ (model.emit[classes[t + 1]] * backward[t + 1])
        backward[t] = b / b.sum()
    states = forward * backward
    states /= states.sum(axis=1, keepdims=True)
    moves, emitted = np.zeros(model.moves.shape), np.zeros(model.emit.shape)
    for t in range(n - 1):
        step = forward[t][:, None] * model.moves * (model.emit[classes[t + 1]] * backward[t + 1])
        moves += step / step.sum()
    np.add.at(emitted, classes, states)
    return states[0], moves, emitted


@pytest.mark.parametrize("size", [1, 7, 100, 5_000])
def test_long_texts_are_trained_as_a_whole(size):
    rng = np.random.default_rng(3)
    model = MarkovModel.random(4, 30, 1)
    model.moves = rng.dirichlet(np.ones(4), size=4)
    model.start = rng.dirichlet(np.ones(4))
    lengths = np.array([1, 7, 2_000, 8, 14, 1, 333, 100])
    classes = rng.integers(0, 30, lengths.sum())
    texts = np.split(classes, np.cumsum(lengths)[:-1])
    wanted = [sum(x) for x in zip(*(plain_counts(model, t) for t in texts))]
    for at_once in (50, 2_000_000):
        for got, want in zip(expected_counts(model, classes, lengths, size, at_once), wanted):
            np.testing.assert_allclose(got, want, rtol=2e-3, atol=2e-3)
