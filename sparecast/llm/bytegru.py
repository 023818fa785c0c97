"""A small bidirectional gated recurrent network over bytes that labels every position.

Plain numpy: arrays hold one row per unit and one column per piece of text, and the
loop runs over positions.  Texts are cut into pieces of ``PIECE`` bytes, padded with
zero bytes, which get no label.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PIECE = 64
UNITS = 8
#: Learned features of a byte.
FEATURES = 6


def pieces_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the pieces of all texts, one row each, and how many pieces each text has."""
    counts = np.array([-(-len(t) // PIECE) for t in texts], np.int64)
    joined = b"".join(t.ljust(n * PIECE, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(joined, np.uint8).reshape(-1, PIECE), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Direction:
    """One gated recurrent layer over learned byte features.

    ``gates`` turns a byte's features, the last state and a constant into the inputs
    of the update and reset gates and the two parts of the candidate: what the byte
    gives and what the state recalls, which the reset gate scales.
    """

    def __init__(self, rng: np.random.Generator, units: int = UNITS):
        self.units = units
        self.used = np.ones((4 * units, FEATURES + units + 1), np.float32)
        self.used[2 * units : 3 * units, FEATURES:-1] = 0
        self.used[3 * units :, :FEATURES] = 0
        gates = rng.normal(0, units**-0.5, self.used.shape)
        gates[:, -1] = 0
        self.weights = {
            "features": rng.normal(0, 1, (FEATURES, 256)).astype(np.float32),
            "gates": gates.astype(np.float32) * self.used,
        }

    def run(self, data: np.ndarray, steps: Sequence[int], record: list | None = None) -> np.ndarray:
        """States after each position of ``data`` (positions x pieces), taken in the order ``steps``."""
        u, width = self.units, data.shape[1]
        features, gates = self.weights["features"], self.weights["gates"]
        states = np.empty((len(data), u, width), np.float32)
        given = np.ones((FEATURES + u + 1, width), np.float32)
        given[FEATURES:-1] = 0
        for at in steps:
            np.take(features, data[at], axis=1, out=given[:FEATURES], mode="clip")
            inputs = gates @ given
            opened = _sigmoid(inputs[: 2 * u])
            recalled = inputs[3 * u :]
            candidate = inputs[2 * u : 3 * u]
            candidate += opened[u:] * recalled
            np.tanh(candidate, out=candidate)
            state = given[FEATURES:-1]
            after = np.subtract(state, candidate, out=states[at])
            after *= opened[:u]
            after += candidate
            if record is not None:
                record.append((at, given.copy(), opened, recalled, candidate))
            given[FEATURES:-1] = after
        return states

    def gradients(self, data: np.ndarray, record: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time; ``wanted`` is the loss gradient of each state."""
        u, gates = self.units, self.weights["gates"]
        of_gates = np.zeros_like(gates)
        of_features = np.empty((FEATURES, *data.shape), np.float32)
        later = np.zeros_like(wanted[0])
        for at, given, opened, recalled, candidate in reversed(record):
            update, reset = opened[:u], opened[u:]
            grad = wanted[at] + later
            of_candidate = grad * (1 - update) * (1 - candidate**2)
            of_update = grad * (given[FEATURES:-1] - candidate) * update * (1 - update)
            of_reset = of_candidate * recalled * reset * (1 - reset)
            of_inputs = np.concatenate([of_update, of_reset, of_candidate, of_candidate * reset])
            of_gates += of_inputs @ given.T
            of_given = gates.T @ of_inputs
            of_features[:, at] = of_given[:FEATURES]
            later = grad * update + of_given[FEATURES:-1]
        seen = data.ravel()
        summed = [np.bincount(seen, row.ravel(), minlength=256) for row in of_features]
        return {"features": np.array(summed, np.float32), "gates": of_gates * self.used}


class ByteTagger:
    """Labels every byte of a text with a class."""

    def __init__(self, classes: Sequence[str], seed: int = 0, units: int = UNITS):
        rng = np.random.default_rng(seed)
        self.classes = list(classes)
        self.layers = [Direction(rng, units), Direction(rng, units)]
        self.out = {"states": np.zeros((len(self.classes), 2 * units), np.float32), "bias": np.zeros((len(self.classes), 1), np.float32)}

    def _states(self, data: np.ndarray, records: Sequence[list | None] = (None, None)) -> np.ndarray:
        steps = range(len(data))
        return np.concatenate([layer.run(data, order, r) for layer, order, r in zip(self.layers, (steps, steps[::-1]), records)], axis=1)

    def _label(self, states: np.ndarray) -> np.ndarray:
        """Class probabilities at each position (positions x classes x pieces)."""
        scores = self.out["states"] @ states + self.out["bias"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def fit(self, pieces: np.ndarray, labels: np.ndarray, *, rounds: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 0) -> ByteTagger:
        """Train on rows of bytes with a class number each; classes are drawn equally often."""
        rng = np.random.default_rng(seed)
        by_class = [np.flatnonzero(labels == c) for c in range(len(self.classes))]
        weights = [*(layer.weights for layer in self.layers), self.out]
        moments = [{k: (np.zeros_like(w), np.zeros_like(w)) for k, w in group.items()} for group in weights]
        for step in range(1, rounds + 1):
            chosen = rng.integers(len(self.classes), size=batch)
            rows = np.array([by_class[c][rng.integers(len(by_class[c]))] for c in chosen])
            data = pieces[rows].T.copy()
            data[np.arange(PIECE)[:, None] >= rng.integers(8, PIECE + 1, batch)] = 0  # short texts occur too
            records: tuple[list, list] = ([], [])
            states = self._states(data, records)
            wrong = self._label(states)
            wrong[:, chosen, np.arange(batch)] -= 1
            wrong *= (data != 0)[:, None] / max((data != 0).sum(), 1)
            grads = [{"states": np.einsum("tcb,tub->cu", wrong, states, optimize=True), "bias": wrong.sum((0, 2))[:, None]}]
            wanted = self.out["states"].T @ wrong
            units = self.layers[0].units
            grads = [layer.gradients(data, r, w) for layer, r, w in zip(self.layers, records, (wanted[:, :units], wanted[:, units:]))] + grads
            self._update(weights, moments, grads, step, rate * min(1, 2 * (1 - step / (rounds + 1))))
        return self

    @staticmethod
    def _update(weights, moments, grads, step: int, rate: float) -> None:
        """One step of Adam."""
        for group, moment, grad in zip(weights, moments, grads):
            for name, weight in group.items():
                mean, square = moment[name]
                mean += 0.1 * (grad[name] - mean)
                square += 0.01 * (grad[name] ** 2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def probabilities(self, texts: Sequence[bytes], at_once: int = 2048) -> np.ndarray:
        """Mean class probabilities over all positions of each text (texts x classes)."""
        pieces, counts = pieces_of(texts)
        sums = np.zeros((len(pieces), len(self.classes)))
        for at in range(0, len(pieces), at_once):
            data = np.ascontiguousarray(pieces[at : at + at_once].T)
            labelled = self._label(self._states(data))
            labelled *= (data != 0)[:, None]
            sums[at : at + at_once] = labelled.sum(0).T
        total = np.zeros((len(texts), len(self.classes)))
        np.add.at(total, np.repeat(np.arange(len(texts)), counts), sums)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)
