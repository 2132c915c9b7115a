"""A log-bilinear model of word classes: the words before predict a vector, which is compared with every class's own."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words before that predict the next.
CONTEXT = 3
#: Steps that training takes on each chunk of texts at least.
LEAST_STEPS = 100
_ROWS_AT_ONCE = 8192


@dataclass
class LogBilinear:
    """Vectors of classes (the last row stands for what is before a text), a weight vector per place, and biases."""

    vectors: np.ndarray
    places: np.ndarray
    biases: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, size: int, seed: int) -> LogBilinear:
        """Small random vectors, and biases at which classes come with their shares whatever is before."""
        vectors = np.random.default_rng(seed).normal(0, 0.1, (len(shares) + 1, size))
        return cls(vectors.astype("f4"), np.full((CONTEXT, size), 1 / CONTEXT, "f4"), np.log(shares).astype("f4"))

    @property
    def classes(self) -> int:
        return len(self.biases)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.places.ravel(), self.biases])

    def filled(self, values: np.ndarray) -> LogBilinear:
        """A model of the same shape with these numbers."""
        a, b = self.vectors.size, self.vectors.size + self.places.size
        values = values.astype("f4")
        return LogBilinear(values[:a].reshape(self.vectors.shape), values[a:b].reshape(self.places.shape), values[b:])

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        return sum(self.vectors[contexts[:, i]] * self.places[i] for i in range(CONTEXT))

    def log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Log of the sum over all classes for each context, by batched matrix products."""
        out = np.empty(len(contexts), "f4")
        for i in range(0, len(contexts), _ROWS_AT_ONCE):
            scores = self.predicted(contexts[i : i + _ROWS_AT_ONCE]) @ self.vectors[:-1].T + self.biases
            top = scores.max(1)
            out[i : i + _ROWS_AT_ONCE] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        return out

    def log_probabilities(self, contexts: np.ndarray, which: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target class after context contexts[which]; over all classes they sum to 1."""
        norms, out = self.log_normalisers(contexts), np.empty(len(targets), "f4")
        predicted = self.predicted(contexts)
        for i in range(0, len(targets), 8 * _ROWS_AT_ONCE):
            h, w = which[i : i + 8 * _ROWS_AT_ONCE], targets[i : i + 8 * _ROWS_AT_ONCE]
            out[i : i + 8 * _ROWS_AT_ONCE] = np.einsum("ij,ij->i", predicted[h], self.vectors[w]) + self.biases[w] - norms[h]
        return out


class Trainer:
    """Noise-contrastive estimation: tell each true next class from classes drawn by their shares alone."""

    def __init__(self, model: LogBilinear, shares: np.ndarray, seed: int, rate: float = 0.1, noise: int = 64, batch: int = 2048) -> None:
        self.model, self.rate, self.noise, self.batch = model.filled(model.flat().copy()), rate, noise, batch
        self.random, self.shares = np.random.default_rng(seed), shares
        self.log_noise = np.log(noise * shares).astype("f4")
        self.squares = self.model.filled(np.full(model.flat().shape, 1e-4))

    def learn(self, contexts: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> None:
        """Pass over rows in random order, again and again if they are few; weights say how often each row occurred."""
        passes = max(1, LEAST_STEPS * self.batch // max(len(targets), self.batch))
        order = np.concatenate([self.random.permutation(len(targets)) for _ in range(passes)])
        noise = self.random.choice(len(self.shares), (len(order) // self.batch + 1, self.noise), p=self.shares)
        for k, i in enumerate(range(0, len(order), self.batch)):
            rows = order[i : i + self.batch]
            self._step(contexts[rows], targets[rows], (weights[rows] / weights[rows].sum()).astype("f4"), noise[k])

    def _step(self, contexts: np.ndarray, targets: np.ndarray, weights: np.ndarray, noise: np.ndarray) -> None:
        m = self.model
        before = [m.vectors[contexts[:, i]] for i in range(CONTEXT)]
        predicted = sum(b * p for b, p in zip(before, m.places, strict=True))
        true = np.einsum("ij,ij->i", predicted, m.vectors[targets]) + m.biases[targets] - self.log_noise[targets]
        false = predicted @ m.vectors[noise].T + m.biases[noise] - self.log_noise[noise]
        up = weights / (1 + np.exp(true.clip(-30, 30)))
        down = -weights[:, None] / (1 + np.exp(-false.clip(-30, 30)))
        toward = up[:, None] * m.vectors[targets] + down @ m.vectors[noise]
        slope = LogBilinear(np.zeros_like(m.vectors), np.zeros_like(m.places), np.zeros_like(m.biases))
        ids = np.concatenate([targets, noise, *contexts.T])
        rows = np.concatenate([up[:, None] * predicted, down.T @ predicted, *(toward * p for p in m.places)])
        order = np.argsort(ids, kind="stable")
        distinct, first = np.unique(ids[order], return_index=True)
        slope.vectors[distinct] = np.add.reduceat(rows[order], first, axis=0)
        slope.places[:] = [(toward * b).sum(0) for b in before]
        slope.biases += np.bincount(targets, up, m.classes).astype("f4") + np.bincount(noise, down.sum(0), m.classes).astype("f4")
        for value, square, change in ((getattr(m, n), getattr(self.squares, n), getattr(slope, n)) for n in ("vectors", "places", "biases")):
            square += change**2
            value += self.rate * change / np.sqrt(square)
