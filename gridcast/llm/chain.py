"""A two-label linear-chain conditional random field over coded tokens.

Each token has a code from 0 (no evidence) up. The label 1, against 0, weighs
``evidence[code]``; neighbouring labels weigh ``moves``. Runs of code 0 multiply by one
matrix again and again, so marginals of the other tokens need no step per token of a run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LabelChain:
    evidence: np.ndarray
    moves: np.ndarray

    def _run(self, lengths: np.ndarray) -> np.ndarray:
        """Transfer over so many tokens of code 0, up to a factor: one matrix per length."""
        step = np.exp(self.moves) * np.array([1.0, np.exp(self.evidence[0])])
        values, vectors = np.linalg.eig(step)
        order = np.argsort(-values.real)
        values, vectors = values.real[order], vectors.real[:, order]
        scaled = np.stack([np.ones(len(lengths)), (values[1] / values[0]) ** lengths], axis=1)
        return np.einsum("ik,nk,kj->nij", vectors, scaled, np.linalg.inv(vectors))

    def marginals(self, codes: np.ndarray, places: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of label 1 at the tokens with evidence, by forward and backward sums.

        ``codes`` and ``places`` are those tokens' codes and positions in their documents;
        ``first[d]:first[d + 1]`` belong to document ``d`` of ``sizes[d]`` tokens.
        """
        if not len(codes):
            return np.zeros(0)
        counts = np.diff(first)
        before = places - np.concatenate([[-1], places[:-1]]) - 1
        before[first[:-1][counts > 0]] = places[first[:-1][counts > 0]]
        runs = self._run(before)
        weights = np.stack([np.ones(len(codes)), np.exp(self.evidence[codes])], axis=1)
        opening = np.zeros(len(codes), bool)
        opening[first[:-1][counts > 0]] = True
        moves = np.exp(self.moves)
        steps = np.where(opening[:, None, None], runs, runs @ moves)
        # A document's first token has no move into it, so a run that opens it has one move less.
        inverse = np.linalg.inv(moves) if abs(np.linalg.det(moves)) > 1e-12 else np.linalg.pinv(moves)
        steps[opening] = np.where((before[opening] > 0)[:, None, None], inverse @ runs[opening] @ moves, np.eye(2))
        forward, backward = np.empty((len(codes), 2)), np.empty((len(codes), 2))
        tail = self._run(np.where(counts > 0, sizes - 1 - places[np.maximum(first[1:] - 1, 0)], 0))
        by_count = np.argsort(-counts, kind="stable")
        state, ahead = np.ones((len(counts), 2)), tail.sum(axis=2)
        for k in range(int(counts.max())):
            live = by_count[: int(np.searchsorted(-counts[by_count], -k, side="left"))]
            at = first[live] + k
            now = np.einsum("ni,nij->nj", state[live], steps[at]) * weights[at]
            forward[at] = state[live] = now / now.sum(axis=1, keepdims=True)
            at = first[live + 1] - 1 - k
            backward[at] = ahead[live]
            now = np.einsum("nij,nj->ni", steps[at], weights[at] * ahead[live])
            ahead[live] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)


def fit_chain(codes: np.ndarray, labels: np.ndarray, n_codes: int, *, steps: int = 200, rate: float = 0.2, decay: float = 1e-3) -> LabelChain:
    """Maximum-likelihood weights from equally long labelled sequences, one a row."""
    evidence, moves = np.zeros(n_codes), np.zeros((2, 2))
    evidence[0] = -2.0
    n, length = codes.shape
    pairs = np.array([[((labels[:, :-1] == i) & (labels[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    seen = np.bincount(codes.ravel(), labels.ravel(), n_codes)
    speed = [np.zeros(n_codes), np.zeros((2, 2))]
    for _ in range(steps if n else 0):
        weights = np.stack([np.ones(codes.shape), np.exp(evidence)[codes]], axis=2)
        move = np.exp(moves)
        forward, backward = np.empty_like(weights), np.ones_like(weights)
        forward[:, 0] = weights[:, 0] / weights[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = forward[:, t - 1] @ move * weights[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            now = (weights[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = now / now.sum(axis=1, keepdims=True)
        on = forward * backward
        on = on[:, :, 1] / on.sum(axis=2)
        joint = forward[:, :-1, :, None] * move * (weights * backward)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        slopes = [
            (seen - np.bincount(codes.ravel(), on.ravel(), n_codes)) / n - decay * evidence,
            (pairs - joint.sum(axis=(0, 1))) / n - decay * moves,
        ]
        slopes[1][0, 0] = 0.0
        for value, slope, square in zip((evidence, moves), slopes, speed):
            square[:] = 0.9 * square + 0.1 * slope**2
            value += rate * slope / (np.sqrt(square) + 1e-2)
    return LabelChain(np.clip(evidence, -12, 12), np.clip(moves, -6, 6))
