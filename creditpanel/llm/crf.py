"""A linear-chain conditional random field over word shapes, in numpy.

Words are described by their shape alone: which kinds of characters they hold,
how long they are, how often letters and digits alternate, and the kinds of
characters in the words before and after.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from creditpanel.llm.hashing import word_starts

_KINDS = {"lower": 1, "upper": 2, "digit": 4, "at": 8, "dot": 16, "equals": 32, "quote": 64, "other": 128}


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, _KINDS["other"], np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    kinds[ord("0"):ord("9") + 1] = _KINDS["digit"]
    kinds[ord("A"):ord("Z") + 1] = _KINDS["upper"]
    kinds[ord("a"):ord("z") + 1] = _KINDS["lower"]
    kinds[0x80:] = _KINDS["lower"]
    kinds[ord("@")] = _KINDS["at"]
    kinds[[ord("."), ord(",")]] = _KINDS["dot"]
    kinds[[ord("="), ord(":")]] = _KINDS["equals"]
    kinds[[ord('"'), ord("'")]] = _KINDS["quote"]
    return kinds


_KIND = _character_kinds()
_LENGTHS = np.array([2, 4, 7, 10, 16, 25, 40])
_ALTERNATIONS = np.array([1, 2, 4])
#: Feature groups start at these rows of the weight table.
_SHAPE, _SIZE, _BEFORE, _AFTER, FEATURES = 0, 256, 288, 544, 801


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, starts, bounds)``: four feature numbers for every word of a slice of texts."""
    starts, bounds = word_starts(data, offsets)
    if not len(starts):
        return np.empty((0, 4), np.int64), starts, bounds
    kinds = _KIND[data]
    shape = np.bitwise_or.reduceat(kinds, starts).astype(np.int64)
    length = np.add.reduceat(kinds != 0, starts, dtype=np.int64)
    digit, letter = kinds == 4, (kinds & 3) != 0
    turns = np.zeros(len(data), bool)
    turns[1:] = (digit[1:] & letter[:-1]) | (letter[1:] & digit[:-1])
    turns[offsets[:-1][offsets[:-1] < len(data)]] = False
    turn = np.searchsorted(_ALTERNATIONS, np.add.reduceat(turns, starts, dtype=np.int64), side="right")
    before, after = np.append(0, shape[:-1]), np.append(shape[1:], 0)
    texts = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[texts] = 0
    after[np.append(texts[1:], len(starts)) - 1] = 0
    size = np.searchsorted(_LENGTHS, length, side="right") * 4 + turn
    return np.stack([shape, _SIZE + size, _BEFORE + before, _AFTER + after], axis=1), starts, bounds


class ChainModel:
    """Weights of features and of label transitions; label 0 is the outside of every span."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[Sequence[int]], kinds: int,
            steps: int = 300, rate: float = 0.1, penalty: float = 0.02) -> ChainModel:
        """Maximise the penalised likelihood of ``labels``, one per word of each text, by Adam steps."""
        rows = [word_features(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for t in texts]
        n, longest = len(rows), max(map(len, rows))
        features, gold = np.full((n, longest, 4), FEATURES - 1), np.zeros((n, longest), np.int64)
        mask = np.zeros((n, longest), bool)
        for i, (row, label) in enumerate(zip(rows, labels)):
            if len(row) != len(label):
                raise ValueError(f"text {i} has {len(row)} words and {len(label)} labels")
            features[i, :len(row)], gold[i, :len(row)], mask[i, :len(row)] = row, label, True
        params = [np.zeros((FEATURES, kinds)), np.zeros((kinds, kinds))]
        mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            for i, slope in enumerate(cls._slopes(params, features, gold, mask)):
                slope = slope - penalty * params[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope**2
                params[i] = params[i] + rate * (mean[i] / (1 - 0.9**step)) / (
                    np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)
        return cls(*params)

    @staticmethod
    def _slopes(params: list, features: np.ndarray, gold: np.ndarray, mask: np.ndarray) -> tuple:
        """Observed minus expected counts of features and transitions, by forward and backward sums."""
        weights, moves = params
        kinds, longest = weights.shape[1], mask.shape[1]
        emission = np.where(mask[..., None], weights[features].sum(axis=2), 0)
        forward, backward = np.zeros_like(emission), np.zeros_like(emission)
        forward[:, 0] = emission[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + emission[:, t]
            forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (emission[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        expected = np.exp(forward + backward - total[..., None]) * mask[..., None]
        observed = np.eye(kinds)[gold] * mask[..., None]
        of_features = np.zeros_like(weights)
        for k in range(features.shape[2]):
            np.add.at(of_features, features[:, :, k], observed - expected)
        pair = mask[:, 1:]
        joint = np.exp(forward[:, :-1, :, None] + moves + (emission + backward)[:, 1:, None] - total[..., None, None])
        of_moves = np.zeros_like(moves)
        np.add.at(of_moves, (gold[:, :-1][pair], gold[:, 1:][pair]), 1)
        return of_features, of_moves - joint[pair].sum(axis=0)

    def labels(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best label sequence of every text, by Viterbi over all texts at once.

        A word whose outside label wins by more than any two transitions can
        repay is outside in every best sequence, so only the runs between such
        words are decoded.
        """
        label = np.zeros(len(features), np.int8)
        if not len(features):
            return label
        emission = sum(self.weights[features[:, k]] for k in range(features.shape[1]))
        lead = emission[:, 0] - emission[:, 1:].max(axis=1)
        open_ = lead <= 2 * (self.moves.max() - self.moves.min())
        first = open_.copy()
        first[1:] &= ~open_[:-1]
        inner = bounds[:-1][bounds[:-1] < len(features)]
        first[inner] = open_[inner]
        starts = np.flatnonzero(first)
        if not len(starts):
            return label
        lengths = np.add.reduceat(open_, starts, dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        new_text = np.isin(starts, bounds)
        score = emission[starts] + np.where(new_text[:, None], 0, self.moves[0])
        came = np.zeros((len(features), self.moves.shape[0]), np.int8)
        for t in range(1, int(lengths[0])):
            n = np.searchsorted(-lengths, -t, side="left")
            step = score[:n, :, None] + self.moves
            came[starts[:n] + t] = step.argmax(axis=1)
            score[:n] = step.max(axis=1) + emission[starts[:n] + t]
        at_end = np.isin(starts + lengths, bounds)
        now = (score + np.where(at_end[:, None], 0, self.moves[:, 0])).argmax(axis=1)
        for t in range(int(lengths[0]) - 1, -1, -1):
            n = np.searchsorted(-lengths, -t, side="left")
            label[starts[:n] + t] = now[:n]
            now[:n] = came[starts[:n] + t, now[:n]]
        return label
