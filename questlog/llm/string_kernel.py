"""A support vector machine over pieces of words, with a gapped subsequence kernel.

Two pieces are alike when they share three-letter subsequences; a subsequence
spread over more letters counts less. So `idxiot` is still close to `idiot`;
`altered` gives such forms of a piece to learn from, as in short words one more
letter breaks most of the subsequences.
Nystroem landmarks turn the kernel into a fixed number of features: a piece's
features are its kernel values with the landmark pieces, whitened by the
landmarks' own kernel matrix.
"""

from __future__ import annotations

import itertools

import numpy as np

#: Letters in a piece at most, and letters from one piece's start to the next.
LENGTH, STEP = 7, 2
_DECAY = 0.6
#: Added to a piece's squared length, so that two or three letters never count as a full match.
_DAMPING = 1.0
_NONE = 63
#: Letter classes: a-z, the mark of a word's start, and 31 classes for the bytes of other letters.
_CLASS = (np.arange(256) % 31 + 32).astype(np.int32)
_CLASS[97:123] = np.arange(26)
_CLASS[ord("^")] = 26
_CLASS[0] = _NONE
_TRIPLES = list(itertools.combinations(range(LENGTH), 3))
_VALUES = np.array([_DECAY ** (k - i - 2) for i, _, k in _TRIPLES], dtype=np.float32)


def pieces(word: bytes) -> list[bytes]:
    """A word, its start marked, cut into overlapping pieces; the last one ends with the word."""
    word = b"^" + word
    last = len(word) - LENGTH
    return [word] if last <= 0 else [word[i : i + LENGTH] for i in (*range(0, last, STEP), last)]


def altered(piece: bytes, n: int, rng: np.random.Generator) -> list[bytes]:
    """The piece `n` times with a random letter put in at a random place inside the word."""
    places = rng.integers(1 + piece.startswith(b"^"), len(piece), n)
    return [(piece[:i] + bytes([x]) + piece[i:])[:LENGTH] for i, x in zip(places, rng.integers(97, 123, n).tolist())]


def _codes(items: list[bytes]) -> np.ndarray:
    """Letter classes, one row per piece."""
    return _CLASS[np.array(items, dtype=f"S{LENGTH}").view(np.uint8).reshape(len(items), LENGTH)]


def _lengths(codes: np.ndarray) -> np.ndarray:
    """The length of each piece's vector of subsequences, by the kernel of the piece with itself."""
    same = [[(codes[:, i] == codes[:, j]) & (codes[:, i] != _NONE) for j in range(LENGTH)] for i in range(LENGTH)]
    counts = np.array(same, dtype=np.float32)
    for _ in range(2):  # from one common letter to two, then to three
        longer = np.zeros_like(counts)
        for i, j in itertools.product(range(1, LENGTH), repeat=2):
            for a, b in itertools.product(range(i), range(j)):
                longer[i, j] += _DECAY ** (i - a + j - b - 2) * counts[a, b]
            longer[i, j] *= same[i][j]
        counts = longer
    return np.sqrt(counts.sum(axis=(0, 1)) + _DAMPING)


def _triple_ids(codes: np.ndarray, number: int) -> np.ndarray:
    """Each piece's subsequence at the places of `_TRIPLES[number]`; 0 where the piece is too short."""
    i, j, k = _TRIPLES[number]
    return np.where(codes[:, k] == _NONE, 0, 1 + (codes[:, i] * 64 + codes[:, j]) * 64 + codes[:, k])


class PieceClassifier:
    """A linear decision over kernel values with landmark pieces."""

    def __init__(self, landmarks: list[bytes]):
        codes = _codes(landmarks)
        ids = np.stack([_triple_ids(codes, t) for t in range(len(_TRIPLES))], axis=1)
        used, rows = np.unique(ids, return_inverse=True)
        table = np.zeros((len(used), len(landmarks)), dtype=np.float32)
        owners = np.repeat(np.arange(len(landmarks)), len(_TRIPLES))
        np.add.at(table, (rows.ravel(), owners), np.tile(_VALUES, len(landmarks)) / _lengths(codes)[owners])
        table[used == 0] = 0
        self._used, self._table = used, table
        self._scores = np.zeros(1 + 64**3, dtype=np.float32)
        self.bias = 0.0

    def features(self, items: list[bytes]) -> np.ndarray:
        """Kernel values of each piece with each landmark."""
        codes, column = _codes(items), np.zeros(1 + 64**3, dtype=np.int32)
        column[self._used] = np.arange(len(self._used)) + 1
        table = np.vstack([np.zeros_like(self._table[:1]), self._table])
        out = np.zeros((len(items), table.shape[1]), dtype=np.float32)
        for t, value in enumerate(_VALUES):
            out += value * table[column[_triple_ids(codes, t)]]
        return out / _lengths(codes)[:, None]

    def set_weights(self, weights: np.ndarray, bias: float) -> None:
        """Keep the decision as one score per subsequence: the sum over them equals features @ weights."""
        self._scores[self._used] = self._table @ weights
        self.bias = bias

    def decide(self, items: list[bytes]) -> np.ndarray:
        """Above 0: more like the positive pieces."""
        codes = _codes(items)
        total = np.zeros(len(items), dtype=np.float32)
        for t, value in enumerate(_VALUES):
            total += value * self._scores[_triple_ids(codes, t)]
        return total / _lengths(codes) + self.bias


def fit_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 500, ridge: float = 1e-5) -> np.ndarray:
    """Weights (the last is the bias) of a linear SVM with squared hinge loss, by accelerated gradient steps."""
    x = np.c_[x, np.ones(len(x))]
    cost = cost / cost.sum()
    step = 1 / (2 * np.linalg.norm((x * cost[:, None]).T @ x, 2) + ridge)
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ridge * ahead - 2 * x.T @ (cost * y * slack))
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def fit(positive: dict[bytes, float], negative: dict[bytes, int], landmarks: list[bytes]) -> PieceClassifier:
    """Train on pieces of both classes, which weigh the same.

    Positive pieces weigh by their counts, negative ones by the roots of theirs:
    frequent clean words must not pass for insults, and rare ones still count.
    """
    model = PieceClassifier(landmarks)
    values, vectors = np.linalg.eigh(model.features(landmarks).astype(float))
    keep = values > 1e-3
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = model.features([*positive, *negative]) @ whiten
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    counts = np.fromiter(positive.values(), dtype=float)
    others = np.sqrt(np.fromiter(negative.values(), dtype=float))
    cost = np.r_[counts / counts.sum(), others / others.sum()]
    w = fit_hinge(x, y, cost)
    model.set_weights(whiten @ w[:-1], float(w[-1]))
    return model
