"""A small convolutional network over raw bytes, in numpy, that scores the quality of a whole document.

Learned filters slide over every byte.  Their strongest responses in overlapping chunks feed a hidden layer that
sees what a chunk holds and what it lacks; the strongest hidden responses of all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

WIDTH, FILTERS, HIDDEN = 6, 16, 16
#: Chunks are two steps long and start one step apart, so every pattern up to a step long lies inside a chunk.
STEP = 128
_SLICE = 64 * STEP


class ByteCNN:
    """``fit`` on texts and 0/1 labels, then score any texts; plain arrays, so it can be sent to tasks."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {
            "w": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), "b": np.zeros(FILTERS),
            "v": rng.normal(0, 0.35, (FILTERS, HIDDEN)), "a": np.full(HIDDEN, 0.1),
            "u": rng.normal(0, 0.35, HIDDEN), "c": np.zeros(1),
        }
        self.p = {k: x.astype(np.float32) for k, x in self.p.items()}

    def _steps(self, text: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
        """The strongest response of each filter in each step of a padded text.

        ``pairs`` holds the filters' weights for two bytes in a row, which halves the look-ups.
        """
        size, out = len(text) - WIDTH + 1, []
        tables, stride = (self.p["w"], 1) if pairs is None else (pairs, 2)
        for a in range(0, size, _SLICE):
            n = min(_SLICE, size - a)
            at = text[a : a + n + WIDTH - 1].astype(np.int64)
            at = at if pairs is None else at[:-1] << 8 | at[1:]
            r = tables[0].take(at[:n], 0, mode="clip")
            for j, table in enumerate(tables[1:], 1):
                r += table.take(at[stride * j : stride * j + n], 0, mode="clip")
            r, half = r.reshape(-1, STEP, FILTERS), STEP
            while half > 1:
                half //= 2
                r = np.maximum(r[:, :half], r[:, half : 2 * half])
            out.append(r[:, 0])
        return np.concatenate(out)

    @staticmethod
    def _padded(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts side by side, each filled with zeros to whole steps (two at least); and the first step of each.

        The zeros before a text keep the filters at the end of one from seeing the next.
        """
        steps = np.array([max(2, -(-(len(t) + WIDTH - 1) // STEP)) for t in texts])
        first = np.concatenate([[0], np.cumsum(steps)])
        data = np.zeros(first[-1] * STEP + WIDTH - 1, np.uint8)
        for t, s in zip(texts, first):
            data[s * STEP + WIDTH - 1 : s * STEP + WIDTH - 1 + len(t)] = np.frombuffer(t, np.uint8)
        return data, first

    def _forward(self, texts: Sequence[bytes], pairs: np.ndarray | None = None) -> tuple:
        data, first = self._padded(texts)
        m = self._steps(data, pairs)
        chunk = np.ones(len(m), bool)
        chunk[first[1:] - 1] = False  # the last step of a text begins no chunk
        chunk = np.flatnonzero(chunk)
        seen = np.maximum(np.maximum(m[chunk], m[chunk + 1]) + self.p["b"], 0)
        hidden = np.maximum(seen @ self.p["v"] + self.p["a"], 0)
        begin = first[:-1] - np.arange(len(texts))
        pooled = np.maximum.reduceat(hidden, begin)
        return pooled @ self.p["u"] + self.p["c"], pooled, hidden, seen, begin, chunk, data

    def scorer(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """A function that gives the probability of label 1 for each of some texts."""
        w = self.p["w"]
        pairs = (w[0::2, :, None] + w[1::2, None]).reshape(WIDTH // 2, 1 << 16, FILTERS)

        def score(texts: Sequence[bytes]) -> np.ndarray:
            z = self._forward(texts, pairs)[0].astype(np.float64) if len(texts) else np.zeros(0)
            return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

        return score

    def _gradients(self, texts: Sequence[bytes], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        z, pooled, hidden, seen, begin, chunk, data = self._forward(texts)
        dz = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * weight / len(texts)
        g = {k: np.zeros_like(x) for k, x in self.p.items()}
        g["u"], g["c"] = pooled.T @ dz, np.array([dz.sum()], np.float32)
        d_pooled = dz[:, None] * self.p["u"]
        d_hidden = np.zeros_like(hidden)
        for i, (a, b) in enumerate(zip(begin, [*begin[1:], len(hidden)])):
            best = hidden[a:b].argmax(0)
            d_hidden[a + best, np.arange(HIDDEN)] = d_pooled[i] * (pooled[i] > 0)
        rows = np.flatnonzero(d_hidden.any(1))
        d_hidden = d_hidden[rows]
        g["v"], g["a"] = seen[rows].T @ d_hidden, d_hidden.sum(0)
        d_seen = (d_hidden @ self.p["v"].T) * (seen[rows] > 0)
        g["b"] = d_seen.sum(0)
        inside = chunk[rows][:, None] * STEP + np.arange(2 * STEP)
        spot = chunk[rows][:, None] * STEP + sum(self.p["w"][j][data[inside + j]] for j in range(WIDTH)).argmax(1)
        for j in range(WIDTH):
            np.add.at(g["w"][j], (data[spot + j], np.arange(FILTERS)[None]), d_seen)
        return g

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], updates: int = 800, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteCNN:
        """Adam on batches that hold both labels equally often; each example weighs what its label's share calls for."""
        rng, y = np.random.default_rng(seed), np.asarray(labels, np.float32)
        of = [np.flatnonzero(y == k) for k in (0, 1)]
        if not len(y) or not len(of[0]) or not len(of[1]):
            self.p["u"][:] = 0
            self.p["c"][:] = 4.0 if len(of[1]) or not len(y) else -4.0  # nothing to tell apart
            return self
        share = np.sqrt(np.array([len(of[0]), len(of[1])]) / len(y))
        weight = (2 * share / share.sum()).astype(np.float32)
        first, second = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for t in range(1, updates + 1):
            pick = np.concatenate([rng.choice(o, batch // 2) for o in of])
            g = self._gradients([texts[i] for i in pick], y[pick], weight[y[pick].astype(int)])
            step = rate * min(1, 2 * (1 - t / (updates + 1)))
            for k, x in self.p.items():
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.01 * (g[k] ** 2 - second[k])
                x -= step * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-6)
        return self
