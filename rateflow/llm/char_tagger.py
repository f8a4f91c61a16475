"""A character tagger: bidirectional LSTM with a linear-chain CRF, in numpy.

Windows of text are read in both directions; each character gets a score per
tag, and the CRF adds the scores of neighbouring tags.  Training maximises the
probability of the labelled tags.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 16
CHARACTERS = 128  # ASCII; every other character is number 0

Weights = dict[str, np.ndarray]


def encode(windows: list[str]) -> np.ndarray:
    """Character numbers, one row of :data:`WINDOW` each; shorter windows end in spaces."""
    codes = np.frombuffer("".join(w.ljust(WINDOW)[:WINDOW] for w in windows).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < CHARACTERS, codes, 0).reshape(-1, WINDOW).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: Weights, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what the way back needs."""
    n, steps = x.shape
    h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
    states, kept = np.empty((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        a = w[side + "x"][x[:, t]] + h @ w[side + "h"]
        gates, new = _sigmoid(a[:, : 3 * HIDDEN]), np.tanh(a[:, 3 * HIDDEN :])
        take, keep, show = np.split(gates, 3, axis=1)
        before, c = c, keep * c + take * new
        flat = np.tanh(c)
        kept.append((h, before, take, keep, show, new, flat))
        h = show * flat
        states[t] = h
    return states, kept


def _unread(w: Weights, g: Weights, side: str, x: np.ndarray, kept: list, dstates: np.ndarray) -> None:
    """Add one direction's gradients to ``g``."""
    dh = dc = np.zeros((x.shape[0], HIDDEN), np.float32)
    seen = np.empty((x.shape[1], x.shape[0], 4 * HIDDEN), np.float32)
    for t in reversed(range(x.shape[1])):
        h, before, take, keep, show, new, flat = kept[t]
        dh = dh + dstates[t]
        dc = dc + dh * show * (1 - flat * flat)
        da = np.concatenate(
            (dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * flat * show * (1 - show), dc * take * (1 - new * new)), axis=1
        )
        seen[t] = da
        g[side + "h"] += h.T @ da
        dh, dc = da @ w[side + "h"].T, dc * keep
    which = np.eye(CHARACTERS, dtype=np.float32)[x.T.ravel()]
    g[side + "x"] += which.T @ seen.reshape(-1, 4 * HIDDEN)


def _scores(w: Weights, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Scores by position, window and tag."""
    left, a = _read(w, "l", x)
    right, b = _read(w, "r", x[:, ::-1])
    both = np.concatenate((left, right[::-1]), axis=2)
    return both @ w["out"] + w["bias"], (both, a, b)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of summed exponentials."""
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(windows: list[str], tags: np.ndarray, n_tags: int, steps: int = 200, batch: int = 64, rate: float = 0.02) -> Weights:
    """Weights fitted to labelled windows; ``tags`` has one row of :data:`WINDOW` tag numbers for each."""
    draw = np.random.default_rng(11)
    some = lambda *shape: (draw.standard_normal(shape) * 0.15).astype(np.float32)
    w = {"lx": some(CHARACTERS, 4 * HIDDEN), "lh": some(HIDDEN, 4 * HIDDEN), "rx": some(CHARACTERS, 4 * HIDDEN), "rh": some(HIDDEN, 4 * HIDDEN)}
    w |= {"out": some(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32), "next": np.zeros((n_tags, n_tags), np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    every = encode(windows)
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(windows), batch)
        x, y = every[chosen], tags[chosen].T
        e, (both, a, b) = _scores(w, x)
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, WINDOW):
            ahead[t] = _total(ahead[t - 1][:, :, None] + w["next"], 1) + e[t]
        for t in reversed(range(WINDOW - 1)):
            behind[t] = _total(w["next"] + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _total(ahead[-1], 1)[:, None]
        de = np.exp(ahead + behind - whole)
        np.put_along_axis(de, y[..., None], np.take_along_axis(de, y[..., None], 2) - 1, 2)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        joint = ahead[:-1, :, :, None] + w["next"] + (e[1:] + behind[1:])[:, :, None, :] - whole[..., None]
        g["next"] += np.exp(joint).sum(axis=(0, 1))
        np.subtract.at(g["next"], (y[:-1].ravel(), y[1:].ravel()), 1)
        g["out"] += np.einsum("tnh,tnk->hk", both, de)
        g["bias"] += de.sum(axis=(0, 1))
        dboth = de @ w["out"].T
        _unread(w, g, "l", x, a, dboth[..., :HIDDEN])
        _unread(w, g, "r", x[:, ::-1], b, dboth[::-1, :, HIDDEN:])
        for k in w:
            d = g[k] / batch
            mean[k] = 0.9 * mean[k] + 0.1 * d
            square[k] = 0.99 * square[k] + 0.01 * d * d
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            w[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return w


def decode(w: Weights, windows: list[str]) -> np.ndarray:
    """The most probable tags, one row for each window."""
    tags = np.zeros((len(windows), WINDOW), np.int64)
    for at in range(0, len(windows), 1024):
        e, _ = _scores(w, encode(windows[at : at + 1024]))
        best, way = e[0], []
        for t in range(1, WINDOW):
            step = best[:, :, None] + w["next"]
            way.append(step.argmax(axis=1))
            best = step.max(axis=1) + e[t]
        tag = best.argmax(axis=1)
        rows = tags[at : at + 1024]
        rows[:, -1] = tag
        for t in range(WINDOW - 2, -1, -1):
            tag = np.take_along_axis(way[t], tag[:, None], 1)[:, 0]
            rows[:, t] = tag
    return tags
