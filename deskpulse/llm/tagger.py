"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters come as class numbers, both directions run side by side as one batch,
and gradients are written out by hand (back-propagation through time for the
LSTM, forward-backward marginals for the CRF). Weights are a few thousand numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

NEVER = -1e4


@dataclass
class Weights:
    """``x`` (2, classes, 4h) and ``h`` (2, h, 4h) per direction, ``out`` (2h, tags), ``bias``, ``move`` (tags, tags)."""

    x: np.ndarray
    h: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    move: np.ndarray

    def each(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def fresh(classes: int, hidden: int, allowed: np.ndarray, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.3, (2, classes, 4 * hidden))
    x[:, :, hidden : 2 * hidden] += 1.0  # remember by default
    h = rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden))
    tags = len(allowed)
    return Weights(x, h, rng.normal(0, 0.2, (2 * hidden, tags)), np.zeros(tags), np.where(allowed, 0.0, NEVER))


def _sigmoid(v: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * v) + 1)


def _run(w: Weights, chars: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (batch, time, 2h) and what the way back needs."""
    n, steps = chars.shape
    size = w.h.shape[1]
    both = np.stack((chars, chars[:, ::-1]))
    h, c = np.zeros((2, n, size)), np.zeros((2, n, size))
    states, tape = np.empty((2, n, steps, size)), []
    for t in range(steps):
        z = h @ w.h
        z[0] += w.x[0][both[0, :, t]]
        z[1] += w.x[1][both[1, :, t]]
        gates = _sigmoid(z[..., : 3 * size])
        i, f, o = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
        g = np.tanh(z[..., 3 * size :])
        kept = c
        c = f * c + i * g
        bent = np.tanh(c)
        tape.append((h, kept, i, f, o, g, bent))
        h = o * bent
        states[:, :, t] = h
    return np.concatenate((states[0], states[1][:, ::-1]), axis=2), tape


def emissions(w: Weights, chars: np.ndarray) -> np.ndarray:
    """Tag scores (batch, time, tags) of equally long strings of character classes."""
    return _run(w, chars)[0] @ w.out + w.bias


def _log_sum(v: np.ndarray, axis: int) -> np.ndarray:
    top = v.max(axis=axis, keepdims=True)
    return np.log(np.exp(v - top).sum(axis=axis)) + top.squeeze(axis)


def _crf(scores: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood and its gradients by scores and transitions."""
    n, steps, k = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, steps):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        back[:, t] = _log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
    total = _log_sum(ahead[:, -1], 1)
    rows, at = np.arange(n)[:, None], np.arange(steps)[None]
    right = scores[rows, at, tags].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
    by_score = np.exp(ahead + back - total[:, None, None])
    by_score[rows, at, tags] -= 1
    pairs = ahead[:, :-1, :, None] + move + (scores[:, 1:] + back[:, 1:])[:, :, None, :]
    by_move = np.exp(pairs - total[:, None, None, None]).sum(axis=(0, 1))
    np.subtract.at(by_move, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    return float(total.sum() - right) / n, by_score / n, by_move / n


def loss_and_gradients(w: Weights, chars: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    states, tape = _run(w, chars)
    loss, by_score, by_move = _crf(states @ w.out + w.bias, w.move, tags)
    size = w.h.shape[1]
    by_state = by_score @ w.out.T
    by_state = np.stack((by_state[..., :size], by_state[:, ::-1, size:]))
    both = np.stack((chars, chars[:, ::-1]))
    gx, gh = np.zeros_like(w.x), np.zeros_like(w.h)
    dh, dc = np.zeros_like(tape[0][0]), np.zeros_like(tape[0][0])
    for t in range(chars.shape[1] - 1, -1, -1):
        h, kept, i, f, o, g, bent = tape[t]
        dh = dh + by_state[:, :, t]
        dc = dc + dh * o * (1 - bent**2)
        dz = np.concatenate(
            (dc * g * i * (1 - i), dc * kept * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)), axis=2
        )
        gh += h.transpose(0, 2, 1) @ dz
        for d in (0, 1):
            np.add.at(gx[d], both[d, :, t], dz[d])
        dh, dc = dz @ w.h.transpose(0, 2, 1), dc * f
    flat = states.reshape(-1, 2 * size)
    return loss, Weights(gx, gh, flat.T @ by_score.reshape(len(flat), -1), by_score.sum(axis=(0, 1)), by_move)


def train(
    chars: np.ndarray, tags: np.ndarray, classes: int, allowed: np.ndarray, hidden: int = 16, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 7
) -> Weights:
    """Fit by Adam on shuffled batches of windows (rows of ``chars`` and ``tags``)."""
    w, rng = fresh(classes, hidden, allowed, seed), np.random.default_rng(seed)
    first, second = [np.zeros_like(p) for p in w.each()], [np.zeros_like(p) for p in w.each()]
    for step in range(1, steps + 1 if len(chars) else 1):
        rows = rng.integers(0, len(chars), batch)
        _, grads = loss_and_gradients(w, chars[rows], tags[rows])
        pace = rate * min(1.0, 2.0 * (1 - (step - 1) / steps))
        for p, g, m, v in zip(w.each(), grads.each(), first, second, strict=True):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w.move[~allowed] = NEVER
    return w


def best_path(scores: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Most likely tags (Viterbi) of one string of any length, given its (time, tags) scores."""
    came = np.empty(scores.shape, np.int8)
    reach = scores[0]
    for t in range(1, len(scores)):
        options = reach[:, None] + move
        came[t] = options.argmax(axis=0)
        reach = options.max(axis=0) + scores[t]
    path = np.empty(len(scores), np.int8)
    path[-1] = reach.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path
