"""A character-level bidirectional LSTM with a CRF on top, in numpy.

It is small on purpose: it is trained within seconds from a bounded sample of
windows and its weights travel to the tasks with the function that uses them.
"""

from __future__ import annotations

import numpy as np

#: Characters outside ASCII share three classes: letters, white space and the rest.
CLASSES = 131


def character_classes(text: str) -> np.ndarray:
    """Class number of every code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.minimum(points, 130).astype(np.int64)
    for i in np.flatnonzero(points > 127):
        classes[i] = 128 if text[i].isalpha() else 129 if text[i].isspace() else 130
    return classes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Labels the characters of equally long windows."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {"out": draw.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags),
                        "move": draw.normal(0, 0.1, (tags, tags))}
        for way in ("right", "left"):
            self.weights[f"in_{way}"] = draw.normal(0, 0.3, (CLASSES, 4 * hidden))
            self.weights[f"own_{way}"] = draw.normal(0, 0.2, (hidden, 4 * hidden))

    def _read(self, chars: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States (time, window, hidden) of one direction; ``keep`` gets what training needs."""
        size, own = self.hidden, self.weights[f"own_{way}"]
        state = cell = np.zeros((chars.shape[1], size))
        states = np.empty((len(chars), chars.shape[1], size))
        for t in range(len(chars)) if way == "right" else reversed(range(len(chars))):
            gates = self.weights[f"in_{way}"][chars[t]] + state @ own
            opened = _sigmoid(gates[:, :3 * size])
            new = np.tanh(gates[:, 3 * size:])
            before, previous = cell, state
            cell = opened[:, size:2 * size] * cell + opened[:, :size] * new
            shown = np.tanh(cell)
            state = opened[:, 2 * size:] * shown
            states[t] = state
            if keep is not None:
                keep.append((t, opened, new, before, previous, shown))
        return states

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """(time, window, tag) scores of windows given as (window, time) classes."""
        chars = chars.T
        both = np.concatenate([self._read(chars, way) for way in ("right", "left")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The most likely tags (window, time) under scores and transitions."""
        scores = self.scores(chars)
        best, back = scores[0], np.empty(scores.shape, np.int64)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["move"]
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][:, None], 1)[:, 0]
        return tags.T

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood, averaged over the windows."""
        chars, tags, weights = chars.T, tags.T, self.weights
        kept: dict[str, list] = {"right": [], "left": []}
        both = np.concatenate([self._read(chars, way, kept[way]) for way in kept], axis=2)
        scores, move = both @ weights["out"] + weights["bias"], weights["move"]
        length, windows = chars.shape
        log_sum = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(
            axis=axis)) + m.squeeze(axis)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = log_sum(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        error = np.exp(ahead + behind - total[:, None])
        steps, rows = np.arange(length)[:, None], np.arange(windows)
        error[steps, rows, tags] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + move
                       + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.add.at(pairs, (tags[:-1], tags[1:]), -1)
        size = self.hidden
        found = {"move": pairs, "bias": error.sum((0, 1)),
                 "out": np.einsum("twh,twk->hk", both, error)}
        above = error @ weights["out"].T
        which = np.eye(CLASSES)[chars.ravel()]
        for part, way in enumerate(kept):
            own = weights[f"own_{way}"]
            d_own, all_gates = np.zeros_like(own), np.empty((length, windows, 4 * size))
            d_state = d_cell = np.zeros((windows, size))
            for t, opened, new, before, previous, shown in reversed(kept[way]):
                d_state = d_state + above[t, :, part * size:(part + 1) * size]
                gate_in, gate_keep, gate_out = (opened[:, i * size:(i + 1) * size] for i in range(3))
                d_cell = d_cell + d_state * gate_out * (1 - shown ** 2)
                d_gates = np.concatenate([d_cell * new * gate_in * (1 - gate_in),
                                          d_cell * before * gate_keep * (1 - gate_keep),
                                          d_state * shown * gate_out * (1 - gate_out),
                                          d_cell * gate_in * (1 - new ** 2)], axis=1)
                all_gates[t] = d_gates
                d_own += previous.T @ d_gates
                d_state, d_cell = d_gates @ own.T, d_cell * gate_keep
            found[f"in_{way}"] = which.T @ all_gates.reshape(-1, 4 * size)
            found[f"own_{way}"] = d_own
        return {name: value / windows for name, value in found.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, rounds: int = 8, batch: int = 128,
            rate: float = 0.03, seed: int = 7) -> "Tagger":
        """Train on labelled windows with Adam; the rate falls to a twentieth along the way."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step, steps = 0, rounds * -(-len(chars) // batch)
        for _ in range(rounds):
            order = draw.permutation(len(chars))
            for at in range(0, len(order), batch):
                part, step = order[at:at + batch], step + 1
                now = rate * (1 - 0.95 * step / steps)
                for name, slope in self._gradients(chars[part], tags[part]).items():
                    slope = np.clip(slope, -5, 5)
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.99 * square[name] + 0.01 * slope ** 2
                    self.weights[name] -= (now * mean[name] / (1 - 0.9 ** step)
                                           / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8))
        return self
