"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Small enough to train in seconds where a job starts; tasks receive its
weights.  Sequences are rows of character codes of one length.
"""

from __future__ import annotations

import numpy as np

CODES = 130  # ASCII, any other letter, anything else
HIDDEN = 16


def char_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = np.array([c.isalpha() for c in text]) if (codes > 127).any() else False
    return np.where(codes < 128, codes, np.where(letters, 128, 129))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Both directions run side by side, as the first axis of their arrays."""

    def __init__(self, tags: int, seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.tags = tags
        self.weights = {"out": draw(2 * h, tags), "bias": draw(tags), "moves": draw(tags, tags)}
        self.weights |= {"entering": draw(2, CODES, 4 * h), "state": draw(2, h, 4 * h)}
        self.weights["entering"][:, :, h : 2 * h] += 1  # remember by default

    def _run(self, codes: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States of both directions at every character; ``steps`` collects
        what training needs."""
        both, side = np.stack((codes, codes[:, ::-1])), np.arange(2)[:, None]
        hidden = cell = np.zeros((2, len(codes), HIDDEN), np.float32)
        out = np.empty((2, *codes.shape, HIDDEN), np.float32)
        for t in range(codes.shape[1]):
            before = hidden, cell
            gates = self.weights["entering"][side, both[:, :, t]] + hidden @ self.weights["state"]
            gate, g = _sigmoid(gates[:, :, : 3 * HIDDEN]), np.tanh(gates[:, :, 3 * HIDDEN :])
            i, f, o = (gate[:, :, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
            cell = f * cell + i * g
            squashed = np.tanh(cell)
            hidden = out[:, :, t] = o * squashed
            if steps is not None:
                steps.append((before, i, f, o, g, squashed))
        return np.concatenate((out[0], out[1, :, ::-1]), axis=2)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of every tag at every character."""
        return self._run(codes) @ self.weights["out"] + self.weights["bias"]

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of scores (rows, length, tags)."""
        total, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            options = total[:, :, None] + self.weights["moves"]
            back.append(options.argmax(axis=1))
            total = options.max(axis=1) + scores[:, t]
        path = [total.argmax(axis=1)]
        for choice in reversed(back):
            path.append(choice[np.arange(len(choice)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def _crf_gradient(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood for scores and moves."""
        moves, length = self.weights["moves"], scores.shape[1]
        ahead, after = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            after.append(_log_sum(moves + (after[-1] + scores[:, length - t])[:, None, :], 2))
        after.reverse()
        whole = _log_sum(ahead[-1], 1)[:, None]
        slope = np.exp(np.stack(ahead, 1) + np.stack(after, 1) - whole[:, :, None])
        np.put_along_axis(slope, tags[:, :, None], np.take_along_axis(slope, tags[:, :, None], 2) - 1, 2)
        move_slope = np.zeros_like(moves)
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + moves + (scores[:, t] + after[t])[:, None, :] - whole[:, :, None]
            move_slope += np.exp(pair).sum(axis=0)
            np.subtract.at(move_slope, (tags[:, t - 1], tags[:, t]), 1)
        return slope, move_slope

    def _lstm_gradient(self, codes: np.ndarray, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        slope = np.stack((slope[:, :, :HIDDEN], slope[:, ::-1, HIDDEN:]))
        state = self.weights["state"]
        state_slope, all_gates = np.zeros_like(state), np.empty((*slope.shape[:3], 4 * HIDDEN), np.float32)
        hidden_slope = cell_slope = np.zeros_like(slope[:, :, 0])
        for t in range(len(steps) - 1, -1, -1):
            (hidden, cell), i, f, o, g, squashed = steps[t]
            hidden_slope = hidden_slope + slope[:, :, t]
            cell_slope = cell_slope + hidden_slope * o * (1 - squashed**2)
            gates = all_gates[:, :, t] = np.concatenate(
                (cell_slope * g * i * (1 - i), cell_slope * cell * f * (1 - f), hidden_slope * squashed * o * (1 - o), cell_slope * i * (1 - g**2)),
                axis=2,
            )
            state_slope += hidden.swapaxes(1, 2) @ gates
            hidden_slope, cell_slope = gates @ state.swapaxes(1, 2), cell_slope * f
        chosen = np.stack([np.arange(CODES)[:, None] == c.ravel() for c in (codes, codes[:, ::-1])]).astype(np.float32)
        return {"entering": chosen @ all_gates.reshape(2, -1, 4 * HIDDEN), "state": state_slope}

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        steps: list = []
        states = self._run(codes, steps)
        slope, moves = self._crf_gradient(states @ self.weights["out"] + self.weights["bias"], tags)
        return {
            "out": np.tensordot(states, slope, ((0, 1), (0, 1))),
            "bias": slope.sum(axis=(0, 1)),
            "moves": moves,
        } | self._lstm_gradient(codes, steps, slope @ self.weights["out"].T)

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int, rows: int = 64, rate: float = 0.02) -> None:
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(3)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(codes), rows)
            for name, slope in self.gradient(codes[pick], tags[pick]).items():
                slope = slope / rows
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                size = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * first[name] / (1 - 0.9**step) / size).astype(np.float32)
