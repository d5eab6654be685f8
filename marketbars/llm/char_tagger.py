"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

OTHER_LETTER, OTHER, PAD, SYMBOLS = 128, 129, 130, 131


def char_codes(text: str) -> np.ndarray:
    """ASCII characters as they are, others as a letter or not."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    for i in np.flatnonzero(codes > 127):
        codes[i] = OTHER_LETTER if text[i].isalpha() else OTHER
    return codes


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _logsumexp(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags each character of equally long windows.

    Both directions run together as the first axis of every array.  Weights:
    ``x`` gate inputs per symbol, ``h`` recurrent, ``o`` output, ``b`` its offset,
    ``t`` scores of one tag following another.
    """

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.hidden = hidden
        self.w = {"x": scale(2, SYMBOLS, 4 * hidden) * 3, "h": scale(2, hidden, 4 * hidden), "o": scale(2, hidden, tags),
                  "b": np.zeros(tags, np.float32), "t": np.zeros((tags, tags), np.float32)}
        self.w["x"][:, :, hidden : 2 * hidden] += 1  # remember by default

    def emissions(self, codes: np.ndarray, keep: bool = False):
        """Tag scores (window, position, tag) of ``codes`` (window, position)."""
        n, length, k = *codes.shape, self.hidden
        both = np.stack([codes, codes[:, ::-1]])
        h, c = np.zeros((2, n, k), np.float32), np.zeros((2, n, k), np.float32)
        states, steps = np.zeros((2, n, length, k), np.float32), []
        for t in range(length):
            gates = h @ self.w["h"]
            gates[0] += self.w["x"][0][both[0, :, t]]
            gates[1] += self.w["x"][1][both[1, :, t]]
            s, g = _sigmoid(gates[..., : 3 * k]), np.tanh(gates[..., 3 * k :])
            i, f, o = s[..., :k], s[..., k : 2 * k], s[..., 2 * k :]
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            if keep:
                steps.append((h, before, i, f, o, g, squashed))
            h = o * squashed
            states[:, :, t] = h
        scores = states[0] @ self.w["o"][0] + (states[1] @ self.w["o"][1])[:, ::-1] + self.w["b"]
        return (scores, states, steps, both) if keep else scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        e, move = self.emissions(codes), self.w["t"]
        best, back = e[:, 0], []
        for t in range(1, codes.shape[1]):
            options = best[:, :, None] + move
            back.append(options.argmax(1))
            best = options.max(1) + e[:, t]
        tags = [best.argmax(1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(choice)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` and its slope for every weight."""
        e, states, steps, both = self.emissions(codes, keep=True)
        n, length, k, move = *codes.shape, self.hidden, self.w["t"]
        ahead, behind = [e[:, 0]], [np.zeros_like(e[:, 0])]
        for t in range(1, length):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + move, 1) + e[:, t])
            behind.append(_logsumexp(move + (e[:, length - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsumexp(ahead[-1], 1)
        rows = np.arange(n)
        d_e = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None])
        d_move = np.zeros_like(move)
        gold = e[rows, 0, tags[:, 0]]
        for t in range(1, length):
            d_move += np.exp(ahead[t - 1][:, :, None] + move + (e[:, t] + behind[t])[:, None, :] - total[:, None, None]).sum(0)
            gold = gold + e[rows, t, tags[:, t]] + move[tags[:, t - 1], tags[:, t]]
        np.subtract.at(d_move, (tags[:, :-1], tags[:, 1:]), 1)
        d_e[rows[:, None], np.arange(length), tags] -= 1
        d_e = d_e.astype(np.float32)
        d = {"b": d_e.sum((0, 1)), "t": d_move, "x": np.zeros_like(self.w["x"]), "h": np.zeros_like(self.w["h"])}
        d_scores = np.stack([d_e, d_e[:, ::-1]])
        d["o"] = np.einsum("znlk,znlt->zkt", states, d_scores)
        d_states = d_scores @ self.w["o"].transpose(0, 2, 1)[:, None]
        d_h, d_c = np.zeros((2, n, k), np.float32), np.zeros((2, n, k), np.float32)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, g, squashed = steps[t]
            d_h = d_h + d_states[:, :, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_gates = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 2)
            d["h"] += h.transpose(0, 2, 1) @ d_gates
            for z in (0, 1):
                np.add.at(d["x"][z], both[z, :, t], d_gates[z])
            d_h, d_c = d_gates @ self.w["h"].transpose(0, 2, 1), d_c * f
        return float((total - gold).mean()), {name: slope / n for name, slope in d.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 0) -> "CharTagger":
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in "ms")
        for step in range(1, steps + 1):
            own = rng.integers(0, len(codes), batch)
            _, slopes = self.gradients(codes[own], tags[own])
            for k, slope in slopes.items():
                slope = slope.clip(-5, 5)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.w[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self
