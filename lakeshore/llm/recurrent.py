"""A small gated recurrent network over symbols, in numpy.

It predicts the next symbol of a sequence. Sequences are laid end to end in
parallel lanes, which are worked through in windows; the hidden state is carried
from one window to the next, so a sequence of any length is read as a whole.
Training propagates errors back within a window only.
"""

import heapq

import numpy as np

END = 0
BLOCK = 512


def lay_out(sequences: list[np.ndarray], lanes: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sequences in columns of about equal length, and each one's (lane, start).

    Every sequence ends with ``END``. Unused places hold -1.
    """
    heap = [(0, lane) for lane in range(max(1, min(lanes, len(sequences))))]
    places: list[tuple[int, int]] = [(0, 0)] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        used, lane = heapq.heappop(heap)
        places[i] = lane, used
        heapq.heappush(heap, (used + len(sequences[i]), lane))
    grid = np.full((max(used for used, _ in heap), len(heap)), -1, np.int16)
    for (lane, start), symbols in zip(places, sequences):
        grid[start : start + len(symbols), lane] = symbols
    return grid, places


class GatedNetwork:
    """Weights: ``enter`` (symbol to gates), ``again`` (state to gates), ``leave`` and ``bias`` (state to symbols)."""

    NAMES = ("enter", "again", "leave", "bias")

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {name: np.ascontiguousarray(weights[name], np.float32) for name in self.NAMES}

    @classmethod
    def start(cls, frequencies: np.ndarray, hidden: int, seed: int = 5) -> "GatedNetwork":
        """A new network that predicts the symbols' overall frequencies."""
        rng, n = np.random.default_rng(seed), len(frequencies)
        return cls({
            "enter": rng.normal(0, 0.3, (n, 3 * hidden)),
            "again": rng.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden)),
            "leave": rng.normal(0, 0.05, (hidden, n)),
            "bias": np.log(frequencies / frequencies.sum()),
        })

    def _read(self, window: np.ndarray, before: np.ndarray, state: np.ndarray):
        """Hidden states of a window, with what training needs. A sequence starts from a zero state."""
        w, hidden = self.weights, state.shape[1]
        shown = np.concatenate([before[None], window[:-1]])
        fresh = shown == END
        some_fresh = fresh.any(axis=1)
        # Lanes come last within a step, so that each gate's values lie together. Each
        # step turns its part of ``gates`` from inputs into the gates' values.
        gates = np.ascontiguousarray(w["enter"][np.maximum(shown, END)].transpose(0, 2, 1))
        states, olds, us = (np.empty((len(window), hidden, window.shape[1]), gates.dtype) for _ in range(3))
        again, state = np.ascontiguousarray(w["again"].T), state.T
        for t in range(len(window)):
            old, zr, n = olds[t], gates[t, : 2 * hidden], gates[t, 2 * hidden :]
            old[:] = state
            if some_fresh[t]:
                old[:, fresh[t]] = 0
            turned = again @ old
            us[t] = turned[2 * hidden :]
            zr += turned[: 2 * hidden]
            np.negative(zr, out=zr)
            np.exp(zr, out=zr)
            zr += 1
            np.reciprocal(zr, out=zr)
            n += zr[hidden:] * us[t]
            np.tanh(n, out=n)
            state = states[t]
            np.subtract(old, n, out=state)
            state *= zr[:hidden]
            state += n
        return shown, np.ascontiguousarray(states.transpose(0, 2, 1)), (olds, gates, us)

    def _log_probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states.reshape(-1, states.shape[-1]) @ self.weights["leave"] + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def score(self, sequences: list[np.ndarray], lanes: int = 256, window: int = 64) -> np.ndarray:
        """The natural log-probability of each whole sequence."""
        if not sequences:
            return np.empty(0)
        grid, places = lay_out(sequences, lanes)
        gains = np.zeros(grid.shape, np.float32)
        state = np.zeros((grid.shape[1], len(self.weights["again"])), np.float32)
        before = np.full(grid.shape[1], END, np.int16)
        # Lanes are sorted by length so that finished ones can be left out.
        lengths = (grid >= 0).sum(axis=0)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(grid), window):
            live = order[: int((lengths > start).sum())]
            part = grid[start : start + window, live]
            _, states, _ = self._read(part, before[live], state[live])
            flat, target = states.reshape(-1, states.shape[-1]), np.maximum(part, 0).ravel()
            gain = np.empty(len(flat), np.float32)
            # In blocks that stay in the processor's cache.
            for i in range(0, len(flat), BLOCK):
                logits = flat[i : i + BLOCK] @ self.weights["leave"]
                logits += self.weights["bias"]
                chosen = logits[np.arange(len(logits)), target[i : i + BLOCK]]
                np.exp(logits, out=logits)
                gain[i : i + BLOCK] = chosen - np.log(logits.sum(axis=1))
            gains[start : start + window, live] = gain.reshape(part.shape)
            state[live], before[live] = states[-1], part[-1]
        return np.array([
            gains[start : start + len(symbols), lane].sum(dtype=np.float64)
            for (lane, start), symbols in zip(places, sequences)
        ])

    def train(self, sequences: list[np.ndarray], rate: float, lanes: int = 64, window: int = 24) -> int:
        """One pass over ``sequences`` with Adam; returns the number of symbols seen.

        Long sequences are cut so that all lanes stay in use; otherwise the last
        steps would learn from a single document.
        """
        if not sequences:
            return 0
        w = self.weights
        longest = max(window, sum(map(len, sequences)) // lanes)
        grid, _ = lay_out([s[i : i + longest] for s in sequences for i in range(0, len(s), longest)], lanes)
        state = np.zeros((grid.shape[1], len(w["again"])), np.float32)
        before = np.full(grid.shape[1], END, np.int16)
        mean = {name: np.zeros_like(x) for name, x in w.items()}
        square = {name: np.zeros_like(x) for name, x in w.items()}
        for step, start in enumerate(range(0, len(grid), window), 1):
            part = grid[start : start + window]
            gradients, state = self._gradients(part, before, state)
            before = part[-1]
            size = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
            for name, g in gradients.items():
                g *= min(1.0, 1.0 / max(size, 1e-9))
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
        return int((grid >= 0).sum())

    def _gradients(self, window: np.ndarray, before: np.ndarray, state: np.ndarray):
        """Gradients of the mean loss over a window, and the state after it."""
        w, hidden = self.weights, state.shape[1]
        shown, states, (olds, gates, us) = self._read(window, before, state)
        zs, rs, ns = (gates[:, i * hidden : (i + 1) * hidden] for i in range(3))
        flat, target = states.reshape(-1, hidden), window.ravel()
        scale = (target >= 0) / flat.dtype.type(max(1, (target >= 0).sum()))
        out = {name: np.zeros_like(w[name]) for name in ("leave", "bias")}
        d_states, back = np.empty_like(states), np.ascontiguousarray(w["leave"].T)
        room = np.empty((BLOCK, len(back)), flat.dtype)
        # In blocks that stay in the processor's cache.
        for i in range(0, len(flat), BLOCK):
            part, wanted, share = flat[i : i + BLOCK], target[i : i + BLOCK], scale[i : i + BLOCK]
            error = np.matmul(part, w["leave"], out=room[: len(part)])
            error += w["bias"]
            np.exp(error, out=error)
            error *= (share / error.sum(axis=1))[:, None]
            error[np.arange(len(part)), np.maximum(wanted, 0)] -= share
            out["leave"] += part.T @ error
            out["bias"] += error.sum(axis=0)
            np.matmul(error, back, out=d_states.reshape(-1, hidden)[i : i + BLOCK])
        d_states = np.ascontiguousarray(d_states.transpose(0, 2, 1))
        d_gates, d_turned, d_again = np.empty_like(gates), np.empty_like(gates[0]), np.zeros_like(w["again"].T)
        some_fresh = (shown == END).any(axis=1)
        carry = np.zeros_like(olds[0])
        for t in range(len(window) - 1, -1, -1):
            d, old, z, r, n = d_states[t], olds[t], zs[t], rs[t], ns[t]
            d += carry
            kept = d * z
            d_n = (d - kept) * (1 - n * n)
            by_r = d_n * r
            d_gates[t, :hidden] = (old - n) * (kept - kept * z)
            d_gates[t, hidden : 2 * hidden] = by_r * (us[t] - us[t] * r)
            d_gates[t, 2 * hidden :] = d_n
            # The state before reaches the third gate through the second one.
            d_turned[: 2 * hidden] = d_gates[t, : 2 * hidden]
            d_turned[2 * hidden :] = by_r
            d_again += d_turned @ old.T
            carry = w["again"] @ d_turned
            carry += kept
            if some_fresh[t]:
                carry[:, shown[t] == END] = 0
        out["again"] = np.ascontiguousarray(d_again.T)
        d_gates = np.ascontiguousarray(d_gates.transpose(0, 2, 1))
        # Summed by symbol through sorting, as most symbols occur many times.
        symbols = np.maximum(shown, END).ravel()
        order = np.argsort(symbols, kind="stable")
        first = np.unique(symbols[order], return_index=True)
        out["enter"] = np.zeros_like(w["enter"])
        out["enter"][first[0]] = np.add.reduceat(d_gates.reshape(-1, 3 * hidden)[order], first[1], axis=0)
        return out, states[-1]
