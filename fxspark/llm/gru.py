"""A small gated recurrent network over tokens in classes, in numpy: training by truncated backpropagation and scoring."""

from __future__ import annotations

import heapq

import numpy as np

#: Units of the state, steps of one window, and texts that run side by side.
UNITS, WINDOW, LANES = 16, 16, 512


def lanes(stream: np.ndarray, ends: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts end to end in up to ``LANES`` columns of similar length.

    ``stream`` holds all texts' tokens joined, ``ends`` where each ends. Returns the tokens, those before them (``start`` where a text
    begins, which also resets the state) and each cell's place in ``stream``, -1 in unused cells.
    """
    sizes = np.diff(np.r_[0, ends])
    width = int(min(LANES, max(1, -(-len(stream) // max(1, sizes.max(initial=1))))))
    filled = [(0, lane) for lane in range(width)]
    lane, row = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        at, column = filled[0]
        lane[k], row[k] = column, at
        heapq.heapreplace(filled, (at + int(sizes[k]), column))
    inside = np.arange(len(stream)) - np.repeat(ends - sizes, sizes)
    rows, columns = np.repeat(row, sizes) + inside, np.repeat(lane, sizes)
    steps = -(-(max(filled)[0]) // WINDOW) * WINDOW
    place = np.full((steps, width), -1, np.int64)
    place[rows, columns] = np.arange(len(stream))
    before = np.full((steps, width), start, np.int64)
    before[rows[inside > 0], columns[inside > 0]] = stream[np.flatnonzero(inside > 0) - 1]
    tokens = np.zeros((steps, width), np.int64)
    tokens[rows, columns] = stream
    return tokens, before, place


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


class FactoredModel:
    """The probability of each token given those before it in the text: that of its class, times that of its slot within the class.

    Token ``class * slots + slot`` is described by ``frequency[class, slot]``, its count in the corpus. Both factors are softmax
    functions of the network's state.
    """

    def __init__(self, frequency: np.ndarray, seed: int = 0) -> None:
        (classes, self.slots), draw = frequency.shape, np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.2, shape).astype(np.float32)
        of_class = frequency.sum(axis=1)
        self.start = frequency.size
        self.weights = {
            "input": normal(frequency.size + 1, 3 * UNITS),
            "gates": normal(UNITS, 2 * UNITS),
            "state": normal(UNITS, UNITS),
            "class": normal(UNITS, classes) * 0.1,
            "class_bias": np.log((of_class + 1) / (of_class.sum() + classes)).astype(np.float32),
            "slot": normal(classes, UNITS, self.slots) * 0.1,
            "slot_bias": np.log((frequency + 0.1) / (of_class[:, None] + 0.1 * self.slots)).astype(np.float32),
        }

    def vector(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, vector: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = vector[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def _forward(self, before: np.ndarray, h: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        w, out = self.weights, []
        for x in before:
            h = h * (x != self.start)[:, None]
            read = w["input"][x]
            gates = 1 / (1 + np.exp(-(read[:, : 2 * UNITS] + h @ w["gates"])))
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(read[:, 2 * UNITS :] + (reset * h) @ w["state"])
            out.append((h, update, reset, new, h + update * (new - h)))
            h = out[-1][-1]
        return out

    def _factors(self, states: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log-probabilities of all classes for each state, and of all slots of the wanted class for the states in order of that class.

        Also returns that order, and where each class starts in it.
        """
        w, own = self.weights, (wanted // self.slots).astype(np.int16)
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(len(w["slot"]) + 1))
        slots, sorted_states = w["slot_bias"][own[order]], states[order]
        for k in np.flatnonzero(np.diff(cuts)):
            slots[cuts[k] : cuts[k + 1]] += sorted_states[cuts[k] : cuts[k + 1]] @ w["slot"][k]
        return _log_softmax(states @ w["class"] + w["class_bias"]), _log_softmax(slots), order, cuts

    def _log_probabilities(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Log-probability of the wanted token for each state."""
        classes, slots, order, _ = self._factors(states, wanted)
        out = classes[np.arange(len(wanted)), wanted // self.slots]
        out[order] += slots[np.arange(len(wanted)), wanted[order] % self.slots]
        return out

    def score(self, stream: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's probability; the state runs through all of a text's windows."""
        tokens, before, place = lanes(stream, ends, self.start)
        out, h = np.zeros(len(stream), np.float64), np.zeros((tokens.shape[1], UNITS), np.float32)
        for t in range(0, len(tokens), WINDOW):
            states = self._forward(before[t : t + WINDOW], h)
            h = states[-1][-1]
            at, wanted = place[t : t + WINDOW].ravel(), tokens[t : t + WINDOW].ravel()
            used = np.flatnonzero(at >= 0)
            out[at[used]] = self._log_probabilities(np.concatenate([s[-1] for s in states])[used], wanted[used])
        total = np.r_[0, np.cumsum(out)]
        return total[ends] - total[np.r_[0, ends[:-1]]]

    def train(self, stream: np.ndarray, ends: np.ndarray, rate: float = 0.01) -> None:
        """One pass over the texts: Adam steps, each from the gradient through one window."""
        tokens, before, place = lanes(stream, ends, self.start)
        h = np.zeros((tokens.shape[1], UNITS), np.float32)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, t in enumerate(range(0, len(tokens), WINDOW), 1):
            states = self._forward(before[t : t + WINDOW], h)
            used = place[t : t + WINDOW] >= 0
            slopes = self._slopes(tokens[t : t + WINDOW], before[t : t + WINDOW], used, states)
            h = states[-1][-1]
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope * slope - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def _slopes(self, tokens: np.ndarray, before: np.ndarray, used: np.ndarray, states: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
        w, shape = self.weights, used.shape
        last = np.concatenate([s[-1] for s in states])
        wanted, every = tokens.ravel(), np.arange(tokens.size)
        classes, slots, order, cuts = self._factors(last, wanted)
        share = (used.ravel() / max(1, used.sum()))[:, None].astype(np.float32)
        of_class, of_slot = np.exp(classes), np.exp(slots)
        of_class[every, wanted // self.slots] -= 1
        of_slot[every, wanted[order] % self.slots] -= 1
        of_class *= share
        of_slot *= share[order]
        slopes = {k: np.zeros_like(w[k]) for k in ("gates", "state", "slot", "slot_bias")}
        slopes |= {"class": last.T @ of_class, "class_bias": of_class.sum(axis=0)}
        from_output = of_class @ w["class"].T
        for k in np.flatnonzero(np.diff(cuts)):
            own, error = order[cuts[k] : cuts[k + 1]], of_slot[cuts[k] : cuts[k + 1]]
            slopes["slot"][k], slopes["slot_bias"][k] = last[own].T @ error, error.sum(axis=0)
            from_output[own] += error @ w["slot"][k].T
        from_output = from_output.reshape(*shape, UNITS)
        back, inputs = np.zeros_like(from_output[0]), np.empty((*shape, 3 * UNITS), np.float32)
        for t in range(len(states) - 1, -1, -1):
            h, update, reset, new, _ = states[t]
            back = back + from_output[t]
            d_new = back * update * (1 - new * new)
            d_kept = d_new @ w["state"].T
            d_gates = np.concatenate([back * (new - h) * update * (1 - update), d_kept * h * reset * (1 - reset)], axis=1)
            slopes["gates"] += h.T @ d_gates
            slopes["state"] += (reset * h).T @ d_new
            inputs[t] = np.concatenate([d_gates, d_new], axis=1)
            back = (back * (1 - update) + d_kept * reset + d_gates @ w["gates"].T) * (before[t] != self.start)[:, None]
        slopes["input"] = np.stack([np.bincount(before.ravel(), c, self.start + 1) for c in inputs.reshape(-1, 3 * UNITS).T], axis=1).astype(np.float32)
        return {k: slopes[k] for k in w}
