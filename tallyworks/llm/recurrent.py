"""A small gated recurrent network over words, trained and applied to many texts side by side in numpy."""

from __future__ import annotations

import heapq

import numpy as np

CLASSES, MEMBERS = 32, 32  # words are numbered by frequency; class k holds the k-th 32 of them
END, OTHER = 0, CLASSES * MEMBERS  # the end of a text, and any word without a number
LANES, STEPS = 512, 32  # texts side by side, and steps until gradients are cut off


def new_parameters(hidden: int = 16) -> dict[str, np.ndarray]:
    """Small random weights; the same ones each time."""
    random = np.random.default_rng(11)
    sizes = {
        "read": (OTHER + 1, 3 * hidden),  # what each previous word feeds the update gate, reset gate and candidate
        "turn": (hidden, 3 * hidden),
        "bias": (3 * hidden,),
        "kind": (hidden + 1, CLASSES + 1),  # class of the next word; the last class is OTHER alone
        "word": (CLASSES, hidden + 1, MEMBERS),
    }
    return {name: random.normal(0, 0.1, size).astype(np.float32) for name, size in sizes.items()}


def lean_on_counts(parameters: dict[str, np.ndarray], counts: np.ndarray) -> None:
    """Make the first predictions follow the given count of each number, before any context is learned."""
    within = np.log(counts[:OTHER].reshape(CLASSES, MEMBERS) + 0.1)
    parameters["word"][:, -1] = within - within.mean(axis=1, keepdims=True)
    kinds = np.log(np.append(counts[:OTHER].reshape(CLASSES, MEMBERS).sum(axis=1), counts[OTHER]) + 0.1 * MEMBERS)
    parameters["kind"][-1] = kinds - kinds.mean()


def pack(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([parameters[name].ravel() for name in parameters])


def unpack(values: np.ndarray) -> dict[str, np.ndarray]:
    parameters, at = {}, 0
    for name, like in new_parameters().items():
        parameters[name] = values[at : at + like.size].reshape(like.shape).astype(np.float32)
        at += like.size
    return parameters


def lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Place texts one after another in lanes of similar length.

    Returns the words as steps x lanes (-1 where a lane has ended), where texts
    start, and the lane and first step of each text.
    """
    # No more lanes than the longest text lets all of them fill.
    lengths = [len(text) for text in texts]
    lanes = [(0, lane) for lane in range(min(LANES, -(-sum(lengths) // max(lengths))))]
    places: list[tuple[int, int]] = [(0, 0)] * len(texts)
    for text in sorted(range(len(texts)), key=lambda t: -len(texts[t])):
        used, lane = heapq.heappop(lanes)
        places[text] = (lane, used)
        heapq.heappush(lanes, (used + len(texts[text]), lane))
    words = np.full((max(used for used, _ in lanes), len(lanes)), -1, dtype=np.int16)
    starts = np.zeros(words.shape, dtype=bool)
    for text, (lane, step) in zip(texts, places, strict=True):
        words[step : step + len(text), lane] = text
        starts[step, lane] = True
    return words, starts, places


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def choose(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of each row under a softmax, and the probabilities of all columns.

    ``scores`` is overwritten. They stay small, as states lie between -1 and 1.
    """
    np.minimum(scores, 60, out=scores)
    picked = scores[np.arange(len(scores)), chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], dtype=scores.dtype)
    return picked - np.log(total), np.divide(scores, total[:, None], out=scores)


class Reader:
    """Runs the network over windows of a layout, carrying each lane's state from one window to the next."""

    def __init__(self, parameters: dict[str, np.ndarray], lanes: int):
        self.p = parameters
        self.state = np.zeros((lanes, parameters["turn"].shape[0]), dtype=np.float32)
        self.last = np.full(lanes, END)

    def read(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list]:
        """The state before each word of a window, with a column of ones, and what the way back needs."""
        hidden = self.state.shape[1]
        states = np.ones((*words.shape, hidden + 1), dtype=np.float32)
        steps = []
        for t, word in enumerate(words):
            previous = np.where(starts[t], END, self.last)
            before = self.state * ~starts[t][:, None]
            fed, turned = self.p["read"][previous] + self.p["bias"], before @ self.p["turn"]
            gates = sigmoid(fed[:, : 2 * hidden] + turned[:, : 2 * hidden])
            update, reset = gates[:, :hidden], gates[:, hidden:]
            candidate = np.tanh(fed[:, 2 * hidden :] + reset * turned[:, 2 * hidden :])
            self.state = before + update * (candidate - before)
            states[t, :, :hidden] = self.state
            steps.append((previous, before, update, reset, candidate, turned[:, 2 * hidden :]))
            self.last = np.maximum(word, 0)
        return states, steps

    def predict(self, states: np.ndarray, words: np.ndarray, slopes: dict[str, np.ndarray] | None = None):
        """Natural log-probability of each word: of its class, and of the word within the class.

        With ``slopes``, also adds the gradients of the output weights to it and
        returns the gradient of the states.
        """
        # In order of class, so that the words of each class are one slice.
        order = np.argsort(words, kind="stable")
        states, words = states[order], words[order]
        kinds, members = np.divmod(words, MEMBERS)
        bounds = np.searchsorted(kinds, np.arange(CLASSES + 1))
        chance, shares = choose(states @ self.p["kind"], kinds)
        back = None
        if slopes is not None:
            shares[np.arange(len(kinds)), kinds] -= 1
            slopes["kind"] -= states.T @ shares
            back = -(shares @ self.p["kind"].T)
        for kind in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[kind], bounds[kind + 1])
            of_word, shares = choose(states[part] @ self.p["word"][kind], members[part])
            chance[part] += of_word
            if slopes is not None:
                shares[np.arange(len(shares)), members[part]] -= 1
                slopes["word"][kind] -= states[part].T @ shares
                back[part] -= shares @ self.p["word"][kind].T
        unsorted = np.empty_like(order)
        unsorted[order] = np.arange(len(order))
        return chance[unsorted], None if back is None else back[unsorted]

    def trace_back(self, steps: list, backs: np.ndarray, slopes: dict[str, np.ndarray]) -> None:
        """Carry the gradient of the states back through the window, adding that of the recurrent weights."""
        hidden = self.state.shape[1]
        later = np.zeros_like(self.state)
        fed_slopes = np.empty((len(steps), len(later), 3 * hidden), dtype=np.float32)
        for t in range(len(steps) - 1, -1, -1):
            _, before, update, reset, candidate, turned = steps[t]
            slope = backs[t] + later
            candidate_slope = slope * update * (1 - candidate**2)
            fed = fed_slopes[t]
            fed[:, :hidden] = slope * (candidate - before) * update * (1 - update)
            fed[:, hidden : 2 * hidden] = candidate_slope * turned * reset * (1 - reset)
            fed[:, 2 * hidden :] = candidate_slope
            turned_slope = fed.copy()
            turned_slope[:, 2 * hidden :] *= reset
            slopes["turn"] += before.T @ turned_slope
            later = slope * (1 - update) + turned_slope @ self.p["turn"].T
            later *= before.any(axis=1)[:, None]  # nothing flows back over the start of a text
        fed, previous = fed_slopes.reshape(-1, 3 * hidden), np.concatenate([s[0] for s in steps])
        slopes["bias"] += fed.sum(axis=0)
        order = np.argsort(previous, kind="stable")
        heads = np.flatnonzero(np.diff(previous[order], prepend=-1))
        slopes["read"][previous[order][heads]] += np.add.reduceat(fed[order], heads, axis=0)


def log_probabilities(parameters: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of each text, given as word numbers with an END last."""
    if not texts:
        return np.empty(0)
    words, starts, places = lay_out(texts)
    reader, chances = Reader(parameters, words.shape[1]), np.zeros(words.shape, dtype=np.float32)
    for at in range(0, len(words), STEPS):
        window = slice(at, at + STEPS)
        states, _ = reader.read(words[window], starts[window])
        real = words[window] >= 0
        chances[window][real] = reader.predict(states[real], words[window][real])[0]
    return np.array(
        [chances[s : s + len(t), lane].sum(dtype=np.float64) for t, (lane, s) in zip(texts, places, strict=True)]
    )


class Trainer:
    """Raises the likelihood of texts by Adam, with gradients cut off at each window's start."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters = {name: value.copy() for name, value in parameters.items()}
        self.rate, self.updates = rate, 0
        self.mean, self.square = ({name: np.zeros_like(v) for name, v in parameters.items()} for _ in range(2))

    def learn(self, texts: list[np.ndarray]) -> None:
        if not texts:
            return
        words, starts, _ = lay_out(texts)
        reader = Reader(self.parameters, words.shape[1])
        for at in range(0, len(words), STEPS):
            window = slice(at, at + STEPS)
            states, steps = reader.read(words[window], starts[window])
            real = words[window] >= 0
            slopes = {name: np.zeros_like(value) for name, value in self.parameters.items()}
            backs = np.zeros_like(states)
            backs[real] = reader.predict(states[real], words[window][real], slopes)[1]
            reader.trace_back(steps, backs[:, :, :-1], slopes)
            self.step(slopes, int(real.sum()))

    def step(self, slopes: dict[str, np.ndarray], words: int) -> None:
        self.updates += 1
        for name, slope in slopes.items():
            slope /= words
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.square[name] += 0.01 * (slope**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.updates)
            square = self.square[name] / (1 - 0.99**self.updates)
            self.parameters[name] += self.rate * mean / (np.sqrt(square) + 1e-8)
