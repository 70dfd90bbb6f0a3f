"""A small gated recurrent language model in numpy, with a class-factored output softmax.

Words are numbered by falling frequency and cut into classes of equal size;
the words beyond them form one further class, whose members the caller
tells apart.  The chance of a word is that of its class times that of the
word within it.  Number 0 is the end of a text, after which the state starts
anew.
"""

from __future__ import annotations

import numpy as np

CLASSES = 64
CLASS_SIZE = 64
WORDS = CLASSES * CLASS_SIZE  # this number stands for any other word
HIDDEN = 24

STREAMS = 256
WINDOW = 24  # steps that gradients reach back
RATE = 0.02

# Word states whose outputs are computed together.
OUTPUT_ROWS = 8_000

# Parameters that are updated together.
ADAM_BLOCK = 1 << 15

Parameters = dict[str, np.ndarray]


def initial(counts: np.ndarray, others: float) -> Parameters:
    """Parameters that give every word its share of ``counts`` (``others``: of the words beyond them)."""
    rng = np.random.default_rng(9)
    counts = np.asarray(counts, np.float64) + 0.1
    by_class = np.append(counts.reshape(CLASSES, CLASS_SIZE).sum(1), others + 0.1)
    start = {
        "input": rng.normal(0, 0.3, (WORDS + 1, 3 * HIDDEN)),
        "recurrent": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
        "to_class": np.zeros((HIDDEN, CLASSES + 1)),
        "class_bias": np.log(by_class / by_class.sum()),
        "to_word": np.zeros((CLASSES, HIDDEN, CLASS_SIZE)),
        "word_bias": np.log(counts.reshape(CLASSES, CLASS_SIZE)),
    }
    return {name: value.astype(np.float32) for name, value in start.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(p: Parameters, x: np.ndarray, state: np.ndarray):
    """The next state after words with the input rows ``x``, and what its gradient needs."""
    own = state @ p["recurrent"]
    gates = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
    return new + keep * (state - new), (gates, new, own[:, 2 * HIDDEN :])


def _log_chances_of(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log softmax of each row of ``x`` at its ``column``; ``x`` becomes the softmax."""
    rows = np.arange(len(x))
    x -= x.max(axis=1, keepdims=True)
    found = x[rows, column]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    x /= total[:, None]
    return found - np.log(total)


def _outputs(p: Parameters, states: np.ndarray, words: np.ndarray, gradient: Parameters | None = None):
    """The log chance of each word (for words beyond the classes, of being one), and the states' gradient if asked."""
    group = np.minimum(words // CLASS_SIZE, CLASSES)
    chances = states @ p["to_class"] + p["class_bias"]
    found = _log_chances_of(chances, group)
    back = None
    if gradient is not None:
        chances[np.arange(len(words)), group] -= 1
        gradient["to_class"] += states.T @ chances
        gradient["class_bias"] += chances.sum(0)
        back = chances @ p["to_class"].T
    order = np.argsort(group.astype(np.int8), kind="stable")
    borders = np.searchsorted(group[order], np.arange(CLASSES + 1))
    order = order[: borders[-1]]
    used = [(c, slice(borders[c], borders[c + 1])) for c in np.flatnonzero(np.diff(borders)).tolist()]
    own, member = states[order], words[order] % CLASS_SIZE
    inner = p["word_bias"][group[order]]
    for c, at in used:
        inner[at] += own[at] @ p["to_word"][c]
    found[order] += _log_chances_of(inner, member)
    if gradient is not None and used:
        inner[np.arange(len(order)), member] -= 1
        gradient["word_bias"][[c for c, _ in used]] += np.add.reduceat(inner, [at.start for _, at in used])
        inner_back = np.empty_like(own)
        for c, at in used:
            gradient["to_word"][c] += own[at].T @ inner[at]
            np.matmul(inner[at], p["to_word"][c].T, out=inner_back[at])
        back[order] += inner_back
    return found, back


def joined(p: Parameters) -> np.ndarray:
    """All parameters in one row."""
    return np.concatenate([value.ravel() for value in p.values()])


def parted(row: np.ndarray, like: Parameters) -> Parameters:
    """The parameters in ``row``, as views with the names and shapes of ``like``."""
    ends = np.cumsum([value.size for value in like.values()])
    return {name: part.reshape(like[name].shape) for name, part in zip(like, np.split(row, ends[:-1]), strict=True)}


def _adam(row: np.ndarray, gradient: np.ndarray, mean: np.ndarray, square: np.ndarray, n: int) -> None:
    """The ``n``-th Adam step, in place and in blocks that stay in the processor's cache.

    ``gradient`` is summed over the streams; ``mean`` and ``square`` are decaying sums, brought to means in the step.
    """
    to_mean, to_square = 0.1 / STREAMS / (1 - 0.9**n), (0.01 / (1 - 0.99**n)) ** 0.5 / STREAMS
    for start in range(0, len(row), ADAM_BLOCK):
        at = slice(start, start + ADAM_BLOCK)
        g, m, s = gradient[at], mean[at], square[at]
        m *= 0.9
        m += g
        g *= g
        s *= 0.99
        s += g
        np.sqrt(s, out=g)
        g += 1e-6 / to_square
        np.divide(m, g, out=g)
        g *= RATE * to_mean / to_square
        row[at] -= g


def window_gradient(p: Parameters, window: np.ndarray, state: np.ndarray, gradient: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """Add to ``gradient`` the slope of the negative log chance of the words in ``window`` (steps by streams).

    Gives the log chances of the words and the state after them.  The slope
    of ``input`` is written for the window's own words only.
    """
    steps, streams = window.shape
    states = np.zeros((steps + 1, streams, HIDDEN), p["input"].dtype)
    states[0] = state
    gates = np.empty((steps, streams, 2 * HIDDEN), states.dtype)
    new, own, later = (np.empty((steps, streams, HIDDEN), states.dtype) for _ in range(3))
    x, goes_on = p["input"][window], (window != 0)[:, :, None].astype(states.dtype)
    for t in range(steps):
        after, (gates[t], new[t], own[t]) = _step(p, x[t], states[t])
        np.multiply(after, goes_on[t], out=states[t + 1])
    before, flat = states[:-1], window.ravel()
    found, back = _outputs(p, before.reshape(-1, HIDDEN), flat, gradient)
    back = back.reshape(steps, streams, HIDDEN)
    # What a change of the next state means for the sums in the gates and the new state.
    keep, reset = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
    by_new = (1 - keep) * (1 - new**2)
    by_keep = (before - new) * keep * (1 - keep)
    by_reset = by_new * own * reset * (1 - reset)
    by_own = np.stack((by_keep, by_reset, by_new * reset), axis=2)
    turned, change = np.ascontiguousarray(p["recurrent"].T), np.zeros((streams, HIDDEN), states.dtype)
    for t in range(steps - 1, -1, -1):
        np.multiply(change, goes_on[t], out=later[t])
        by_own[t] *= later[t][:, None]
        change = later[t] * keep[t]
        change += by_own[t].reshape(streams, -1) @ turned
        change += back[t]
    gradient["recurrent"] += before.reshape(-1, HIDDEN).T @ by_own.reshape(-1, 3 * HIDDEN)
    by_own[:, :, 2] = later * by_new  # the others are the same for the input
    order = np.argsort(flat, kind="stable")
    known = flat[order]
    first = np.flatnonzero(np.diff(known, prepend=-1))
    gradient["input"][known[first]] = np.add.reduceat(by_own.reshape(-1, 3 * HIDDEN)[order], first)
    return found, states[-1]


def train(p: Parameters, words: np.ndarray) -> Parameters:
    """Parameters after one pass over ``words`` by truncated backpropagation through time (Adam steps)."""
    row = joined(p)
    p, slope, mean, square = parted(row, p), np.zeros_like(row), np.zeros_like(row), np.zeros_like(row)
    gradient = parted(slope, p)
    length = len(words) // STREAMS
    streams = np.ascontiguousarray(words[: length * STREAMS].reshape(STREAMS, length).T)
    state = np.zeros((STREAMS, HIDDEN), np.float32)
    for n, start in enumerate(range(0, length - WINDOW + 1, WINDOW), 1):
        slope[:] = 0
        _, state = window_gradient(p, streams[start : start + WINDOW], state, gradient)
        _adam(row, slope, mean, square, n)
    return p


def log_chances(p: Parameters, texts: list[np.ndarray]) -> np.ndarray:
    """The natural log of the chance of each whole text; the state runs through from its first word to its last."""
    total = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    state = np.zeros((len(texts), HIDDEN), np.float32)
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    flat = np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, np.int64)
    begins = np.cumsum(lengths) - lengths
    n_held = 0
    for t in range(int(lengths.max(initial=0))):
        active = int(np.searchsorted(-lengths, -t))  # texts with a word at this place
        words, state = flat[begins[:active] + t], state[:active]
        held.append((state, words, np.arange(active)))
        n_held += active
        state, _ = _step(p, p["input"][words], state)
        state[words == 0] = 0
        if n_held >= OUTPUT_ROWS or t == lengths[0] - 1:
            states, told, text = (np.concatenate(x) for x in zip(*held, strict=True))
            total += np.bincount(text, _outputs(p, states, told)[0], minlength=len(texts))
            held, n_held = [], 0
    result = np.zeros(len(texts))
    result[order] = total
    return result
