"""A gated recurrent network over word numbers, with a softmax in two steps: class, then word.

Documents are laid out in lanes that are read in step. Windows of a lane follow each other with
the state carried on, and the state is cleared where a document starts, so a document's log
probability covers all of its words whatever its length.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

WINDOW = 64


class Vocabulary(NamedTuple):
    """Word number -> class, and per class the first number and the end of its words.

    Words of a class follow each other. A class with one number has no second step.
    """

    classes: np.ndarray
    first: np.ndarray
    end: np.ndarray


class Network(NamedTuple):
    """``inputs`` has a row per word number and a last one for the start of a document."""

    inputs: np.ndarray
    state: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    word_weights: np.ndarray
    word_bias: np.ndarray


class Lanes(NamedTuple):
    """Steps by lanes: word read, word to predict, document (-1: past the lane's end), 0 where one starts."""

    read: np.ndarray
    wanted: np.ndarray
    document: np.ndarray
    carry: np.ndarray


def new_network(vocabulary: Vocabulary, counts: np.ndarray, size: int, seed: int = 11) -> Network:
    """Weights near zero and biases that give each word its share of ``counts``."""
    rng = np.random.default_rng(seed)
    words, classes = len(vocabulary.classes), len(vocabulary.first)
    share = np.bincount(vocabulary.classes, counts, classes)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return Network(normal(words + 1, 3 * size), normal(size, 3 * size), 0.1 * normal(size, classes), np.log(share + 0.1).astype(np.float32), 0.1 * normal(words, size), np.log(counts + 0.1).astype(np.float32))


def lay_out(words: np.ndarray, bounds: np.ndarray, lanes: int, start: int) -> Lanes:
    """Documents dealt to at most ``lanes`` lanes, longest first, each to the shortest lane; long lanes first."""
    sizes = np.diff(bounds)
    full = [(0, k) for k in range(max(1, min(lanes, len(sizes))))]
    placed: list[list[int]] = [[] for _ in full]
    for i in np.argsort(-sizes, kind="stable").tolist():
        length, k = full[0]
        placed[k].append(i)
        heapq.heapreplace(full, (length + int(sizes[i]), k))
    steps = max(full)[0]
    read, wanted = np.full((steps, len(full)), start, np.int32), np.zeros((steps, len(full)), np.int32)
    document, carry = np.full((steps, len(full)), -1, np.int32), np.ones((steps, len(full)), np.float32)
    for column, (_, k) in enumerate(sorted(full, reverse=True)):
        at = 0
        for i in placed[k]:
            own = words[bounds[i] : bounds[i + 1]]
            if len(own):
                to = at + len(own)
                wanted[at:to, column], document[at:to, column], carry[at, column] = own, i, 0
                read[at + 1 : to, column] = own[:-1]
                at = to
    return Lanes(read, wanted, document, carry)


class Steps(NamedTuple):
    """What back-propagation needs of a window: per step and lane, the state before it, both gates, the
    new content, and what the reset gate was applied to."""

    before: np.ndarray
    gates: np.ndarray
    new: np.ndarray
    inner: np.ndarray


def _forward(net: Network, read: np.ndarray, carry: np.ndarray, state: np.ndarray, keep: bool) -> tuple[np.ndarray, Steps | None]:
    """States after each step. The gates are half a hyperbolic tangent and a half, the logistic function."""
    size, shape = net.state.shape[0], read.shape
    states, inputs = np.empty((*shape, size), np.float32), net.inputs[read]
    inputs[:, :, : 2 * size] *= 0.5
    weights = net.state.copy()
    weights[:, : 2 * size] *= 0.5
    kept = Steps(*(np.empty((*shape, n * size), np.float32) for n in (1, 2, 1, 1))) if keep else None
    starts = (carry == 0).any(1).tolist()
    for t in range(len(read)):
        before = state * carry[t][:, None] if starts[t] else state
        g = before @ weights
        gates = np.tanh(inputs[t, :, : 2 * size] + g[:, : 2 * size])
        gates *= 0.5
        gates += 0.5
        inner = g[:, 2 * size :]
        new = gates[:, size:] * inner
        new += inputs[t, :, 2 * size :]
        np.tanh(new, out=new)
        state = before - new
        state *= gates[:, :size]
        state += new
        states[t] = state
        if kept:
            for whole, part in zip(kept, (before, gates, new, inner), strict=True):
                whole[t] = part
    return states, kept


def _softmax(x: np.ndarray, wanted: np.ndarray, slopes: bool) -> np.ndarray:
    """Log probability of the wanted column of each row. ``x`` turns into the slopes of their negative sum, if asked."""
    x -= x.max(1, keepdims=True)
    rows = np.arange(len(x))
    found = x[rows, wanted]
    np.exp(x, out=x)
    total = x.sum(1)
    if slopes:
        x /= total[:, None]
        x[rows, wanted] -= 1
    return found - np.log(total)


def log_probabilities(net: Network, vocabulary: Vocabulary, states: np.ndarray, wanted: np.ndarray, slopes: list | None = None) -> np.ndarray:
    """Natural log probability of each wanted word. ``slopes`` collects those of the weights and states."""
    order = np.argsort(vocabulary.classes[wanted], kind="stable")
    states, wanted = states[order], wanted[order]
    own = vocabulary.classes[wanted]
    miss = states @ net.class_weights + net.class_bias
    found = _softmax(miss, own, slopes is not None).astype(np.float64)
    if slopes is not None:
        back, words, bias = miss @ net.class_weights.T, np.zeros_like(net.word_weights), np.zeros_like(net.word_bias)
    cuts = np.searchsorted(own, np.arange(len(vocabulary.first) + 1))
    for c in np.flatnonzero((np.diff(cuts) > 0) & (vocabulary.end - vocabulary.first > 1)):
        i, j, at = vocabulary.first[c], vocabulary.end[c], slice(cuts[c], cuts[c + 1])
        inner = states[at] @ net.word_weights[i:j].T + net.word_bias[i:j]
        found[at] += _softmax(inner, wanted[at] - i, slopes is not None)
        if slopes is not None:
            back[at] += inner @ net.word_weights[i:j]
            words[i:j], bias[i:j] = inner.T @ states[at], inner.sum(0)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    if slopes is not None:
        slopes += [back[place], states.T @ miss, miss.sum(0), words, bias]
    return found[place]


def score(net: Network, vocabulary: Vocabulary, words: np.ndarray, bounds: np.ndarray, lanes: int = 256) -> np.ndarray:
    """Natural log probability of each document, all words included."""
    laid = lay_out(words, bounds, lanes, len(vocabulary.classes))
    total = np.zeros(len(bounds) - 1)
    state = np.zeros((laid.read.shape[1], net.state.shape[0]), np.float32)
    for at in range(0, len(laid.read), WINDOW):
        live = int((laid.document[at] >= 0).sum())
        read, wanted, document, carry = (a[at : at + WINDOW, :live] for a in laid)
        states, _ = _forward(net, read, carry, state[:live], False)
        state = states[-1]
        real = document >= 0
        total += np.bincount(document[real], log_probabilities(net, vocabulary, states[real], wanted[real]), len(total))
    return total


def train(net: Network, vocabulary: Vocabulary, words: np.ndarray, bounds: np.ndarray, lanes: int = 64, window: int = 32, rate: float = 0.07) -> Network:
    """One pass over the documents: back-propagation within each window, Adagrad steps between them."""
    net = Network(*(a.copy() for a in net))
    squares = [np.full_like(a, 1e-3) for a in net]
    laid = lay_out(words, bounds, lanes, len(vocabulary.classes))
    size = net.state.shape[0]
    state = np.zeros((laid.read.shape[1], size), np.float32)
    for at in range(0, len(laid.read), window):
        live = int((laid.document[at] >= 0).sum())
        read, wanted, document, carry = (a[at : at + window, :live] for a in laid)
        states, kept = _forward(net, read, carry, state[:live], True)
        state, real, slopes = states[-1], document >= 0, []
        log_probabilities(net, vocabulary, states[real], wanted[real], slopes)
        count = real.sum()
        back = np.zeros_like(states)
        back[real] = slopes[0]
        # How each gate and the new content answer to a change of the state, for the whole window at once.
        update, reset = kept.gates[:, :, :size], kept.gates[:, :, size:]
        by_new = (1 - update) * (1 - kept.new * kept.new)
        answers = np.concatenate([(kept.before - kept.new) * update * (1 - update), by_new * kept.inner * reset * (1 - reset), by_new * reset], axis=2)
        starts, turned = (carry == 0).any(1).tolist(), np.ascontiguousarray(net.state.T)
        later = np.zeros_like(state)
        for t in range(len(read) - 1, -1, -1):
            now = back[t]
            now += later
            answers[t].reshape(-1, 3, size)[...] *= now[:, None]
            later = answers[t] @ turned
            later += now * update[t]
            if starts[t]:
                later *= carry[t][:, None]
        weights = kept.before.reshape(-1, size).T @ answers.reshape(-1, 3 * size)
        inputs = answers
        inputs[:, :, 2 * size :] = back * by_new
        used, rows = np.unique(read, return_inverse=True)
        order = np.argsort(rows.ravel(), kind="stable")
        # Differences of running sums, which NumPy forms faster than sums of many short groups.
        running = np.cumsum(inputs.reshape(-1, 3 * size)[order], axis=0)
        ends = running[np.append(np.searchsorted(rows.ravel()[order], np.arange(1, len(used))), len(order)) - 1]
        summed = np.diff(ends, axis=0, prepend=np.float32(0))
        for k, (slope, where) in enumerate([(summed, used), (weights, ...), *((s, ...) for s in slopes[1:])]):
            slope *= np.float32(32 / count)
            np.clip(slope, -1, 1, out=slope)
            squares[k][where] += slope * slope
            slope *= rate
            slope /= np.sqrt(squares[k][where])
            net[k][where] -= slope
    return net
