"""Best state sequences of linear chains, many sequences at a time."""

from __future__ import annotations

import numpy as np

PIECE = 512


def viterbi(scores: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The best state of every element of sequences that lie one after another.

    ``scores[n, s]`` is element n's score in state s and ``change[s, t]`` the
    score of going from s to t.  Sequences are cut into pieces that all advance
    together, one element a step, once for every state in which the element
    before the piece may end; the pieces are then joined by their best ends.
    The result is exact, and a very long sequence takes no more steps than
    its number of pieces.
    """
    n, states = scores.shape
    out = np.zeros(n, np.int8)
    lengths = np.asarray(lengths)[np.asarray(lengths) > 0]
    if not n:
        return out
    scores, change = scores.astype(np.float32), change.astype(np.float32)
    counts = -(-lengths // PIECE)
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(lengths) - lengths, counts) + order * PIECE
    sizes = np.minimum(np.repeat(lengths, counts) - order * PIECE, PIECE)

    longest = np.argsort(-sizes, kind="stable")
    begin, size = starts[longest], sizes[longest]
    running = np.searchsorted(-size, -np.arange(size[0]), side="left")  # pieces longer than t
    back = np.zeros((n, states, states), np.int8)  # by state before the piece, own state
    value = np.where(order[longest, None, None] > 0, change, 0) + scores[begin][:, None]
    end = np.empty_like(value)
    for t in range(1, size[0]):
        k = running[t]
        end[k:len(value)] = value[k:]
        value, at = value[:k], begin[:k] + t
        best, source = value[:, :, :1] + change[0], np.zeros(value.shape, np.int8)
        for s in range(1, states):
            offer = value[:, :, s:s + 1] + change[s]
            source[offer > best] = s
            np.maximum(best, offer, out=best)
        back[at] = source
        value = best + scores[at][:, None]
    end[:len(value)] = value
    ends = np.empty_like(end)
    ends[longest] = end

    # Join the pieces of each sequence from left to right, then read them back.
    by_order = [np.flatnonzero(order == p) for p in range(order.max() + 1)]
    total = np.zeros((len(order), states), np.float32)
    entry = np.zeros((len(order), states), np.int8)
    total[by_order[0]] = ends[by_order[0], 0]
    for at in by_order[1:]:
        whole = total[at - 1][:, :, None] + ends[at]
        entry[at], total[at] = whole.argmax(1), whole.max(1)
        total[at] -= total[at].max(1, keepdims=True)
    last, before = total.argmax(1), np.zeros(len(order), np.intp)
    for at in by_order[:0:-1]:
        before[at] = entry[at, last[at]]
        last[at - 1] = before[at]

    state, before = last[longest].copy(), before[longest]
    for t in range(size[0] - 1, -1, -1):
        k = running[t]
        at = begin[:k] + t
        out[at] = state[:k]
        if t:
            state[:k] = back[at, before[:k], state[:k]]
    return out
