"""An n-gram language model as an automaton: n-grams are states, and failure arcs lead to shorter contexts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ROOT = 0
DISCOUNT = 0.5


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in the ascending ``keys``; -1 if it doesn't.

    Each value is sought once and in ascending order, which is several times faster in long ``keys``.
    """
    if not len(keys):
        return np.full(len(wanted), -1)
    distinct, which = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.where(keys[at] == distinct, at, -1)[which]


@dataclass
class Automaton:
    words: np.ndarray  # hashes in ascending order; a word's number is its place
    grams: np.ndarray  # keys of all longer n-grams, in ascending order
    word_logs: np.ndarray  # log10(count + 1)
    unit: float  # log10 of the denominator that single words share
    arcs: np.ndarray  # state << 32 | word, in ascending order
    targets: np.ndarray
    logs: np.ndarray
    fails: np.ndarray  # per state the state without its first word
    weights: np.ndarray  # per state the log10 weight of its failure arc
    order: int

    @classmethod
    def of(cls, levels: list[pa.Table], unit: float, end: int) -> Automaton:
        """From a table for the n-grams of each length: key, context, suffix, single, log and weight.

        The context and the suffix of each n-gram are in the table before; ``end`` is the hash that ends a text.
        """
        column = lambda table, name: table[name].to_numpy()
        levels = [table.take(np.argsort(column(table, "key").view(np.uint64))) for table in levels]
        keys = [column(table, "key").view(np.uint64) for table in levels]
        order, final = len(levels), int(find(keys[0], np.array([end], np.uint64))[0])
        base = np.cumsum([0, 1, *map(len, keys)])  # first state of each length; states of the last stay unused
        word = np.arange(len(keys[0]))
        arcs, targets = [word], [np.where(word == final, ROOT, base[1] + word)]
        fails = [np.zeros(1 + len(word), np.int64)]
        for n in range(2, order + 1):
            prefix, suffix = (find(keys[n - 2], column(levels[n - 1], name).view(np.uint64)) for name in ("context", "suffix"))
            word = word[suffix]
            arcs.append((base[n - 1] + prefix) << 32 | word)
            targets.append(np.where(word == final, ROOT, base[n] + np.arange(len(word)) if n < order else base[n - 1] + suffix))
            fails.append(base[n - 1] + suffix)
        arcs, targets, logs = map(np.concatenate, (arcs, targets, [column(table, "log") for table in levels]))
        by = np.argsort(arcs)
        weights = np.concatenate([np.zeros(1), *(column(table, "weight") for table in levels)])
        grams = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys[1:]]))
        return cls(keys[0], grams, column(levels[0], "single"), unit, arcs[by], targets[by], logs[by], np.concatenate(fails), weights, order)

    def walk(self, words: np.ndarray, lane: int = 8) -> np.ndarray:
        """The log10 probability of each token, without the word's own part for words that have no number (-1).

        The tokens run from left to right.  A state depends on the last ``order`` - 1 tokens alone, so lanes of the text run side
        by side, each from that many tokens before its first.
        """
        before, lanes = self.order - 1, -(-len(words) // lane)
        padded = np.full(before + lanes * lane, -1)
        padded[before : before + len(words)] = words
        out, state = np.zeros((lane, lanes)), np.zeros(lanes, np.int64)
        for k in range(-before, lane):
            word = padded[np.arange(lanes) * lane + k + before]
            log, state = self.step(state, word)
            if k >= 0:
                out[k] = log
        return out.T.ravel()[: len(words)]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the arc of each word, after as many failure arcs as it takes.

        The root comes first and has an arc for every word, so there a word's number is its arc's place.
        """
        log, state, open_ = np.zeros(len(state)), state.copy(), np.arange(len(state))
        while len(open_):
            arc, at = word[open_], state[open_]
            deeper = np.flatnonzero((at != ROOT) & (arc >= 0))
            arc[deeper] = find(self.arcs, (at[deeper] << 32) | arc[deeper])
            hit = arc >= 0
            log[open_[hit]] += self.logs[arc[hit]]
            state[open_[hit]] = self.targets[arc[hit]]
            open_ = open_[~hit]
            open_ = open_[state[open_] != ROOT]
            log[open_] += self.weights[state[open_]]
            state[open_] = self.fails[state[open_]]
        return log, state
