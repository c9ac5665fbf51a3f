"""A minimal acyclic transducer from words to token ids, as flat arrays.

Words that share a beginning share its path, and words that share an ending
share its states, so the automaton stays small. Every edge carries how many
words are passed over by taking it; these numbers add up to the word's index,
which points at its ids. All arrays lie in one file of 32-bit integers that
workers map into memory and search for many words at a time.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Flat arrays for non-empty words and their ids."""
    words = sorted(entries)
    # A state is [final, {byte: state}]; equal finished states become one.
    root: list = [False, {}]
    finished: dict[tuple, list] = {}
    path: list[tuple[list, int, list]] = []
    last = b""

    def finish(depth: int) -> None:
        while len(path) > depth:
            parent, byte, state = path.pop()
            key = (state[0], *((b, id(s)) for b, s in state[1].items()))
            parent[1][byte] = finished.setdefault(key, state)

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        finish(common)
        state = path[-1][2] if path else root
        for byte in word[common:]:
            following: list = [False, {}]
            state[1][byte] = following
            path.append((state, byte, following))
            state = following
        state[0] = True
        last = word
    finish(0)

    numbers, below = {id(root): 0}, {}
    stack, order = [root], []
    while stack:
        state = stack.pop()
        order.append(state)
        for following in state[1].values():
            if id(following) not in numbers:
                numbers[id(following)] = len(numbers)
                stack.append(following)

    def count(top: list) -> int:
        waiting = [top]
        while waiting:
            state = waiting[-1]
            missing = [s for s in state[1].values() if id(s) not in below]
            if missing:
                waiting.extend(missing)
                continue
            below[id(state)] = state[0] + sum(below[id(s)] for s in state[1].values())
            waiting.pop()
        return below[id(top)]

    count(root)
    edges = []
    for state in order:
        passed = int(state[0])
        for byte in sorted(state[1]):
            following = state[1][byte]
            edges.append((numbers[id(state)] << 8 | byte, numbers[id(following)], passed))
            passed += below[id(following)]
    edges.sort()
    final = np.zeros(len(order), dtype=np.int32)
    for state in order:
        final[numbers[id(state)]] = state[0]
    ids = [entries[word] for word in words]
    bounds = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    parts = [*np.array(edges, dtype=np.int32).reshape(-1, 3).T, final, bounds,
             np.array([x for own in ids for x in own], dtype=np.int32)]
    return np.concatenate([np.array([len(p) for p in parts], dtype=np.int32), *parts])


class Lexicon:
    """Searches the arrays of ``compile_lexicon``, which may be memory-mapped."""

    def __init__(self, arrays: np.ndarray) -> None:
        cuts = np.cumsum([6, *arrays[:6]])
        self.keys, self.targets, self.passed, self.final, self.bounds, self.ids = (
            arrays[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, None if unknown."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, index = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths > 0)
        known = lengths > 0
        depth = 0
        while len(alive):
            key = state[alive] << 8 | data[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            known[alive[~hit]] = False
            alive, edge = alive[hit], edge[hit]
            state[alive] = self.targets[edge]
            index[alive] += self.passed[edge]
            depth += 1
            alive = alive[lengths[alive] > depth]
        known &= self.final[state] > 0
        first, last = self.bounds[np.where(known, index, 0)], self.bounds[np.where(known, index, 0) + 1]
        return [self.ids[a:b].tobytes() if ok else None
                for ok, a, b in zip(known.tolist(), first.tolist(), last.tolist())]
