"""A minimal acyclic transducer from frequent words to their token ids.

Words that share their ends share states.  An arc adds a number to the word's,
so that a path spells a word and sums up to its place among all words, where
its ids stand.  The compiled form is one array of 32-bit integers, which
processes of a machine map into memory and share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

PARTS = ("keys", "targets", "numbers", "final", "starts", "ids")


def compile_lexicon(entries: dict[bytes, Sequence[int]]) -> bytes:
    """The transducer of ``entries``, which lead from words to ids.

    States are numbered from the ends of words on, so equal ends get the same
    state at once and the result is minimal."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    below: list[int] = []

    def state(first: int, last: int, depth: int) -> int:
        """The state that the words from ``first`` to before ``last``, alike up to ``depth``, go on from."""
        final = first < last and len(words[first]) == depth
        first += final
        arcs = []
        while first < last:
            end, byte = first + 1, words[first][depth]
            while end < last and words[end][depth] == byte:
                end += 1
            arcs.append((byte, state(first, end, depth + 1)))
            first = end
        found = states.setdefault((final, *arcs), len(states))
        if found == len(below):
            below.append(final + sum(below[target] for _, target in arcs))
        return found

    root = state(0, len(words), 0)
    arcs = []
    for (final, *own), source in states.items():
        number = int(final)
        for byte, target in own:
            arcs.append((source << 8 | byte, target, number))
            number += below[target]
    keys, targets, numbers = zip(*sorted(arcs)) if arcs else ((), (), ())
    lengths = [len(entries[w]) for w in words]
    parts = [keys, targets, numbers, [final for final, *_ in states], np.cumsum([0, *lengths]), [i for w in words for i in entries[w]]]
    return b"".join(np.array(p, "<i4").tobytes() for p in [[root, *map(len, parts)], *parts])


class Lexicon:
    """Looks many words up at once in a compiled transducer."""

    def __init__(self, compiled: np.ndarray):
        self.root, *lengths = compiled[:len(PARTS) + 1].tolist()
        ends = np.cumsum([len(PARTS) + 1, *lengths])
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = (
            compiled[start:end] for start, end in zip(ends, ends[1:]))

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, "<i4", "r"))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those that the lexicon lacks."""
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        going = np.arange(len(words)) if len(self.keys) else np.arange(0)
        if not len(self.keys):
            number[lengths > 0] = -1
        for depth in range(int(lengths.max(initial=0))):
            going = going[lengths[going] > depth]
            if not len(going):
                break
            key = state[going] << 8 | letters[starts[going] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            number[going[~known]] = -1
            going, arc = going[known], arc[known]
            number[going] += self.numbers[arc]
            state[going] = self.targets[arc]
        return np.where((number >= 0) & (self.final[state] == 1), number, -1)
