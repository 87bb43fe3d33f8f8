"""Deterministic automata over bytes, compiled from regular expressions.

The expressions know characters, ``[...]`` classes with ranges, ``\\`` before a
literal character, groups, ``(?i:...)`` for either case, ``|``, and the
repeats ``? * + {m,}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Node = tuple  # ("set", bytes) | ("cat", *nodes) | ("alt", *nodes) | ("star", node)


def parse(pattern: str, fold: bool = False) -> Node:
    at = 0

    def char() -> int:
        nonlocal at
        at += 2 if pattern[at] == "\\" else 1
        return ord(pattern[at - 1])

    def one(codes: set[int], fold: bool) -> Node:
        both = {ord(c) for b in codes for c in (chr(b).lower(), chr(b).upper())}
        return "set", frozenset(both if fold else codes)

    def atom(fold: bool) -> Node:
        nonlocal at
        if pattern[at] == "(":
            inner = pattern.startswith("(?i:", at)
            at += 4 if inner else 1
            node = choice(fold or inner)
            at += 1
            return node
        if pattern[at] != "[":
            return one({char()}, fold)
        at, codes = at + 1, set()
        while pattern[at] != "]":
            low = high = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = char()
            codes |= set(range(low, high + 1))
        at += 1
        return one(codes, fold)

    def choice(fold: bool) -> Node:
        nonlocal at
        options: list[list[Node]] = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
                continue
            node = atom(fold)
            repeat = pattern[at] if at < len(pattern) else ""
            if repeat == "{":
                end = pattern.index(",}", at)
                node, at = ("cat", *[node] * int(pattern[at + 1:end]), ("star", node)), end + 2
            elif repeat and repeat in "?*+":
                at += 1
                node = {"?": ("alt", node, ("cat",)), "*": ("star", node), "+": ("cat", node, ("star", node))}[repeat]
            options[-1].append(node)
        return "alt", *(("cat", *o) for o in options)

    return choice(fold)


def backwards(node: Node) -> Node:
    if node[0] == "set":
        return node
    parts = [backwards(n) for n in node[1:]]
    return node[0], *(reversed(parts) if node[0] == "cat" else parts)


@dataclass
class Automaton:
    """``moves[state * width + kind[byte]]`` is the next state, ``accepts``
    tells which of the sets in ``accepted`` holds the rules that match there, 0
    for none; state 0 is the start."""

    moves: np.ndarray
    kind: bytes
    width: int
    accepts: np.ndarray
    dead: int  # the state that nothing leads out of, or -1
    accepted: list[tuple[int, ...]]

    def longest(self, data: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``, or -1."""
        state, end = 0, at if self.accepts[0] else -1
        for i in range(at, len(data)):
            state = self.moves[state * self.width + self.kind[data[i]]]
            if state == self.dead:
                break
            if self.accepts[state]:
                end = i + 1
        return end


def compile_rules(rules: list[Node], anywhere: bool) -> Automaton:
    """One minimal automaton for all rules.  With ``anywhere`` a match may
    start at any byte."""
    steps: list[list[tuple[frozenset, int]]] = []
    free: list[list[int]] = []

    def state() -> int:
        steps.append([])
        free.append([])
        return len(steps) - 1

    def build(node: Node, start: int) -> int:
        if node[0] == "cat":
            for part in node[1:]:
                start = build(part, start)
            return start
        end = state()
        if node[0] == "set":
            steps[start].append((node[1], end))
        elif node[0] == "alt":
            for part in node[1:]:
                free[build(part, start)].append(end)
        else:
            free[start].append(end)
            free[build(node[1], end)].append(end)
        return end

    def closure(states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in free[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return frozenset(found)

    starts = [state() for _ in rules]
    ends = [build(rule, start) for rule, start in zip(rules, starts)]
    sets = sorted({codes for moves in steps for codes, _ in moves}, key=sorted)
    alike: dict[tuple, int] = {}
    kind = bytes(alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256))
    samples = [kind.index(k) for k in range(len(alike))]

    reach = [closure([s]) for s in range(len(steps))]
    moves_of = [[frozenset().union(*[reach[t] for codes, t in moves if byte in codes]) for byte in samples] for moves in steps]
    first = closure(starts)
    number, todo, table = {first: 0}, [first], []
    for current in todo:  # subset construction
        row = []
        moving = [moves_of[s] for s in current if steps[s]]
        for byte in range(len(samples)):
            reached = frozenset().union(*[moves[byte] for moves in moving])
            reached = reached | first if anywhere else reached
            if reached not in number:
                number[reached] = len(number)
                todo.append(reached)
            row.append(number[reached])
        table.append(row)
    moves = np.array(table)
    # States that accept for the same rules get the same number, 0 for none.
    accepted = {(): 0}
    accepts = np.array([accepted.setdefault(tuple(i for i, end in enumerate(ends) if end in s), len(accepted)) for s in todo])

    block, blocks = np.unique(accepts, return_inverse=True)[1], 0
    while block.max() + 1 != blocks:  # minimisation: split until all members of a block move alike
        blocks = block.max() + 1
        block = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
    block = np.where(block == block[0], 0, np.where(block == 0, block[0], block))
    member = np.unique(block, return_index=True)[1]
    small, accepts = block[moves[member]], accepts[member]
    stuck = np.flatnonzero((small == np.arange(len(small))[:, None]).all(1) & (accepts == 0))
    return Automaton(small.ravel().astype(np.int32), kind, len(samples), accepts.astype(np.int32),
                     int(stuck[0]) if len(stuck) else -1, list(accepted))
