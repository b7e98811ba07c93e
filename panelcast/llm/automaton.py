"""Deterministic automata over bytes, compiled from regular expressions.

Expressions may hold literal ASCII characters, escapes such as ``\\x20`` and
``\\.``, classes in brackets, groups, ``(?i:...)``, ``|`` and the repeats ``?``,
``*``, ``+``, ``{n}``, ``{n,}`` and ``{n,m}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Node = tuple


class _Reader:
    """Reads an expression into nested nodes: ``("byte", set)``, ``("all", parts)``, ``("any", parts)``, ``("repeat", part, least, most)``."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def _peek(self, text: str) -> bool:
        return self.pattern.startswith(text, self.at)

    def _take(self, text: str) -> bool:
        found = self._peek(text)
        self.at += len(text) * found
        return found

    def _until(self, end: str) -> str:
        start, self.at = self.at, self.pattern.index(end, self.at) + len(end)
        return self.pattern[start : self.at - len(end)]

    def _character(self) -> int:
        if self._take("\\x"):
            self.at += 2
            return int(self.pattern[self.at - 2 : self.at], 16)
        self._take("\\")
        self.at += 1
        return ord(self.pattern[self.at - 1])

    def choice(self, any_case: bool = False) -> Node:
        parts = [self._sequence(any_case)]
        while self._take("|"):
            parts.append(self._sequence(any_case))
        return ("any", parts)

    def _sequence(self, any_case: bool) -> Node:
        parts = []
        while self.at < len(self.pattern) and not self._peek("|") and not self._peek(")"):
            parts.append(self._repeated(self._single(any_case)))
        return ("all", parts)

    def _single(self, any_case: bool) -> Node:
        if self._take("("):
            inner = self.choice(self._take("?i:") or any_case)
            if not self._take(")"):
                raise ValueError(f"open group in {self.pattern!r}")
            return inner
        chosen: set[int] = set()
        if self._take("["):
            while not self._take("]"):
                first = self._character()
                ranged = self._peek("-") and not self._peek("-]") and self._take("-")
                chosen.update(range(first, (self._character() if ranged else first) + 1))
        else:
            chosen.add(self._character())
        if any_case:
            chosen |= {ord(other) for b in chosen for other in (chr(b).lower(), chr(b).upper())}
        return ("byte", frozenset(chosen))

    def _repeated(self, part: Node) -> Node:
        if self._take("{"):
            least, comma, most = self._until("}").partition(",")
            return ("repeat", part, int(least), int(most) if most else None if comma else int(least))
        for sign, least, most in (("?", 0, 1), ("*", 0, None), ("+", 1, None)):
            if self._take(sign):
                return ("repeat", part, least, most)
        return part


class _Graph:
    """States with free moves and moves by one byte; it may be in several states at once."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def _state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: Node, start: int, backwards: bool) -> int:
        """Add what ``node`` matches after ``start`` and return the state behind it."""
        kind, what = node[:2]
        if kind == "byte":
            here, end = self._state(), self._state()
            self.free[start].append(here)
            self.moves[here] = (what, end)
        elif kind == "all":
            end = start
            for part in reversed(what) if backwards else what:
                end = self.add(part, end, backwards)
        elif kind == "any":
            end = self._state()
            for part in what:
                self.free[self.add(part, start, backwards)].append(end)
        else:
            _, part, least, most = node
            end = start
            for _ in range(least):
                end = self.add(part, end, backwards)
            if most is None:
                again = self._state()
                self.free[end].append(again)
                self.free[self.add(part, again, backwards)].append(again)
                return again
            last = self._state()
            for _ in range(most - least):
                self.free[end].append(last)
                end = self.add(part, end, backwards)
            self.free[end].append(last)
            end = last
        return end

    def reached(self, states: set[int]) -> frozenset[int]:
        seen, new = set(states), list(states)
        while new:
            fresh = set(self.free[new.pop()]) - seen
            seen |= fresh
            new.extend(fresh)
        return frozenset(seen)


def _smallest(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no further bytes can tell apart; state 0 stays the first one."""
    block, count = np.unique(found, return_inverse=True)[1], 0
    while block.max() + 1 > count:
        count = block.max() + 1
        block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    first = np.unique(block, return_index=True)[1]
    # The start comes first, and states that complete a pattern last, so that one comparison finds them.
    order = np.argsort(np.where(found[first] > 0, 2, np.where(block[first] == block[0], 0, 1)), kind="stable")
    place = np.argsort(order)
    return place[block[table[first[order]]]], found[first[order]]


@dataclass(frozen=True)
class Automaton:
    """``table[state + kinds[byte]]`` is the next state; from state ``complete`` on, ``rules`` tells which expressions are complete."""

    kinds: bytes
    table: list[int]
    complete: int
    rules: dict[int, tuple[int, ...]]
    stuck: int


def compile_rules(patterns: list[str], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all patterns, by subset construction and minimisation.

    With ``anywhere``, a match may begin at every byte.  With ``backwards``, it
    reads texts from their end.  No pattern may match an empty text.
    """
    graph = _Graph()
    start = graph._state()
    ends = [graph.add(_Reader(pattern).choice(), start, backwards) for pattern in patterns]
    first = graph.reached({start})
    if first & set(ends):
        raise ValueError("a pattern that matches an empty text has no place in a scan")
    sets = sorted({move[0] for move in graph.moves if move}, key=sorted)
    kind_of: dict[tuple[bool, ...], int] = {}
    kinds = bytes(kind_of.setdefault(tuple(b in s for s in sets), len(kind_of)) for b in range(256))
    samples = [kinds.index(kind) for kind in range(len(kind_of))]

    states, table = {first: 0}, []
    waiting = [first]
    for state in waiting:
        moves = [graph.moves[s] for s in state if graph.moves[s]]
        row = []
        for byte in samples:
            following = graph.reached({to for chosen, to in moves if byte in chosen}) | (first if anywhere else frozenset())
            if following not in states:
                states[following] = len(states)
                waiting.append(following)
            row.append(states[following])
        table.append(row)
    found = np.array([sum(1 << i for i, end in enumerate(ends) if end in state) for state in waiting], np.int64)
    small, found = _smallest(np.array(table), found)
    width = len(samples)
    stuck = [i for i in range(len(small)) if not found[i] and (small[i] == i).all()]
    return Automaton(
        kinds,
        (small * width).reshape(-1).tolist(),
        int((found == 0).sum()) * width,
        {i * width: tuple(r for r in range(len(patterns)) if found[i] >> r & 1) for i in np.flatnonzero(found).tolist()},
        stuck[0] * width if stuck else -1,
    )
