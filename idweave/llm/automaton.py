"""One deterministic automaton for many byte patterns.

Patterns are parsed into a nondeterministic automaton, made deterministic by
subset construction and minimised by refining a partition of its states.
Supported: literals, ``\\xHH`` and other escapes, classes, groups with ``|``,
and ``?``, ``*``, ``+``, ``{n}``.
"""

from __future__ import annotations

import numpy as np

ANY = frozenset(range(256))


class _Parser:
    """Reads one pattern and adds its states to a shared list of (byte set, target) and empty moves."""

    def __init__(self, pattern: str, moves: list[list[tuple[frozenset[int], int]]], empty: list[list[int]]) -> None:
        self.rest, self.moves, self.empty = list(pattern), moves, empty

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def choice(self, start: int) -> int:
        end = self.state()
        while True:
            self.empty[self.sequence(start)].append(end)
            if not self.rest or self.rest[0] != "|":
                return end
            self.rest.pop(0)

    def sequence(self, start: int) -> int:
        at = self.state()
        self.empty[start].append(at)
        while self.rest and self.rest[0] not in "|)":
            held = list(self.rest)
            after = self.atom(at)
            sign = self.rest[0] if self.rest else ""
            if sign in ("?", "*", "+"):
                self.rest.pop(0)
                out = self.state()
                self.empty[after].append(out)
                if sign != "+":
                    self.empty[at].append(out)
                if sign != "?":
                    self.empty[after].append(at)
                after = out
            elif sign == "{":
                close = self.rest.index("}")
                times, tail = int("".join(self.rest[1:close])), self.rest[close + 1:]
                for _ in range(times - 1):
                    self.rest = list(held)
                    after = self.atom(after)
                self.rest = tail
            at = after
        return at

    def atom(self, start: int) -> int:
        sign = self.rest.pop(0)
        if sign == "(":
            end = self.choice(start)
            self.rest.pop(0)
            return end
        end = self.state()
        self.moves[start].append((self.byte_class() if sign == "[" else frozenset([self.byte(sign)]), end))
        return end

    def byte(self, sign: str) -> int:
        if sign != "\\":
            return ord(sign)
        sign = self.rest.pop(0)
        if sign != "x":
            return ord({"n": "\n", "t": "\t", "r": "\r"}.get(sign, sign))
        return int(self.rest.pop(0) + self.rest.pop(0), 16)

    def byte_class(self) -> frozenset[int]:
        negated, found = self.rest[0] == "^", set()
        if negated:
            self.rest.pop(0)
        while self.rest[0] != "]":
            low = high = self.byte(self.rest.pop(0))
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.pop(0)
                high = self.byte(self.rest.pop(0))
            found.update(range(low, high + 1))
        self.rest.pop(0)
        return frozenset(ANY - found if negated else found)


def compile_patterns(patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (state x byte) and, per state, a bit mask of the patterns that end there.  State 0 is the start.

    The automaton searches: a pattern is found wherever it begins.
    """
    moves: list[list[tuple[frozenset[int], int]]] = []
    empty: list[list[int]] = []
    starts, ends = [], {}
    for k, pattern in enumerate(patterns):
        parser = _Parser(pattern, moves, empty)
        starts.append(parser.state())
        ends[parser.choice(starts[-1])] = 1 << k

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = [t for t in empty[todo.pop()] if t not in seen]
            seen.update(new)
            todo += new
        return frozenset(s for s in seen if moves[s] or s in ends)

    # Bytes that no pattern tells apart share a column.
    sets = list(dict.fromkeys(bytes_ for row in moves for bytes_, _ in row))
    kinds: dict[tuple[bool, ...], int] = {}
    kind_of = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    example = [int(np.flatnonzero(kind_of == k)[0]) for k in range(len(kinds))]
    reach = [[closed({t for bytes_, t in row if b in bytes_}) for b in example] for row in moves]
    start = closed(set(starts))
    number, order, table = {start: 0}, [start], []
    for subset in order:
        row = []
        for k in range(len(example)):
            target = start.union(*(reach[s][k] for s in subset))
            if target not in number:
                number[target] = len(order)
                order.append(target)
            row.append(number[target])
        table.append(row)
    found = np.array([sum({ends[s] for s in subset if s in ends}) for subset in order])
    return _minimised(np.array(table), found, kind_of)


def _minimised(table: np.ndarray, found: np.ndarray, kind_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart."""
    part = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == part.max():
            break
        part = finer
    _, first = np.unique(part, return_index=True)
    order = np.argsort(first, kind="stable")  # the start state stays number 0
    place = np.empty(len(first), int)
    place[order] = np.arange(len(first))
    keep = first[order]
    return place[part[table[keep]]][:, kind_of], found[keep]
