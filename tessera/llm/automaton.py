"""Many regular expressions as one minimal deterministic automaton.

``compile_rules`` parses a small dialect (literals, escapes, classes, groups,
alternatives and the repeats ``? * + {n} {n,}``), joins the rules in one
position automaton over bytes, makes it deterministic by subset construction
and merges equal states.  ``Automaton.hit_pieces`` scans a buffer: the buffer is cut
where no rule can be under way, and all pieces advance together, one byte per
step, so one pass of array lookups serves all rules and all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EVERY_BYTE = frozenset(range(256))


class _Parser:
    """Recursive descent to nested tuples: (kind, ...)."""

    def __init__(self, pattern: str):
        self.p, self.i = pattern, 0

    def peek(self) -> str:
        return self.p[self.i] if self.i < len(self.p) else ""

    def take(self) -> str:
        self.i += 1
        return self.p[self.i - 1]

    def alternatives(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("any", options)

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("all", parts)

    def atom(self):
        c = self.take()
        if c == "(":
            if self.p.startswith("?:", self.i):
                self.i += 2
            inner = self.alternatives()
            self.take()
            return inner
        if c == "[":
            return ("byte", self.char_class())
        return ("byte", frozenset({self.escaped() if c == "\\" else ord(c)}))

    def escaped(self) -> int:
        c = self.take()
        if c == "x":
            self.i += 2
            return int(self.p[self.i - 2:self.i], 16)
        return ord(c)

    def char_class(self) -> frozenset[int]:
        negated = self.peek() == "^"
        self.i += negated
        found: set[int] = set()
        while (c := self.take()) != "]":
            low = high = self.escaped() if c == "\\" else ord(c)
            if self.peek() == "-" and self.p[self.i + 1] != "]":
                self.take()
                c = self.take()
                high = self.escaped() if c == "\\" else ord(c)
            found.update(range(low, high + 1))
        return EVERY_BYTE - found if negated else frozenset(found)

    def repeated(self, atom):
        c = self.peek()
        if c in ("?", "*", "+") and c:
            self.take()
            return {"?": ("any", [atom, ("all", [])]), "*": ("many", atom), "+": ("all", [atom, ("many", atom)])}[c]
        if c == "{":
            end = self.p.index("}", self.i)
            low, comma, _ = self.p[self.i + 1:end].partition(",")
            self.i = end + 1
            return ("all", [atom] * int(low) + ([("many", atom)] if comma else []))
        return atom


class _Positions:
    """The position automaton of parsed rules: which bytes a position takes and what may follow it."""

    def __init__(self):
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []

    def add(self, node) -> tuple[bool, set[int], set[int]]:
        """(may be empty, first positions, last positions)"""
        kind, value = node
        if kind == "byte":
            self.bytes.append(value)
            self.follow.append(set())
            return False, {len(self.bytes) - 1}, {len(self.bytes) - 1}
        if kind == "many":
            _, first, last = self.add(value)
            for p in last:
                self.follow[p] |= first
            return True, first, last
        parts = [self.add(x) for x in value]
        if kind == "any":
            return (any(e for e, _, _ in parts), set().union(*(f for _, f, _ in parts)),
                    set().union(*(x for _, _, x in parts)))
        empty, first, last = True, set(), set()
        for e, f, x in parts:
            for p in last:
                self.follow[p] |= f
            first |= f if empty else set()
            last = last | x if e else set(x)
            empty &= e
        return empty, first, last


def _minimised(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no continuation tells apart; state 0 stays first."""
    label, count = accepts.astype(np.int64), 0
    while True:
        rows = np.column_stack([label, label[table]])
        _, first, label = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        label = label.ravel()
        if len(first) == count:
            break
        count = len(first)
    rank = np.empty(count, np.int64)
    rank[np.argsort(first)] = np.arange(count)
    label, first = rank[label], np.sort(first)
    return label[table[first]], accepts[first]


@dataclass(frozen=True)
class Automaton:
    """table: next state by state and byte class, flattened; the last state means that a rule has matched."""

    table: np.ndarray
    classes: np.ndarray
    n_classes: int
    hit: int
    breaks: np.ndarray

    def hit_pieces(self, text: np.ndarray, piece: int = 2048) -> list[tuple[int, int]]:
        """(start, end) of pieces of ``text`` in which some rule matches; no match crosses a piece's border."""
        if not len(text):
            return []
        ends = np.flatnonzero(self.breaks[text]) + 1
        at = np.searchsorted(ends, np.arange(piece, len(text), piece))
        starts = np.unique(np.concatenate([[0], ends[at[at < len(ends)]]]))
        starts = starts[starts < len(text)]
        stops = np.append(starts[1:], len(text))
        order = np.argsort(starts - stops, kind="stable")
        starts, stops = starts[order], stops[order]
        lengths = stops - starts
        symbols = self.classes[text]
        state = np.zeros(len(starts), np.int32)
        found = np.zeros(len(starts), bool)
        active = len(starts)
        for step in range(int(lengths[0])):
            while lengths[active - 1] <= step:
                active -= 1
            state = self.table[state[:active] + symbols[starts[:active] + step]]
            found[:active] |= state == self.hit
        return sorted(zip(starts[found].tolist(), stops[found].tolist(), strict=True))


def compile_rules(patterns: list[str]) -> Automaton:
    positions = _Positions()
    first, final = set(), set()
    for pattern in patterns:
        _, f, last = positions.add(_Parser(pattern).alternatives())
        first |= f
        final |= last
    # Bytes that all positions treat alike share a column.
    member = np.zeros((256, len(positions.bytes)), bool)
    for p, taken in enumerate(positions.bytes):
        member[list(taken), p] = True
    kinds, classes = np.unique(member, axis=0, return_inverse=True)
    classes = classes.ravel()
    takes = [frozenset(np.flatnonzero(row).tolist()) for row in kinds]
    start: frozenset[int] = frozenset()
    states, todo, rows = {start: 0}, [start], []
    while todo:
        current = todo.pop(0)
        open_ = set(first).union(*(positions.follow[p] for p in current))
        row = []
        for taken in takes:
            target = frozenset(open_ & taken)
            if target & final:
                row.append(-1)
                continue
            if target not in states:
                states[target] = len(states)
                todo.append(target)
            row.append(states[target])
        rows.append(row)
    table = np.array(rows)
    hit = len(table)
    table[table < 0] = hit
    idle = (table == 0).all(axis=0)
    table = np.vstack([table, np.where(idle, 0, hit)])
    table, accepts = _minimised(table, np.arange(hit + 1) == hit)
    hit = int(np.flatnonzero(accepts)[0])
    n = table.shape[1]
    return Automaton((table * n).astype(np.int32).ravel(), classes.astype(np.int32), n, hit * n, idle[classes])
