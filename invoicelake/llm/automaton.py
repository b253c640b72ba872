"""Regular expressions as one deterministic automaton that looks for all of them in one pass over a text.

:func:`compile_rules` takes a few plain constructs: characters, escapes, classes
in brackets, groups, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``.  Each rule becomes a
graph of character steps; the subset construction turns all graphs
into one automaton over bytes, and states that behave alike are merged.  The result is
a pair of arrays: the next state for each state and byte class, and the rules found
in each state.

The automaton reads a text from its end.  So it finds where matches begin, which
is what leftmost matches are chosen by.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from operator import getitem, itemgetter
from typing import NamedTuple

import numpy as np

_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Automaton(NamedTuple):
    """``step[state, byte_class[byte]]`` is the next state, ``found[state]`` has a bit per rule; state 0 begins."""

    byte_class: bytes
    step: np.ndarray
    found: np.ndarray

    def rows(self) -> list:
        """The first of a set of linked lists: ``row[class]`` is the next row, ``row[-1]`` the state's number in ``found``."""
        rows: list[list] = [[] for _ in self.found]
        for k, (row, steps) in enumerate(zip(rows, self.step.tolist(), strict=True)):
            row.extend(rows[j] for j in steps)
            row.append(k)
        return rows[0]


def match_starts(machine: Automaton, first_row: list, text: bytes) -> np.ndarray:
    """For each byte of ``text`` the bits of the rules that have a match beginning there."""
    steps = accumulate(text.translate(machine.byte_class)[::-1], getitem, initial=first_row)
    states = np.fromiter(map(itemgetter(-1), steps), np.int32, len(text) + 1)
    return machine.found[states[:0:-1]]


class _Graph:
    """Steps between places: on a set of bytes, or free."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def place(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def reached(self, places: Iterable[int]) -> frozenset[int]:
        found, waiting = set(places), list(places)
        while waiting:
            for k in self.free[waiting.pop()]:
                if k not in found:
                    found.add(k)
                    waiting.append(k)
        return frozenset(found)


def _parse(pattern: str, any_case: bool) -> tuple:
    """The pattern as nested tuples: ("bytes", set), ("row", parts), ("either", parts), ("repeat", part, least, most)."""
    at = 0

    def character() -> int:
        nonlocal at
        if pattern[at] == "\\":
            at += 1
            if pattern[at] == "x":
                at += 3
                return int(pattern[at - 2 : at], 16)
        at += 1
        return ord(pattern[at - 1])

    def members() -> frozenset[int]:
        nonlocal at
        at += 1
        inverted = pattern[at] == "^"
        at += inverted
        found: set[int] = set()
        while pattern[at] != "]":
            low = high = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = character()
            found |= set(range(low, high + 1))
        at += 1
        return frozenset(range(256)) - found if inverted else frozenset(found)

    def either() -> tuple:
        nonlocal at
        parts = [row()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(row())
        return ("either", parts)

    def row() -> tuple:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                part = either()
                at += 1
            elif pattern[at] == "[":
                part = ("bytes", members())
            else:
                code = character()
                both = {code, ord(chr(code).swapcase())} if any_case and code < 128 else {code}
                part = ("bytes", frozenset(both))
            if at < len(pattern) and pattern[at] in _QUANTIFIERS:
                part = ("repeat", part, *_QUANTIFIERS[pattern[at]])
                at += 1
            elif at < len(pattern) and pattern[at] == "{":
                end = pattern.index("}", at)
                least, _, most = pattern[at + 1 : end].partition(",")
                part = ("repeat", part, int(least), int(most) if most else None if "," in pattern[at:end] else int(least))
                at = end + 1
            parts.append(part)
        return ("row", parts)

    tree = either()
    if at != len(pattern):
        raise ValueError(f"unexpected {pattern[at]!r} at {at} in {pattern!r}")
    return tree


def _draw(graph: _Graph, tree: tuple, start: int) -> int:
    """Add a pattern's steps, last character first, from ``start`` on; returns the place where it ends."""
    kind = tree[0]
    if kind == "bytes":
        end = graph.place()
        graph.steps[start].append((tree[1], end))
        return end
    if kind == "row":
        for part in reversed(tree[1]):
            start = _draw(graph, part, start)
        return start
    end = graph.place()
    if kind == "either":
        for part in tree[1]:
            graph.free[_draw(graph, part, start)].append(end)
        return end
    _, part, least, most = tree
    for _ in range(least):
        start = _draw(graph, part, start)
    if most is None:
        again = graph.place()
        graph.free[start].append(again)
        graph.free[_draw(graph, part, again)].append(again)
        graph.free[again].append(end)
    else:
        graph.free[start].append(end)
        for _ in range(most - least):
            start = _draw(graph, part, start)
            graph.free[start].append(end)
    return end


def compile_rules(rules: Sequence[tuple[str, bool]]) -> Automaton:
    """One automaton for all ``rules`` (pattern, letters in either case)."""
    graph = _Graph()
    start = graph.place()
    ends = {_draw(graph, _parse(pattern, any_case), start): k for k, (pattern, any_case) in enumerate(rules)}

    # Bytes that no rule tells apart share a class.
    sets = sorted({s for steps in graph.steps for s, _ in steps}, key=sorted)
    marks = np.array([[b in s for s in sets] for b in range(256)])
    _, samples, byte_class = np.unique(marks, axis=0, return_index=True, return_inverse=True)

    begin = graph.reached([start])
    numbers, todo, step, found = {begin: 0}, [begin], [], []
    while len(step) < len(todo):
        places = todo[len(step)]
        found.append(sum(1 << k for end, k in ends.items() if end in places))
        steps = [s for p in places for s in graph.steps[p]]
        row = []
        for sample in samples.tolist():
            # A match may end at every byte, so the begin is always among the places.
            reached = graph.reached([to for on, to in steps if sample in on]) | begin
            if reached not in numbers:
                numbers[reached] = len(todo)
                todo.append(reached)
            row.append(numbers[reached])
        step.append(row)
    return _smallest(Automaton(byte_class.ravel().astype(np.uint8).tobytes(), np.array(step), np.array(found)))


def _smallest(machine: Automaton) -> Automaton:
    """Merge states until any two left differ in what they find now or after some text."""
    _, group = np.unique(machine.found, return_inverse=True)
    while True:
        _, first, finer = np.unique(
            np.column_stack([group, group[machine.step]]), axis=0, return_index=True, return_inverse=True
        )
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(first)  # the first state stays first
    number = np.argsort(order)
    kept = first[order]
    return Automaton(machine.byte_class, number[finer][machine.step[kept]], machine.found[kept])
