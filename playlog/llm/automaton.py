"""One deterministic automaton for several regular expressions, scanned byte by byte.

The expressions become a nondeterministic automaton, subset construction makes it
deterministic and partition refinement merges equivalent states.  The result is a row of
256 next states for each state, and for each state the expressions that end there.
"""

from __future__ import annotations

from collections import defaultdict
from re import _parser as parser


class _Graph:
    """A nondeterministic automaton: steps by byte set, and free moves."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items, start: int, fold: bool, backwards: bool) -> int:
        """Adds a parsed expression behind `start` and returns the state at its end."""
        for op, value in reversed(list(items)) if backwards else items:
            name = str(op)
            if name in ("LITERAL", "IN"):
                end = self.state()
                self.steps[start].append((_byte_set(name, value, fold), end))
                start = end
            elif name == "SUBPATTERN":
                start = self.add(value[3], start, fold, backwards)
            elif name == "BRANCH":
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, start, fold, backwards)].append(end)
                start = end
            elif name == "MAX_REPEAT":
                least, most, part = value
                for _ in range(least):
                    start = self.add(part, start, fold, backwards)
                if most == parser.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(part, loop, fold, backwards)].append(loop)
                    start = loop
                else:
                    ends = [start]
                    for _ in range(most - least):
                        ends.append(start := self.add(part, start, fold, backwards))
                    for end in ends[:-1]:
                        self.free[end].append(start)
            else:
                raise ValueError(f"{name.lower()} is not supported in a scanned expression")
        return start

    def reach(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in found:
                    found.add(other)
                    todo.append(other)
        return frozenset(found)


def _byte_set(name: str, value, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    for op, v in [(parser.LITERAL, value)] if name == "LITERAL" else value:
        if str(op) == "LITERAL":
            found.add(v)
        elif str(op) == "RANGE":
            found.update(range(v[0], v[1] + 1))
        else:
            raise ValueError(f"{str(op).lower()} is not supported in a scanned set")
    if fold:
        found |= {ord(c) for b in found if b < 128 and chr(b).isalpha() for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class Automaton:
    """`rows[state][byte]` is the next state; `ends[state]` the numbers of the expressions that match up to there.

    States below `quiet` end nothing.  State `start` is the first one.
    """

    def __init__(self, expressions: list[tuple[str, bool]], *, anywhere: bool, backwards: bool = False) -> None:
        graph = _Graph()
        first = graph.state()
        final = {}
        for number, (pattern, fold) in enumerate(expressions):
            begin = graph.state()
            graph.free[first].append(begin)
            final[graph.add(parser.parse(pattern), begin, fold, backwards)] = number
        rows, ends = _subsets(graph, first, final, anywhere)
        self._merge(rows, ends)

    def _merge(self, rows: list[list[int]], ends: list[tuple[int, ...]]) -> None:
        group = ends
        count = 0
        while len(set(group)) != count:
            count = len(set(group))
            group = [(group[s], *(group[t] for t in row)) for s, row in enumerate(rows)]
            numbers = {key: n for n, key in enumerate(dict.fromkeys(group))}
            group = [numbers[key] for key in group]
        members = {}
        for state, g in enumerate(group):
            members.setdefault(g, state)
        order = sorted(members, key=lambda g: bool(ends[members[g]]))
        new = {g: n for n, g in enumerate(order)}
        self.rows = [[new[group[t]] for t in rows[members[g]]] for g in order]
        self.ends = [ends[members[g]] for g in order]
        self.quiet = sum(not e for e in self.ends)
        self.start = new[group[0]]


def _subsets(graph: _Graph, first: int, final: dict[int, int], anywhere: bool):
    """Deterministic rows and ends; with `anywhere` a match may begin at any byte."""
    begin = graph.reach({first})
    numbers, todo, rows, ends = {begin: 0}, [begin], [], []
    for states in todo:
        ends.append(tuple(sorted(final[s] for s in states if s in final)))
        targets: dict[int, set[int]] = defaultdict(set)
        for s in states:
            for byte_set, target in graph.steps[s]:
                for b in byte_set:
                    targets[b].add(target)
        row, known = [], {}
        for b in range(256):
            key = frozenset(targets.get(b, ()))
            if key not in known:
                after = graph.reach(set(key) | ({first} if anywhere else set()))
                if after not in numbers:
                    numbers[after] = len(todo)
                    todo.append(after)
                known[key] = numbers[after]
            row.append(known[key])
        rows.append(row)
    return rows, ends
