"""Compile several regular expressions into one minimal deterministic automaton over bytes.

Patterns are plain ASCII expressions built from literals, character sets, groups,
alternatives and repetition.  A pattern without an anchor is searched for everywhere: the
combined automaton of a scanner keeps every possible start alive.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as parser
from dataclasses import dataclass

import numpy as np


class _Fragments:
    """A nondeterministic automaton under construction: byte-set edges and free moves between states."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, items, at: int, any_case: bool) -> int:
        """Append the parsed ``items`` after state ``at`` and return the state they end in."""
        for op, value in reversed(list(items)) if self.backwards else items:
            if op is sre.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, any_case)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, any_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(inner, at, any_case)
                    self.free[at].append(end)
                    at = end
            elif op is sre.SUBPATTERN:
                _, on, off, inner = value
                at = self.add(inner, at, (any_case or bool(on & sre.SRE_FLAG_IGNORECASE)) and not off & sre.SRE_FLAG_IGNORECASE)
            elif op is sre.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, any_case)].append(end)
                at = end
            else:
                after = self.state()
                self.edges[at].append((_byte_set(op, value, any_case), after))
                at = after
        return at


def _byte_set(op, value, any_case: bool) -> frozenset[int]:
    if op is sre.LITERAL:
        chosen = {value}
    elif op is sre.IN and value[0][0] is not sre.NEGATE:
        chosen = set()
        for kind, item in value:
            if kind is sre.LITERAL:
                chosen.add(item)
            elif kind is sre.RANGE:
                chosen.update(range(item[0], item[1] + 1))
            else:
                raise ValueError(f"unsupported in a character set: {kind}")
    else:
        raise ValueError(f"unsupported in a pattern: {op}")
    if max(chosen) > 127:
        raise ValueError("patterns are limited to ASCII characters")
    if any_case:
        chosen |= {ord(chr(b).swapcase()) for b in chosen}
    return frozenset(chosen)


@dataclass(frozen=True)
class Automaton:
    """``next[state][byte]`` is the state after a byte; ``accepts[state]`` the rules that a match ends for there.

    State 0 is the start.  In a scanner, ``resets`` are the bytes after which nothing is under way.
    """

    next: list[list[int]]
    accepts: list[tuple[int, ...]]
    resets: bytes


def compile_rules(patterns: list[str], anywhere: bool, backwards: bool = False) -> Automaton:
    """The minimal automaton of all ``patterns``; with ``anywhere`` a match may begin at any byte.

    Otherwise a match begins at the first byte, and state 1 is the one from which none can follow.
    With ``backwards`` the automaton reads bytes from last to first, so it ends matches where they begin.
    """
    nfa = _Fragments(backwards)
    start = nfa.state()
    ends = {}
    for rule, pattern in enumerate(patterns):
        first = nfa.state()
        nfa.free[start].append(first)
        ends[nfa.add(parser.parse(pattern), first, False)] = rule

    def reach(states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(s for s in found if nfa.edges[s] or s in ends)

    # Bytes that every set of the patterns treats alike share a column.
    sets = {chosen for edges in nfa.edges for chosen, _ in edges}
    alike: dict[tuple[bool, ...], int] = {}
    column = [alike.setdefault(tuple(b in chosen for chosen in sets), len(alike)) for b in range(256)]
    moves = [[({column[b] for b in chosen}, after) for chosen, after in edges] for edges in nfa.edges]

    # Subset construction: each deterministic state is a set of nondeterministic ones.
    closures = {}
    begin = reach([start])
    names, todo, rows = {begin: 0}, [begin], []
    if not anywhere:
        names[frozenset()] = 1
        todo.append(frozenset())
    for subset in todo:
        targets: dict[int, set[int]] = {}
        for s in subset:
            for chosen, after in moves[s]:
                for b in chosen:
                    targets.setdefault(b, set()).add(after)
        row = [0 if anywhere else 1] * len(alike)
        for b, after in targets.items():
            after = frozenset(after)
            if after not in closures:
                closures[after] = reach(after) | (begin if anywhere else frozenset())
            target = closures[after]
            if target not in names:
                names[target] = len(names)
                todo.append(target)
            row[b] = names[target]
        rows.append(row)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo]
    return _minimised(np.array(rows), accepts, np.array(column), anywhere)


def _minimised(table: np.ndarray, accepts: list[tuple[int, ...]], column: np.ndarray, anywhere: bool) -> Automaton:
    """Merge states that no text tells apart: split classes by where their bytes lead until none splits."""
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    classes = np.array([kinds[a] for a in accepts])
    while True:
        _, first, finer = np.unique(
            np.column_stack([classes, classes[table]]), axis=0, return_index=True, return_inverse=True
        )
        finer = finer.ravel()
        if len(first) == classes.max() + 1:
            break
        classes = finer
    order = np.argsort(first)  # keeps the start at 0 and the dead end at 1
    name = np.empty(len(order), int)
    name[order] = np.arange(len(order))
    rows = name[finer[table[first[order]]]][:, column]
    resets = bytes(np.flatnonzero((rows == 0).all(axis=0)).tolist()) if anywhere else b""
    return Automaton(rows.tolist(), [accepts[i] for i in first[order]], resets)
