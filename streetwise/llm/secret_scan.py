"""Find credentials in whole texts with one automaton for all rules.

The rules' expressions are compiled into one deterministic automaton, which reads the
bytes of a text once.  Where it reports the end of a match, the surrounding stretch up to
the nearest bytes that no rule can cross is read once more from its end, by an automaton of
the reversed rule that tells where matches begin.  From there the rule's own automaton finds
the exact spans: leftmost, longest and not overlapping within a rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetwise.llm.automaton import Automaton, compile_rules


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``pattern`` with at least ``shortest`` characters, counted from after ``value_after`` if given.

    ``value_after`` is an expression for what precedes the value.  Matches that are too short are
    dropped after the search, so they still take their place in the text.
    """

    kind: str
    pattern: str
    shortest: int = 1
    value_after: str | None = None


NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = NAMES + r"""["']?\x20*[:=]\x20*["']?"""

RULES = (
    SecretRule("assign", ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 8, ASSIGNED),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("service_token", r"(ghp|gho|ghs|xoxb|xoxp|glpat)[_-][A-Za-z0-9-]+", 24),
)


def _linked(automaton: Automaton) -> list[list]:
    """Transition rows that hold the next rows themselves, which saves a lookup for every byte; rules reported come last."""
    rows: list[list] = [[] for _ in automaton.next]
    for row, after, accepts in zip(rows, automaton.next, automaton.accepts):
        row.extend(rows[s] for s in after)
        row.append(accepts)
    return rows


class SecretScanner:
    """The compiled rules; ``spans`` finds all secrets of a text."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        everywhere = compile_rules([r.pattern for r in rules], anywhere=True)
        self.resets = frozenset(everywhere.resets)
        self.single = [compile_rules([r.pattern], anywhere=False) for r in rules]
        self.backwards = [_linked(compile_rules([r.pattern], anywhere=True, backwards=True)) for r in rules]
        self.before = [compile_rules([r.value_after], anywhere=False) if r.value_after else None for r in rules]
        self.table = _linked(everywhere)

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, end, rule) of every secret in characters of ``text``, by start and then rule."""
        data = (text or "").encode("utf-8", "replace")
        row, hits = self.table[0], {}
        for at, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                for rule in row[256]:
                    hits.setdefault(rule, []).append(at)
        found = [(a, b, rule) for rule, ends in hits.items() for a, b in self._exact(data, rule, ends)]
        if len(data) != len(text or ""):  # some characters take several bytes
            found = [(len(data[:a].decode()), len(data[:b].decode()), rule) for a, b, rule in found]
        return sorted(found, key=lambda s: (s[0], s[2]))

    def _exact(self, data: bytes, rule: int, ends: list[int]) -> Iterator[tuple[int, int]]:
        done = 0
        for end in ends:
            if end < done:
                continue
            first, done = end, end + 1
            while first and data[first - 1] not in self.resets:
                first -= 1
            while done < len(data) and data[done] not in self.resets:
                done += 1
            yield from self._matches(data, rule, first, done)

    def _matches(self, data: bytes, rule: int, first: int, last: int) -> Iterator[tuple[int, int]]:
        """Spans of ``rule`` in a stretch that no match leaves."""
        row, starts = self.backwards[rule][0], []
        for at in range(last - 1, first - 1, -1):
            row = row[data[at]]
            if row[256]:
                starts.append(at)
        free, before = first, self.before[rule]
        for start in reversed(starts):
            if start >= free:
                free = _longest(self.single[rule], data, start)
                value = start if before is None else _longest(before, data, start)
                if free - value >= self.rules[rule].shortest:
                    yield start, free


def _longest(automaton: Automaton, data: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``, where one does."""
    state, end = 0, start
    for at in range(start, len(data)):
        state = automaton.next[state][data[at]]
        if state == 1:
            break
        if automaton.accepts[state]:
            end = at + 1
    return end


@cache
def scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    """The scanner of ``rules``, compiled once per Python worker."""
    return SecretScanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in characters, to ``docs``.

    The array is ordered by start, then by the rules' order; it is empty for a null or empty text.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        spans = scanner(rules).spans
        return pd.Series([[(rules[r].kind, a, b) for a, b, r in spans(t)] for t in texts], dtype=object)

    return docs.withColumn("secrets", scan("text"))


def redact(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones get one mark. Null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        spans = scanner(rules).spans
        cleaned = []
        for text in texts:
            parts, at = [], 0
            for start, end, _ in spans(text):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            cleaned.append(text if not parts else "".join(parts) + text[at:])
        return pd.Series(cleaned, dtype=object)

    return docs.withColumn("text", clean("text"))


def span_list(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
