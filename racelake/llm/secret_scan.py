"""Finds passwords, keys and tokens in texts.

The expressions of all rules are compiled into one deterministic automaton, by
subset construction and minimisation, held as a transition array. One pass over
the bytes says which rules can match in a text; only there the exact
expressions are run, for the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.sequences import slices

#: Texts are scanned side by side in pieces of about this many bytes.
_PIECE = 2048
_SCAN_BYTES = 8 << 20
#: The automaton counts the characters of a tail up to here, as every further
#: one multiplies its states; the exact expressions count the rest.
_COUNTED = 8


@dataclass(frozen=True)
class Rule:
    """A secret is what head and then as many characters of tail as there are
    match, if those of tail are at least so many. Heads are ASCII. What rest
    matches after them belongs to the secret; it can be empty."""

    kind: str
    head: str
    tail: str
    least: int
    rest: str = ""

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(f"{self.head}(?P<tail>{self.tail}+){self.rest}", text, re.ASCII):
            if match.end("tail") - match.start("tail") >= self.least:
                yield match.span()


#: After the first line of a private key: all up to its last line or, where that
#: is missing, the lines of the key, the last of which can be short. Line ends
#: can be escaped, and lines quoted or indented.
_KEY_LINES = (
    r"""(?:(?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20(?:[A-Z]+\x20)?PRIVATE\x20KEY-----"""
    r"""|(?:(?:[\s>"'`,+]|\\[nrt])*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"""
    r"""(?:(?:(?:[\s>"'`,+]|\\[nrt])*+[A-Za-z0-9+/]{16,}+=*+)++"""
    r"""(?:["'`,+\x20\t]*+(?:\r?\n|\\n|\x20)[>"'`+\x20\t]*+[A-Za-z0-9+/]++=*+(?=["'`\\]|[\x20\t\r]*(?:\n|\Z)))?)?)"""
)

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("private_key", "-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY", "-", 5, _KEY_LINES),
)


class _Nfa:
    """States with empty moves and moves on sets of bytes."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, tree: parser.SubPattern | list, at: int, fold: bool = False) -> int:
        """Append a parsed expression to a state; returns the state after it."""
        for op, value in tree:
            if op in (codes.LITERAL, codes.IN):
                found: set[int] = set()
                for kind, x in [(op, value)] if op is codes.LITERAL else value:
                    found.update([x] if kind is codes.LITERAL else range(x[0], x[1] + 1))
                if fold:
                    found |= {ord(chr(b).swapcase()) for b in found}
                after = self.state()
                self.moves[at] = (frozenset(found), after)
                at = after
            elif op is codes.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif op is codes.BRANCH:
                after = self.state()
                for branch in value[1]:
                    start = self.state()
                    self.empty[at].append(start)
                    self.empty[self.add(branch, start, fold)].append(after)
                at = after
            elif op is codes.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    at = self.add(inner, at, fold)
                after = self.state()
                self.empty[at].append(after)
                for _ in range(1 if high is codes.MAXREPEAT else high - low):
                    start = self.state()
                    self.empty[at].append(start)
                    end = self.add(inner, start, fold)
                    self.empty[end].append(after)
                    if high is codes.MAXREPEAT:
                        self.empty[end].append(start)
                    at = end
                at = after
            else:
                raise ValueError(f"not supported in a rule: {op}")
        return at

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.empty[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """classes: class of each byte; moves: next state by state and class, flat;
    rules: bits of the rules that end in a state; width: number of classes;
    resets: bytes after which nothing before them matters. State 0 is the start."""

    classes: np.ndarray
    moves: np.ndarray
    rules: np.ndarray
    width: int
    resets: np.ndarray

    def scan(self, texts: list[bytes]) -> np.ndarray:
        """Bits of the rules that match somewhere in each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        cuts = np.flatnonzero(self.resets[data]) + 1
        wanted = np.searchsorted(cuts, np.arange(_PIECE, len(data), _PIECE))
        starts = np.unique(np.concatenate([bounds[:-1], cuts[wanted[wanted < len(cuts)]]]))
        starts = starts[starts < len(data)]
        sizes = np.diff(starts, append=len(data))
        order = np.argsort(-sizes, kind="stable")
        at, sizes = starts[order], sizes[order]
        data = self.classes[data]
        state, seen = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for step, n in enumerate(active.tolist()):
            state[:n] = self.moves[state[:n] + data[at[:n] + step]]
            seen[:n] |= self.rules[state[:n] // self.width]
        found = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(found, np.searchsorted(bounds, at, side="right") - 1, seen)
        return found


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for bit, rule in enumerate(rules):
        first = nfa.state()
        nfa.empty[start].append(first)
        ends[nfa.add(parser.parse(f"{rule.head}{rule.tail}{{{min(rule.least, _COUNTED)}}}"), first)] = 1 << bit
    # Bytes that no expression tells apart share a class.
    sets = sorted({m[0] for m in nfa.moves if m}, key=sorted)
    patterns, classes = np.unique([[b in s for s in sets] for b in range(256)], axis=0, return_inverse=True)
    samples = [int(np.flatnonzero(classes == c)[0]) for c in range(len(patterns))]

    begin = nfa.closure({start})
    numbers, table, todo = {begin: 0}, [], [begin]
    for subset in todo:
        row = []
        for byte in samples:
            # A match can begin anywhere, so the start is always among the states.
            after = nfa.closure({start, *(m[1] for s in subset if (m := nfa.moves[s]) and byte in m[0])})
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    moves, accepts = np.array(table), np.array([sum(ends.get(s, 0) for s in subset) for subset in todo])

    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1]
        if finer.max() == group.max():
            break
        group = finer
    order = np.unique(group, return_index=True)[1]
    rename = np.argsort(np.argsort(np.where(group[order] == group[0], -1, order)))
    group = rename[group]
    chosen = np.zeros(len(order), np.int64)
    chosen[group] = np.arange(len(group))
    moves, width = group[moves[chosen]], len(samples)
    return Automaton(classes.ravel().astype(np.int64), (moves * width).ravel(), accepts[chosen], width, (moves == 0).all(axis=0)[classes.ravel()])


def _secrets(automaton: Automaton, rules: tuple[Rule, ...], texts: pd.Series) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Each text with its spans: start, number of the rule, end."""
    raw = [bytes(t) for t in texts]
    for part in slices(raw, _SCAN_BYTES):
        for text, bits in zip(raw[part], automaton.scan(raw[part]).tolist(), strict=True):
            decoded = text.decode("utf-8", "replace") if bits else ""
            yield text, sorted((a, i, b) for i, rule in enumerate(rules) if bits >> i & 1 for a, b in rule.matches(decoded))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """Add the secrets of each row's whole text.

    All rows and columns stay; the new column, array<struct<kind,start,end>>,
    replaces one of its name. Spans are in characters, end exclusive, ordered
    by start and then by rule; those of one rule do not overlap. NULL and
    empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pd.Series) -> pd.Series:
        found = _secrets(shared.value, rules, texts)
        return pd.Series([[{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in spans] for _, spans in found], dtype=object)

    return docs.withColumn(spans_column, find(F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put a mark in place of each secret; overlapping ones get one mark.
    All rows and columns stay, and a NULL text stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        cleaned = []
        for raw, spans in _secrets(shared.value, rules, texts):
            text = raw.decode("utf-8", "replace")
            parts, last = [], 0
            for start, _, end in spans:
                if start >= last:
                    parts += [text[last:start], mark]
                last = max(last, end)
            cleaned.append("".join([*parts, text[last:]]))
        return pd.Series(cleaned, dtype=object)

    text = F.col(text_column)
    return docs.withColumn(text_column, F.when(text.isNotNull(), redact(F.coalesce(text.cast("binary"), F.lit(b"")))))
