"""Secret scans that look at few texts closely, with an inverted index of trigrams.

From the syntax of each rule's pattern a Boolean query over trigrams is derived that every match
must meet. Each shard of texts is indexed by the trigrams that the queries mention; a query's
postings are intersected and united, and only the texts that remain are searched with the
pattern itself. A rule whose pattern demands no trigram is searched in all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkstash.llm.texts import ASCII_LOWER, utf8
from linkstash.session import ship_package

SHARD_BYTES = 4 << 20
#: Alternative strings that a query spells out before it breaks them up.
MOST_STRINGS = 64

SPANS = "array<struct<kind string, start long, stop long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; then those whose ``group`` has
    fewer than ``least`` characters are dropped. ``span`` is the group that is reported. Only ASCII
    letters have two cases."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    span: int = 0

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", 16),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    # If no token begins at the first "eyJ" of a run of its characters, none begins further on in the run.
    # So each run is tried once, however often it repeats "eyJ".
    Rule("signed_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+"
                         r"(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+)", span=1),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)


def _strings(node) -> set[str] | None:
    """All strings that a parsed part can match, lower-cased, or None if there are too many."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if op is ops.IN and all(o is ops.LITERAL and v < 128 for o, v in value):
        return {chr(v).lower() for _, v in value}
    if op is ops.SUBPATTERN:
        return _sequence_strings(value[-1])
    if op is ops.BRANCH:
        parts = [_sequence_strings(p) for p in value[1]]
        return set().union(*parts) if None not in parts else None
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
        once = _sequence_strings(value[2])
        return once and once | ({""} if value[0] == 0 else set())
    if op is ops.AT:
        return {""}
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(part) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(rule: Rule) -> list[list[list[str]]]:
    """What every match contains: an AND of ORs of ANDs of lower-case trigrams.

    An empty query demands nothing. Parts without a fixed set of strings end a run; each run
    gives one OR over its strings, unless one of them is shorter than a trigram.
    """
    query: list[list[list[str]]] = []

    def close(run: set[str]) -> None:
        if min(map(len, run)) >= 3:
            query.append([sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(run)])

    def visit(nodes) -> None:
        run = {""}
        for node in nodes:
            part = _strings(node)
            if part is not None and len(part) * len(run) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, part)}
                continue
            close(run)
            run = {""} if part is None else part
            if node[0] is ops.SUBPATTERN and part is None:
                visit(node[1][-1])
            elif node[0] in (ops.MAX_REPEAT, ops.MIN_REPEAT) and part is None and node[1][0] > 0:
                visit(node[1][2])
        close(run)

    visit(syntax.parse(rule.pattern, rule.flags))
    return query


class Scanner:
    """Rules with their trigram queries, ready to search shards of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries = [trigram_query(r) for r in rules]
        self.trigrams = sorted({t for q in self.queries for any_of in q for all_of in any_of for t in all_of})
        self.patterns = [re.compile(r.pattern, r.flags) for r in rules]

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Which texts hold each trigram that a query mentions; A-Z count as a-z."""
        joined = np.frombuffer(b"\n\n".join(texts).translate(ASCII_LOWER), np.uint8).astype(np.uint32)
        codes = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
        number = np.zeros(1 << 24, np.uint8) if len(self.trigrams) < 256 else np.zeros(1 << 24, np.int32)
        number[[int.from_bytes(t.encode(), "big") for t in self.trigrams]] = np.arange(1, len(self.trigrams) + 1)
        found = number[codes]
        places = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 2 for t in texts])
        pairs = np.unique(found[places].astype(np.int64) * len(texts) + np.searchsorted(ends, places, side="right"))
        cuts = np.searchsorted(pairs, np.arange(1, len(self.trigrams) + 2) * len(texts))
        return {t: pairs[i:j] % len(texts) for t, i, j in zip(self.trigrams, cuts, cuts[1:])}

    def candidates(self, query: list[list[list[str]]], postings: dict[str, np.ndarray], n: int) -> np.ndarray:
        """Texts that meet a query; all ``n`` of them if it demands nothing."""
        left = np.arange(n)
        for any_of in query:
            united = np.zeros(n, bool)
            for all_of in any_of:
                both = postings[all_of[0]]
                for trigram in all_of[1:]:
                    both = np.intersect1d(both, postings[trigram], assume_unique=True)
                united[both] = True
            left = left[united[left]]
        return left

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text the secrets ``(start, rule number, stop)`` in code points, in order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        decoded: dict[int, str] = {}
        postings = self.postings(texts)
        for number, (rule, query, pattern) in enumerate(zip(self.rules, self.queries, self.patterns)):
            for at in self.candidates(query, postings, len(texts)).tolist():
                text = decoded.get(at)
                if text is None:
                    text = decoded[at] = texts[at].decode()
                found[at] += [(m.start(rule.span), number, m.end(rule.span)) for m in pattern.finditer(text)
                              if len(m[rule.group]) >= rule.least]
        return [sorted(f) for f in found]


def secrets_in(spark: SparkSession, text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets in each whole text, as an array of ``(kind, start, stop)``.

    Positions count code points and ``stop`` is exclusive. Spans are ordered by start, then by
    the order of the rules; spans of different kinds may overlap. Null and empty texts have none.
    The rules given here take time in proportion to the text, however long and repetitive it is.
    """
    ship_package(spark)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for column in batches:
            rows, shard, size = [], [], 0
            for text in utf8(column):
                shard.append(text)
                size += len(text)
                if size >= SHARD_BYTES:
                    rows += scanner.scan(shard)
                    shard, size = [], 0
            rows += scanner.scan(shard) if shard else []
            yield pa.array([[{"kind": rules[n].kind, "start": i, "stop": j} for i, n, j in r] for r in rows],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    return F.arrow_udf(scan, SPANS)(text)
