"""Find secrets in texts with a trigram index.

Every text that matches a pattern with fixed parts holds certain trigrams (runs
of three bytes). ``trigram_query`` derives from a regular expression which ones:
a conjunction of disjunctions of conjunctions. Each task indexes a block of
documents by the trigrams that the rules ask for, intersects and merges their
postings, and runs the expression on the remaining documents only. A rule
without necessary trigrams runs on every document. The index of a block never
leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.text import pieces, utf8


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: What every scan reports, in this order, and forms of keys that well-known services issue.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: Choices of text that one part of a pattern may have before its trigrams count as unknown.
MOST_CHOICES = 64

#: All of these must hold: at least one of the sets has all its trigrams in the text.
Query = frozenset[frozenset[bytes]]


def _grams(text: bytes) -> frozenset[bytes]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _texts(node: tuple) -> set[bytes] | None:
    """All texts that one node of a parsed expression matches, in lower case, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).encode("utf-8").lower()}
    if kind is op.IN and value[0][0] is not op.NEGATE:
        found: set[bytes] = set()
        for k, v in value:
            codes = [v] if k is op.LITERAL else range(v[0], v[1] + 1) if k is op.RANGE else None
            if codes is None or len(codes) > MOST_CHOICES:
                return None
            found |= {chr(c).encode("utf-8").lower() for c in codes}
        return found if len(found) <= 8 else None
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])[0]
    if kind is op.BRANCH:
        parts = [_sequence(x)[0] for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 2:
        one = _sequence(value[2])[0]
        if one is not None:
            several = {b"".join([a] * n) for a in one for n in range(value[0], value[1] + 1)} if len(one) == 1 else None
            return several if several is not None else (one | {b""} if (value[0], value[1]) == (0, 1) else None)
    return None


def _inside(node: tuple) -> set[Query]:
    """What must hold for a node whose texts are too many to list."""
    kind, value = node
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])[1]
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
        return _sequence(value[2])[1]
    return set()


def _sequence(nodes: Iterable[tuple]) -> tuple[set[bytes] | None, set[Query]]:
    """The texts of a run of nodes if they are few, and what must hold in any case."""
    must: set[Query] = set()
    run: set[bytes] | None = {b""}
    whole = True

    def close() -> None:
        if run and all(len(x) >= 3 for x in run):
            choices = set(map(_grams, run))
            must.add(frozenset(c for c in choices if not any(d < c for d in choices)))

    for node in nodes:
        texts = _texts(node)
        longer = None if texts is None else {a + b for a in run for b in texts}
        if longer is not None and len(longer) <= MOST_CHOICES:
            run = longer
        else:
            close()
            whole = False
            must |= _inside(node)
            run = texts if texts is not None else {b""}
    close()
    return (run if whole else None), must


def trigram_query(pattern: str) -> frozenset[Query]:
    """The lower-case trigrams that any text with a match holds; empty if none are certain."""
    return frozenset(_sequence(_parser.parse(pattern))[1])


class BlockIndex:
    """Postings of the given trigrams in a block of documents, letters A-Z in lower case."""

    def __init__(self, trigrams: Iterable[bytes], texts: list[str | None]):
        self.names = sorted(set(trigrams))
        self.size = len(texts)
        code = np.zeros(2**24, np.int16)
        for i, g in enumerate(self.names, 1):
            code[int.from_bytes(g, "big")] = i
        parts = [utf8(t).lower() for t in texts]
        ends = np.cumsum([len(p) + 1 for p in parts])
        data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.int32)
        found = code[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else code[:0]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * self.size + np.searchsorted(ends, at, "right"))
        self.postings = {g: pairs[slice(*np.searchsorted(pairs, [i * self.size, (i + 1) * self.size]))] - i * self.size for i, g in enumerate(self.names, 1)}

    def candidates(self, query: frozenset[Query]) -> np.ndarray:
        """Places of the documents that fulfil the query; all of them if it asks for nothing."""
        left = np.arange(self.size)
        for choices in query:
            either = []
            for grams in choices:
                have = left
                for g in sorted(grams, key=lambda g: len(self.postings[g])):
                    have = np.intersect1d(have, self.postings[g], assume_unique=True)
                either.append(have)
            left = np.unique(np.concatenate(either))
        return left


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Per document, the spans of all secrets: ``doc_id``, ``secrets``.

    A secret has its kind, the code point where it starts and the one after
    its end; they are ordered by start, then as the rules are. Matches of one
    rule are the leftmost that do not overlap. A null or empty text has no
    secrets, repeated rows each give a row, other columns are left out.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = {g for q in queries for choices in q for grams in choices for g in grams}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(r.pattern) for r in rules]
        for rows in pieces(batches):
            texts = rows["text"].tolist()
            index = BlockIndex(trigrams, texts)
            found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
            for k, (rule, query, expression) in enumerate(zip(rules, queries, compiled, strict=True)):
                for i in index.candidates(query):
                    for m in expression.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), k, rule.kind, m.end()))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "secrets": [[{"kind": kind, "start": a, "end": b} for a, _, kind, b in sorted(f)] for f in found]})

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def span_text(spans: str) -> Column:
    """``kind:start:end`` of all spans of an array column, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of an array column are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(documents: DataFrame) -> DataFrame:
    """Count the basic kinds of secrets per document and list all spans.

    ``base_sha256`` is the digest of the basic kinds' span list alone, so that
    it stays the same when rules for more services are added.
    """
    kinds = [r.kind for r in BASE_RULES]
    found = find_secrets(documents).withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(kinds)))
    return found.select("doc_id", *[count_kind("base", k) for k in kinds], F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("secrets").alias("spans"))
