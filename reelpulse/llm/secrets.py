"""Find secrets with regular expressions behind a trigram index.

From each expression follows which trigrams a matching text must hold, as a
conjunction of alternatives. An index of those trigrams' postings, built for
each block of texts, gives the candidates that the expression is run on.
Expressions without mandatory trigrams are run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op, _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.llm.storage import documents
from reelpulse.llm.text_blocks import LOWER, text_blocks


class Rule(NamedTuple):
    """A kind of secret: a match counts if ``group`` has ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment_key", r"[rs]k_(?:live|test)_[0-9A-Za-z]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
)
#: More strings than this are not followed through an expression.
MAX_STRINGS = 24


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, of each of which a matching text holds one.

    Walks the parsed expression with the few strings that can just have been
    matched; where they can't be followed on, their trigrams are requirements.
    An empty list means that nothing is mandatory.
    """
    needs: list[frozenset[str]] = []

    def require(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            longest = max(map(len, strings)) - 2
            needs.extend(frozenset(s[min(i, len(s) - 3):][:3] for s in strings) for i in range(longest))

    def walk(tree, strings: set[str]) -> set[str]:
        for node in tree:
            options = _strings([node])
            if options is not None and len(strings) * len(options) <= MAX_STRINGS:
                strings = {a + b for a in strings for b in options}
                continue
            require(strings)
            strings = options or {""}
            kind, value = node
            if options is None and kind is op.SUBPATTERN:
                strings = walk(value[3], {""})
            elif options is None and kind is op.MAX_REPEAT and value[0]:
                require(walk(value[2], {""}))
        return strings

    require(walk(_parser.parse(pattern), {""}))
    return list(dict.fromkeys(needs))


def _strings(tree) -> set[str] | None:
    """All strings that part of an expression can match, if they are few."""
    strings = {""}
    for kind, value in tree:
        options: set[str] | None = None
        if kind is op.LITERAL:
            options = {chr(value).lower()}
        elif kind is op.IN and all(item is op.LITERAL for item, _ in value):
            options = {chr(c).lower() for _, c in value}
        elif kind is op.SUBPATTERN:
            options = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(x) for x in value[1]]
            options = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            inner = _strings(value[2])
            options = inner and (inner if value[0] else inner | {""})
        if options is None or len(strings) * len(options) > MAX_STRINGS:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


class TrigramIndex:
    """Postings of the trigrams that a set of rules asks for."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.needs = [required_trigrams(rule.pattern) for rule in rules]
        codes = {t: i for i, t in enumerate(sorted({t for need in self.needs for group in need for t in group if t.isascii()}))}
        self.needs = [[[codes[t] for t in group] for group in need if all(t.isascii() for t in group)] for need in self.needs]
        self.size = len(codes)
        self.code_of = np.full(1 << 21, -1, np.int16)
        for trigram, i in codes.items():
            a, b, c = trigram.encode()
            self.code_of[a << 14 | b << 7 | c] = i

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """For each rule, which of a block's texts can match it."""
        n = len(bounds) - 1
        postings = np.zeros((self.size, n), bool)
        if len(data) >= 3:
            low = LOWER[data].astype(np.int32)
            code = self.code_of[(low[:-2] & 127) << 14 | (low[1:-1] & 127) << 7 | (low[2:] & 127)]
            at = np.flatnonzero(code >= 0)
            postings[code[at], np.searchsorted(bounds, at, "right") - 1] = True
        found = []
        for need in self.needs:
            hit = np.ones(n, bool)
            for group in need:
                hit &= postings[group].any(0)
            found.append(hit)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, with_text: bool = False) -> DataFrame:
    """Find the spans of secrets in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns a
    row per document: ``doc_id`` and ``secrets``, an array of ``start`` and
    ``end`` (code points, end exclusive), ``rule`` (its place in ``rules``) and
    ``kind``, by start, then rule. A rule's matches are the leftmost that don't
    overlap; those of different rules may. Null, empty and clean texts have an
    empty array. Repeated rows are searched each. ``with_text`` returns the
    texts too, which saves a join.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1), 1 << 20):
                texts = batch.column(1).slice(first, len(bounds) - 1)
                found: list[list[dict]] = [[] for _ in range(len(texts))]
                for k, (rule, pattern, hits) in enumerate(zip(rules, patterns, index.candidates(data, bounds))):
                    for i in np.flatnonzero(hits):
                        text = texts[int(i)].as_py() or ""
                        found[i] += [
                            {"start": m.start(), "end": m.end(), "rule": k, "kind": rule.kind}
                            for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
                for own in found:
                    own.sort(key=lambda s: (s["start"], s["rule"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *([texts] if with_text else []), pa.array(found, secrets_type)],
                    ["doc_id", *(["text"] if with_text else []), "secrets"])

    secrets_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("rule", pa.int32()), ("kind", pa.string())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, {'text string, ' if with_text else ''}secrets array<struct<start: bigint, end: bigint, rule: int, kind: string>>")


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    spans = lambda which: F.expr(f"array_join(transform({which}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    count = lambda kind: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
    return find_secrets(documents(spark, tables)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans("filter(secrets, s -> s.rule < 3)"), 256).alias("base_sha256"), spans("secrets").alias("spans"))
