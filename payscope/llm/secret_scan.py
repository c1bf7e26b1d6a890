"""Find secrets in text with a trigram index in front of regular expressions.

From each rule's expression a Boolean query over trigrams is derived: text that
lacks them cannot match. Every Arrow batch of documents is indexed as one segment
(trigram to postings, for the trigrams that the queries name), postings are
intersected and united as the queries say, and only the candidates are searched
with the expression itself. A rule whose expression demands no trigram, such as
a run of hexadecimal digits, scans all documents.

Null text is searched as empty text and yields no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kind
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    name: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]+", 16),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


# A query is True (no demand), a trigram, or ("and" | "or", parts).

def _both(a, b, how: str):
    if how == "and":
        if a is True or b is True:
            return b if a is True else a
    elif a is True or b is True:
        return True
    return a if a == b else (how, (a, b))


def _demand(strings: set[str]):
    """The query that some string of the set occurs."""
    out = None
    for s in sorted(strings):
        one = True
        for i in range(len(s) - 2):
            one = _both(one, s[i : i + 3].encode(), "and")
        out = one if out is None else _both(out, one, "or")
    return True if out is None else out


def _alternatives(token) -> set[str] | None:
    """The few strings that a parsed element stands for, lower-cased, or None."""
    op, arg = token
    if op is kind.LITERAL:
        return {chr(arg).lower()}
    if op is kind.IN and len(arg) <= 4 and all(x[0] is kind.LITERAL for x in arg):
        return {chr(x[1]).lower() for x in arg}
    if op is kind.SUBPATTERN:
        return _exact(arg[-1])
    if op is kind.BRANCH:
        each = [_exact(branch) for branch in arg[1]]
        return None if any(x is None for x in each) else set().union(*each)
    if op is kind.MAX_REPEAT and arg[1] <= 1:
        inner = _exact(arg[2])
        return inner if inner is None or arg[0] else inner | {""}
    return None


def _exact(sequence) -> set[str] | None:
    out = {""}
    for token in sequence:
        more = _alternatives(token)
        if more is None or len(out) * len(more) > MAX_ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def _sequence_query(sequence):
    query, run = True, {""}
    for token in sequence:
        more = _alternatives(token)
        if more is not None and len(run) * len(more) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        query, run = _both(query, _demand(run), "and"), {""}
        op, arg = token
        inner = True
        if op is kind.SUBPATTERN:
            inner = _sequence_query(arg[-1])
        elif op is kind.BRANCH:
            inner = None
            for branch in arg[1]:
                one = _sequence_query(branch)
                inner = one if inner is None else _both(inner, one, "or")
        elif op is kind.MAX_REPEAT and arg[0] >= 1:
            inner = _sequence_query(arg[2])
        query = _both(query, inner, "and")
    return _both(query, _demand(run), "and")


def trigram_query(pattern: str):
    """The Boolean trigram query, in lower case, that any text with a match satisfies."""
    return _sequence_query(regex_parser.parse(pattern, re.ASCII))


def trigrams_of(query) -> set[bytes]:
    if query is True:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_of, query[1]))


def build_postings(texts: list[bytes], trigrams: set[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram, the sorted positions of the texts that hold it."""
    return {t: np.array([i for i, text in enumerate(texts) if t in text], np.int64) for t in trigrams}


def candidates(query, postings: dict[bytes, np.ndarray], n_texts: int) -> np.ndarray:
    if query is True:
        return np.arange(n_texts)
    if isinstance(query, bytes):
        return postings[query]
    how, parts = query
    first, second = (candidates(p, postings, n_texts) for p in parts)
    return np.intersect1d(first, second, assume_unique=True) if how == "and" else np.union1d(first, second)


def find_spans(texts: list[str], rules: tuple[SecretRule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text its (start, rule number, end) spans by start, then rule; code points, end exclusive."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = build_postings([t.encode().lower() for t in texts], set().union(*map(trigrams_of, queries)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern, re.ASCII).finditer
        for i in candidates(query, postings, len(texts)):
            for m in search(texts[i]):
                if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                    found[i].append((m.start(), number, m.end()))
    return [sorted(spans) for spans in found]


def _redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of kind, start and end."""
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [[{"kind": rules[k].name, "start": a, "end": b} for a, k, b in spans]
                    for spans in find_spans(texts, rules)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, span_type)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, spans {SPANS_TYPE}")


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The same documents with every found span replaced by ``mark``; all columns stay.

    ``n_chars``, where there is one, follows the new text. Null text stays null.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            spans = find_spans([t or "" for t in texts], rules)
            new = [_redacted(t, s, mark) if s else t for t, s in zip(texts, spans)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        kept = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", kept.cast(docs.schema["n_chars"].dataType))
    return out
