"""Secrets in texts, found with an index of trigrams.

Each rule is a regular expression.  From its syntax tree follows a Boolean
query over trigrams that every match must hold ("aki" and "kia", say).  For a
batch of texts the trigrams of all queries get posting sets, the queries
intersect and unite them, and only the texts that remain are searched with
the expression itself.  Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.batches import add_columns

# Literal alternatives of an expression followed side by side; beyond that its parts are queried on their own.
MAX_LITERALS = 64


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    # Published formats of other credentials.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

# A query is True (holds for any text), a trigram, or ("and" / "or", queries).
Query = bool | str | tuple


def join_queries(how: str, parts: list[Query]) -> Query:
    if how == "or" and True in parts:
        return True
    parts = sorted({p for p in parts if p is not True}, key=repr)
    return True if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


def literal_query(texts: set[str]) -> Query:
    """The trigrams of at least one of ``texts``."""
    return join_queries("or", [join_queries("and", [t[i : i + 3] for i in range(len(t) - 2)]) for t in texts])


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """What trigrams (lower case) a text must hold for ``pattern`` to match."""
    exact, query = _literals(parser.parse(pattern, flags))
    return join_queries("and", [query, literal_query(exact)])


def _literals(tree) -> tuple[set[str], Query]:
    """The strings that ``tree`` may begin its latest stretch of literals with, and a query for all before it."""
    run, found = {""}, []
    for op, value in tree:
        texts, query = None, True
        if op is kinds.LITERAL:
            texts = {chr(value).lower()}
        elif op is kinds.SUBPATTERN:
            texts, query = _whole(value[3])
        elif op is kinds.BRANCH:
            parts = [_whole(part) for part in value[1]]
            if all(t is not None for t, _ in parts):
                texts = set().union(*(t for t, _ in parts))
            query = join_queries("or", [join_queries("and", [q] + ([literal_query(t)] if t else [])) for t, q in parts])
        elif op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and (value[0] or value[1] == 1):
            texts, query = _whole(value[2])
            if value[1] == 1 and not value[0]:
                texts, query = texts and texts | {""}, True
            elif value[:2] != (1, 1):
                query = join_queries("and", [query] + ([literal_query(texts)] if texts else []))
                texts = None
        elif op is kinds.AT:
            continue
        found.append(query)
        if texts is None or len(run) * len(texts) > MAX_LITERALS:
            found.append(literal_query(run))
            run = texts or {""}
        else:
            run = {a + b for a in run for b in texts}
    return run, join_queries("and", found)


def _whole(tree) -> tuple[set[str] | None, Query]:
    """All strings that ``tree`` matches if it is made of literals alone, else None and a query."""
    simple = all(op in (kinds.LITERAL, kinds.SUBPATTERN, kinds.BRANCH, kinds.MAX_REPEAT) for op, _ in tree)
    exact, query = _literals(tree)
    if simple and query is True and _finite(tree):
        return exact, True
    return None, join_queries("and", [query, literal_query(exact)])


def _finite(tree) -> bool:
    for op, value in tree:
        if op is kinds.SUBPATTERN and not _finite(value[3]):
            return False
        if op is kinds.BRANCH and not all(map(_finite, value[1])):
            return False
        if op is kinds.MAX_REPEAT and (value[1] != 1 or not _finite(value[2])):
            return False
        if op not in (kinds.LITERAL, kinds.SUBPATTERN, kinds.BRANCH, kinds.MAX_REPEAT):
            return False
    return True


def trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set() if query is True else set().union(*map(trigrams, query[1]))


def matching(query: Query, postings: dict[str, np.ndarray], texts: int) -> np.ndarray:
    """Which of the texts satisfy ``query``."""
    if query is True:
        return np.ones(texts, bool)
    if isinstance(query, str):
        return postings[query]
    parts = [matching(q, postings, texts) for q in query[1]]
    return (np.logical_and if query[0] == "and" else np.logical_or).reduce(parts)


def spans(rule: Rule, expression: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches of a rule, without those whose group is too short."""
    return [m.span() for m in expression.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.shortest]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: kind:start:end of each finding, comma-joined.

    Offsets count code points, the end is exclusive; findings come by start,
    then in the order of ``rules``, and those of different rules may overlap.
    Texts without findings, empty and missing ones have an empty string.
    """

    def start():
        expressions = [re.compile(r.pattern, r.flags) for r in rules]
        queries = [trigram_query(r.pattern, r.flags) for r in rules]
        index = sorted(set().union(*map(trigrams, queries)))

        def run(texts):
            texts = [t or "" for t in texts]
            lowered = [t.lower() for t in texts]
            postings = {g: np.fromiter((g in t for t in lowered), bool, len(lowered)) for g in index}
            found: list[list[tuple]] = [[] for _ in texts]
            for order, (rule, expression, query) in enumerate(zip(rules, expressions, queries)):
                for i in np.flatnonzero(matching(query, postings, len(texts))).tolist():
                    found[i] += [(a, order, b) for a, b in spans(rule, expression, texts[i])]
            return [[",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in sorted(f)) for f in found]]

        return run

    return add_columns(documents, [text], {"secrets": "string"}, start)


def findings_of(secrets: Column, kinds_wanted: list[str]) -> Column:
    """The findings of the named kinds, as an array of kind:start:end."""
    return F.filter(F.split(secrets, ","), lambda x: F.split_part(x, F.lit(":"), F.lit(1)).isin(kinds_wanted))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind in brackets.

    Overlapping findings are replaced together, under the kind that starts
    first.  Missing and clean texts stay as they are.
    """
    found = find_secrets(documents.withColumnRenamed("secrets", "_secrets"), rules, text)

    def start():
        def run(texts, secrets):
            out = []
            for t, s in zip(texts, secrets):
                if s:
                    parts, at = [], 0
                    for kind, a, b in (x.split(":") for x in s.split(",")):
                        if int(a) >= at:
                            parts += [t[at : int(a)], f"[{kind}]"]
                        at = max(at, int(b))
                    t = "".join(parts) + t[at:]
                out.append(t)
            return [out]

        return run

    masked = add_columns(found, [text, "secrets"], {text: "string"}, start).drop("secrets")
    return masked.withColumnRenamed("_secrets", "secrets").select(*documents.columns)
