"""Judging pages by their address alone, before anything is downloaded or parsed.

Rules for hosts and paths decide first.  Where none fits, the host's name is
split into words, since names such as "cheappills" run them together: among
all splits, dynamic programming takes the one whose words are the likeliest
(unigram Viterbi).  Multinomial naive Bayes then weighs the words of host and
path.  What is known of words comes from the texts of a corpus and from
labelled example names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm import url_examples
from martforge.llm.batches import add_columns

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LONGEST_WORD = 20
# Words rarer than this share of all words are not learned, so at most its inverse are ever held in memory.
LEAST_SHARE = 1 / 200_000
# Known words at least this rare are still likelier than unknown letters of the same length.
UNKNOWN, UNKNOWN_LETTER = math.log(1e-7), math.log(1 / 26)
# Half of what is known of a word's frequency comes from the example names.
EXAMPLES_WEIGHT = 0.5
# Added to each word's count in either class.
SMOOTHING = 0.5
# Most sites are harmless, so a name needs telling words to be blocked.
PRIOR = math.log(0.3)
REMEMBERED_NAMES = 50_000


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def address(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path; both empty without a ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(CAPITALS), found[2]) if found else ("", "")


def word_shares(documents: DataFrame, text: str = "text") -> dict[str, float]:
    """How large a part of all words each frequent word is, over all texts.

    Only words above ``LEAST_SHARE`` reach the driver, so their number has a
    fixed bound at every size of the corpus.
    """
    words = documents.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    total = F.broadcast(counts.agg(F.sum("count").alias("total")))
    shares = counts.join(total, F.col("count") >= F.col("total") * LEAST_SHARE).select("word", F.col("count") / F.col("total"))
    return {word: share for word, share in shares.collect()}


class UrlModel:
    """Splits names into words and weighs them; unknown words say nothing."""

    def __init__(self, shares: dict[str, float], unwanted: list[list[str]], wanted: list[list[str]]):
        bad, good = (Counter(w for name in names for w in name) for names in (unwanted, wanted))
        both = bad + good
        known = sum(both.values())
        self.likelihood = {
            w: math.log((1 - EXAMPLES_WEIGHT) * shares.get(w, 0) + EXAMPLES_WEIGHT * both[w] / known)
            for w in shares.keys() | both.keys()
        }
        n_bad, n_good = (sum(c.values()) + SMOOTHING * len(both) for c in (bad, good))
        self.weight = {
            w: math.log((bad[w] + SMOOTHING) / n_bad) - math.log((good[w] + SMOOTHING) / n_good) for w in both
        }

    def split(self, name: str) -> list[str]:
        """The likeliest words that ``name``, a run of letters, consists of."""
        best, begin = [0.0], [0]
        for end in range(1, len(name) + 1):
            # Letters outside known words form unknown words, which may have any length.
            options = [(best[-1] + UNKNOWN_LETTER + (0 if begin[-1] < 0 else UNKNOWN), -1)]
            for start in range(max(0, end - LONGEST_WORD), end):
                if (chance := self.likelihood.get(name[start:end])) is not None:
                    options.append((best[start] + chance, start))
            value, start = max(options)
            best.append(value)
            begin.append(start)
        words, end, unknown_end = [], len(name), None
        while end:
            if begin[end] < 0:
                unknown_end = unknown_end or end
                end -= 1
                if not end or begin[end] >= 0:
                    words.append(name[end:unknown_end])
                    unknown_end = None
            else:
                words.append(name[begin[end] : end])
                end = begin[end]
        return words[::-1]

    def words(self, host: str, path: str) -> list[str]:
        return [w for run in LETTERS.findall(f"{host} {path}".lower()) for w in self.split(run)]

    def odds(self, words: list[str]) -> float:
        """Log-odds that a page with these words in its address is unwanted."""
        return PRIOR + sum(self.weight.get(w, 0.0) for w in words)


def train_urls(shares: dict[str, float]) -> UrlModel:
    """A model of the example names and the given shares of words."""
    return UrlModel(shares, url_examples.named(url_examples.UNWANTED), url_examples.named(url_examples.WANTED))


def fitting_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule for the host or a domain above it; of equally long ones, that of the longest host."""
    found, domain = [], host
    while True:
        found += [r for r in rules.get(domain, ()) if path.startswith(r.path)]
        _, dot, domain = domain.partition(".")
        if not dot:
            return max(found, key=lambda r: (len(r.host) + len(r.path), len(r.host), r), default=None)


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``words``.

    ``verdict`` is allow or block; ``rule`` is the host and path of the rule
    that decided, null where the words did.  Missing addresses have an empty
    host and path and are allowed unless a rule says otherwise.  Columns of
    ``pages`` with these names are replaced.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def start():
        # Hosts repeat, so each is split once as long as it is remembered.
        words_of = lru_cache(REMEMBERED_NAMES)(lambda name: model.words(name, ""))

        def judge(u):
            host, path = address(u)
            words = words_of(host) + model.words("", path)
            if rule := fitting_rule(by_host, host, path):
                return host, path, rule.host + rule.path, rule.verdict, " ".join(words)
            return host, path, None, "block" if model.odds(words) > 0 else "allow", " ".join(words)

        return lambda urls: list(zip(*map(judge, urls))) or [[]] * 5

    outputs = dict.fromkeys(["host", "path", "rule", "verdict", "words"], "string")
    return add_columns(pages, [url], outputs, start)
