"""Spelling variants against a plain search of all pairs of made-up words."""

import random
from collections import Counter

import numpy as np
import pytest

from martforge.llm import spelling
from martforge.llm.suffix_ranks import SuffixRanks


def differ_by_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] if len(a) < len(b) else a[i + 1 :] == b[i + 1 :]


def plain_variants(counts):
    """{word: (n, n_near, form, form_n, root)} by comparing all pairs."""
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


def made_up_words():
    rng = random.Random(5)
    counts = {"".join(rng.choice("abÿß") for _ in range(rng.randint(7, 9))): rng.randint(2, 9) for _ in range(200)}
    # A chain of ever more frequent words, ties, and a word far longer than the others.
    counts |= {"chainaaaaa": 2, "chainaaaab": 20, "chainaaabb": 200, "chainaabbb": 2000, "chainabbbb": 19999}
    counts |= {"tiedword": 50, "tiedwore": 50, "tiedworx": 5, "a" * 3000: 3, "a" * 3001: 30}
    return counts


@pytest.mark.parametrize("split_above", [10_000, 15])
def test_variants_equal_a_search_of_all_pairs(spark, monkeypatch, split_above):
    # Small groups are never split, so the second run takes the way of hot groups for most words.
    monkeypatch.setattr(spelling, "SPLIT_ABOVE", split_above)
    monkeypatch.setattr(spelling, "INDEXED_AT_ONCE", 300)
    counts = made_up_words()
    rows = [(w, n, "x") for w, n in counts.items()] + [("oncewordx", 1, "x"), (None, None, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint, form string")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == plain_variants(counts)


def test_no_words_have_no_variants(spark):
    documents = spark.createDataFrame([(None,), ("",), ("short words only",)], "text string")
    assert spelling.spelling_variants(spelling.count_words(documents)).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Éléphant ÉLÉPHANT",), ("wonderful-Wonderful1wonderful_" * 900,), ("wonderfulŁwonderful",), (None,)]
    counts = spelling.count_words(spark.createDataFrame(texts, "text string"))
    assert {r.word: r.n for r in counts.collect()} == {"Éléphant": 1, "ÉlÉphant": 1, "wonderful": 2702}


def test_suffix_ranks_find_each_near_word_once():
    rng = np.random.default_rng(0)
    for _ in range(30):
        words = sorted({"".join(rng.choice(list("abÿ"), rng.integers(1, 8))) for _ in range(100)})
        marks = rng.integers(0, 2, len(words))
        half = np.array([len(w) // 2 for w in words])
        one, other = SuffixRanks(words, marks).one_error(words, marks, half)
        expected = [
            (i, j) for i, w in enumerate(words) for j, v in enumerate(words)
            if marks[i] == marks[j] and differ_by_one(w, v) and w[: half[i]] == v[: half[i]]
        ]
        assert sorted(zip(one.tolist(), other.tolist())) == expected


def test_counts_add_up_over_many_small_texts(spark):
    texts = [f"repeated sentence number{i % 7}x" for i in range(2500)]
    counts = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4))
    assert {r.word: r.n for r in counts.collect()} == Counter({"repeated": 2500, "sentence": 2500})
