"""The filter of page addresses against a plain split and hand-written verdicts; all addresses are made up."""

import itertools
import math

from martforge.llm import url_filter
from martforge.llm.url_filter import Rule

SHARES = {"the": 0.05, "a": 0.02, "war": 1e-4, "therapist": 1e-5, "rapist": 1e-6, "now": 1e-3, "here": 1e-3, "w": 1e-4}
RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("block", "example.org", ""),
]


def best_split(model, name):
    """The likelihood of the best of all splits into known words, or None."""
    values = []
    for cuts in itertools.product([0, 1], repeat=len(name) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(name)]
        words = [name[a:b] for a, b in zip([0, *ends], ends)]
        if all(w in model.likelihood for w in words):
            values.append(sum(model.likelihood[w] for w in words))
    return max(values, default=None)


def test_names_split_into_their_likeliest_words():
    model = url_filter.train_urls(SHARES)
    for name in ["casinonow", "thewar", "therapist", "cheappills", "warhere", "awtheawar"]:
        words = model.split(name)
        assert "".join(words) == name
        assert math.isclose(sum(model.likelihood[w] for w in words), best_split(model, name))
    assert model.split("therapist") == ["therapist"]
    assert model.split("qqzzcasinoqq") == ["qqzz", "casino", "qq"]
    assert model.split("") == [] and model.split("q" * 5000) == ["q" * 5000]


def test_names_that_are_no_examples_are_judged_by_their_words():
    model = url_filter.train_urls(SHARES)
    unwanted = ["casinopoker", "cheap-viagra-pills", "hotsexcams", "slotsjackpot", "popupadserver", "pornvideo"]
    wanted = ["citymuseum", "book-news", "thegardenforum", "schoollibrary", "qzqzqz", "therapist", "mathnotes"]
    odds = {n: model.odds(model.words(f"www.{n}.example.net", "/en/12.html")) for n in unwanted + wanted}
    assert all(odds[n] > 0 for n in unwanted) and all(odds[n] < 0 for n in wanted)


def test_rules_win_over_words_and_the_longest_rule_over_others(spark):
    cases = {
        "https://casino.ORG/x": ("casino.org", "/x", "org/", "allow"),
        "http://m.example.org/es/1?q=/": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2#a": ("example.org", "/en/2", "example.org", "block"),
        "http://myexample.org/en/1": ("myexample.org", "/en/1", "org/", "allow"),
        "http://casinobonus.org": ("casinobonus.org", "", None, "block"),
        "casinobonus.org/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a://É.example.net?x": ("É.example.net", "", None, "allow"),
        "x://y://casinobonus": ("y:", "//casinobonus", None, "block"),
    }
    pages = spark.createDataFrame([(u, 1, "kept") for u in [*cases, *cases]], "url string, host int, note string")
    judged = url_filter.judge_urls(pages.repartition(3), url_filter.train_urls(SHARES), RULES).collect()
    assert len(judged) == 2 * len(cases)
    for r in judged:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url] and r.note == "kept"
    assert url_filter.judge_urls(pages.limit(0), url_filter.train_urls({}), RULES).count() == 0


def test_shares_count_all_words_of_all_texts(spark):
    texts = [("Über uns. the THE", 1), (None, 2), ("", 3), ("the " * 396, 4), ("x" * 30, 5)]
    shares = url_filter.word_shares(spark.createDataFrame(texts, "text string, word int"))
    assert shares == {"the": 398 / 400, "über": 1 / 400, "uns": 1 / 400}
    assert url_filter.word_shares(spark.createDataFrame([], "text string")) == {}
