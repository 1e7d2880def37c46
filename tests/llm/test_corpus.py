"""The corpus operators against plain versions of what they compute.

All texts, credentials, pages and vectors below are made up for the tests.
"""

import datetime as dt
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martforge.llm import (
    bpe, html_examples, html_text, licenses, order_hash, packing, queries, secret_scan, sharding, simhash, toxicity,
    vector_search,
)
from martforge.llm.components import connected_components

LONG = "word " * 9000
KEY = "AKIA" + "ABCDEFGH12345678"
ODD = [
    (1, "The cat sat on the mat. It slept!"), (2, "The cat sat on the mat. It slept!"), (3, None), (4, ""), (5, "  \n "),
    (6, LONG), (7, "aaaaaaaaaaaaaa ΟΔΥΣΣΕΥΣ I'm <|endoftext|> 中文 ½\x1c x"), (8, f'token = "{"ab12" * 8}" and {KEY}'),
    (9, LONG + "end"), (9, "a row that repeats an id"), (None, "a row without an id"),
]


@pytest.fixture(scope="module")
def odd(spark):
    # An extra column named like an output of several operators.
    rows = [(*r, "kept", dt.date(2024, 1, 1)) for r in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, day date").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


def test_encoding_equals_the_tokenizers_library(odd, vocabulary):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(vocabulary)
    rows = bpe.encode_documents(odd, vocabulary).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens) == (" ".join(map(str, ids)), len(ids))
        assert r.decoded == known.decode(ids, skip_special_tokens=False)


def test_words_are_encoded_anew_when_the_memory_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KNOWN_WORDS", 10)
    texts = [f"number{i} word{i % 7} other" for i in range(50)]
    small = [x.tolist() for x in bpe.WordBpe(vocabulary).encode(texts)]
    monkeypatch.undo()
    assert small == [x.tolist() for x in bpe.WordBpe(vocabulary).encode(texts)]


def test_packing_places_every_token_once(odd, vocabulary):
    rows = packing.pack_documents(odd.where("doc_id is not null and doc_id < 9"), vocabulary, length=256).collect()
    encoder = bpe.WordBpe(vocabulary)
    for doc_id, text in ODD[:8]:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.append(encoder.encode([text])[0], 1).astype("<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in pieces) == ids
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 256


def test_cuts_cost_as_little_as_any():
    random = np.random.default_rng(1)
    for _ in range(200):
        positions = [0, *np.cumsum(random.integers(1, 7, random.integers(1, 12))).tolist()]
        penalties = [0, *random.choice([0, 3], len(positions) - 1).tolist()]
        best = [0.0]
        for j in range(1, len(positions)):
            gaps = [(best[i], positions[j] - positions[i]) for i in range(j)]
            best.append(min(c + 10 - g for c, g in gaps if g <= 10) + penalties[j])
        cuts = packing.choose_cuts(positions, penalties, 10)
        cost = sum(10 - (b - a) + penalties[positions.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[-1]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_and_groups_equal_brute_force(odd, spark):
    got = {(r.doc_id, r.text): r.simhash for r in simhash.add_fingerprint(odd).collect()}
    assert all(got[d, t] % 2**64 == plain_simhash(t) for d, t in ODD)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(odd).collect()}
    assert groups[2] == 1 and groups[4] == groups[5] == 3 and groups[6] == 6


def test_near_fingerprints_lose_no_pair(spark):
    random = np.random.default_rng(2)
    prints = set(random.integers(-(2**63), 2**63 - 1, 60).tolist())
    for p in list(prints):
        for _ in range(3):
            flips = sum(1 << int(b) for b in random.choice(64, random.integers(1, 5), replace=False))
            prints.add(int(np.uint64((p ^ flips) % 2**64).astype(np.int64)))
    expected = {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    df = spark.createDataFrame([(p,) for p in prints], "simhash bigint")
    assert {tuple(r) for r in simhash.near_fingerprints(df).collect()} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert not connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect()


def test_secrets_are_found_and_masked(odd):
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(odd).collect()}
    assert found[8] == f"assign:0:41,hex:9:41,access:47:{47 + len(KEY)}"
    assert found[1] == found[3] == found[4] == ""
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(odd).collect()}
    assert masked[8].text == '[assign]" and [access]' and masked[8].ids == "kept" and masked[3].text is None


@pytest.mark.parametrize("rule", secret_scan.RULES, ids=lambda r: r.kind)
def test_trigram_queries_let_every_match_pass(rule):
    samples = [
        'Password: "hunter22"', "api_key=abcdef9", "APIKEY = 123456", KEY, "0123456789abcdef" * 2,
        "-----BEGIN RSA PRIVATE KEY-----\nabc\n-----END RSA PRIVATE KEY-----", "eyJhbGciOiJI.eyJzdWIiOiIx.abc",
        "ghp_" + "a1" * 18, "https://user:pass@example.com", "nothing here",
    ]
    query = secret_scan.trigram_query(rule.pattern, rule.flags)
    index = {g: np.array([g in s.lower() for s in samples]) for g in secret_scan.trigrams(query)}
    passed = secret_scan.matching(query, index, len(samples))
    matches = [bool(re.search(rule.pattern, s, rule.flags)) for s in samples]
    assert any(matches) and all(p or not m for p, m in zip(passed, matches))


def test_toxicity_is_learned_from_document_labels(odd):
    random = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ana", "eto", "iri", "olu")]
    texts, labels = [], []
    for i in range(600):
        sentences = [" ".join(random.choice(words, 8)) + "." for _ in range(random.integers(1, 9))]
        labels.append(int(i % 5 == 0))
        if labels[-1]:
            sentences[random.integers(len(sentences))] = "what a nasty rotter " + random.choice(words) + "."
        texts.append(" ".join(sentences))
    model = toxicity.fit(texts[:450], labels[:450])
    scores = [toxicity.noisy_or(np.array([p for *_, p in model.sentences(t)])) for t in texts[450:]]
    assert np.mean([(s >= 0.3) == bool(y) for s, y in zip(scores, labels[450:])]) > 0.97
    (a, b, chance), = [s for s in model.sentences("All is well. You nasty rotter. Bye.") if s[2] > 0.5]
    assert (a, b) == (12, 30)
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(odd, model).collect()}
    assert len(scored) == 10 and scored[3] == scored[4] == 0


def test_copies_do_not_use_up_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_TRAINING_DOCUMENTS", 60)
    texts = [(f"you nasty rotter {i}." if i % 2 else f"a calm day {i}.", i % 2) for i in range(40)]
    # Of these harmless texts, the one with the lowest hash has more copies than the sample holds.
    harmless = spark.createDataFrame([(f"fine weather {i}.", 0) for i in range(500)], "text string, toxic int")
    copied = harmless.orderBy(F.xxhash64("text")).first().text
    labelled = spark.createDataFrame(texts + [(copied, 0)] * 100, "text string, toxic int")
    model = toxicity.train_toxicity(labelled)
    assert model.sentences("You nasty rotter.")[0][2] > 0.5 and not [s for s in model.sentences(copied) if s[2] > 0.5]


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-60, 60, (700, 24))
    vectors[100:300] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(4)
    got = defaultdict(list)
    for r in vector_search.top_k(df.where("vec_id % 50 = 0"), df, 10).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 700, 50))
    for q in got:
        scores = sorted(((i, int(v @ vectors[q])) for i, v in enumerate(vectors) if i != q), key=lambda x: (-x[1], x[0]))
        assert got[q] == scores[:10]


def test_order_hash_follows_edits(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    text = random.choice(words, 600).tolist()
    edited, moved = text[:480] + random.choice(words, 120).tolist(), text[300:] + text[:300]
    rows = [(1, text), (2, text), (3, edited), (4, moved), (5, random.choice(words, 600).tolist())]
    texts = [(i, " ".join(t)) for i, t in rows] + [(6, None), (7, ""), (8, "one")]
    df = order_hash.order_min_hash(spark.createDataFrame(texts, "k bigint, text string"), ["k"])
    prints = {r.k: set(r.fingerprint) for r in df.collect()}
    like = lambda a, b: len(prints[a] & prints[b]) / order_hash.VALUES
    assert prints[1] == prints[2] and not prints[6] and not prints[7] and len(prints[8]) == 1
    assert like(1, 3) > 0.4 > 0.1 > like(1, 5) and like(1, 4) < 1


def test_page_text_keeps_the_article(spark):
    pages = [(i, p) for i, p in enumerate(html_examples.PAGES)] + [(90, None), (91, ""), (92, "<p>open <b>tags")]
    df = html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, html string"))
    got = {r.page_id: r.text for r in df.collect()}
    assert got[90] == got[91] == ""
    kept = Counter(line.startswith(html_examples.MAIN) for i in range(len(html_examples.PAGES)) for line in got[i].split("\n"))
    main = sum(p.count(html_examples.MAIN) for p in html_examples.PAGES)
    # Two short lines without links or telling names around them pass for main text.
    assert kept[True] == main and kept[False] <= 2
    # A page unlike the examples: script text, references, a form and comments.
    page = (
        '<nav><a href="x">Home</a></nav><script>var a = "<p>no</p>";</script><article><h1>Tea &amp; cake</h1><p>It&#39;s\n\n'
        ' four o&rsquo;clock.<br>Sit down.</p><form><p>Your name</p></form><div class="reader-comments"><p>Nice!</p></div></article>'
    )
    assert html_text.main_text(page, html_text.train_tree(html_examples.PAGES)) == "Tea & cake\nIt's four o’clock. Sit down."


@pytest.mark.parametrize("wrapper", ["form id='aspnetForm'", "div class='layout has-sidebar'"])
def test_wrappers_of_a_page_keep_its_article(wrapper):
    text = "The ferry runs every hour from the first of May until the end of October."
    page = f"<{wrapper}><article><p>{text}</p><aside><p>{text}</p></aside></article><aside><article><p>{text}</p></article></aside>"
    assert html_text.main_text(page, html_text.train_tree(html_examples.PAGES)) == text


@pytest.mark.parametrize("name", [
    "form id='aspnetForm'", "div class='layout has-sidebar'", "div class='comments-open'", "div id='privacy-law'",
    "div id='social-history'", "div",
])
@pytest.mark.parametrize("all_within", [True, False])
def test_misleading_names_keep_the_article(name, all_within):
    """Made-up pages without an article element: the text stays, menus and comments go."""
    text = ["Ferries", "The ferry runs every hour from the first of May until the end of October.", "Short one."]
    article = f"<h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p>"
    menu = "<nav><a href='/'>Home</a></nav>"
    rest = "<div class='comments'><p>I took that ferry once and it was late by an hour.</p></div><footer>All rights reserved</footer>"
    end = name.split()[0]
    page = f"<{name}>{menu}{article}{rest}</{end}>" if all_within else f"{menu}<{name}>{article}</{end}>{rest}"
    assert html_text.main_text(page, html_text.train_tree(html_examples.PAGES)).split("\n") == text


def test_anchors_are_no_links_and_formulas_stay():
    page = "<a name='top'><p>The boats leave the upper pier at noon and return before dark.</p><p>Take <math><mi>x</mi><mo>+</mo>" \
        "<mn>1</mn><annotation>x+1</annotation></math> boats for x guests.</p>"
    want = "The boats leave the upper pier at noon and return before dark.\nTake x+1 boats for x guests."
    assert html_text.main_text(page, html_text.train_tree(html_examples.PAGES)) == want


def test_licenses_and_their_inheritance(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/code.py", "x = 1"), ("a/b/own.py", "Some code\nLicensed under the "
        "Apache License, Version 2.0.\nMore code, with many more words than the statement above has, so that it is no licence text."),
        ("c/code.py", None), ("c/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("c/d/e/f.py", ""), ("top.py", "the license of my car"), (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.license, r.found_in) for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/code.py": ("MIT", "a/"), "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "c/code.py": (None, None), "c/d/COPYING": ("GPL-3.0", "c/d/COPYING"), "c/d/e/f.py": ("GPL-3.0", "c/d/"), "top.py": (None, None),
    }


def test_only_licence_texts_license_their_folder(spark, scratch):
    mit = dict(licenses.full_texts())["MIT"]
    statement = "Was orer.\nThis work is licensed under the GNU General Public License, version 3."
    rows = [
        (1, "a", statement), (2, "a", "x"), (3, "b", "Copyright 2020 A. Person\n\n" + mit), (4, "b", "x"),
        (5, None, mit), (6, None, "x"), (7, "c", "x"), (8, "d", "# " + mit.replace("\n", "\n# ") + "\nx = 1"), (9, "d", "x"),
    ]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.license for r in queries.document_licenses(spark, scratch).collect()}
    assert got == {1: "GPL-3.0", 2: None, 3: "MIT", 4: "MIT", 5: "MIT", 6: None, 7: None, 8: "MIT", 9: None}


def test_headers_are_compared_whole(spark):
    def comment(text):
        return "\n".join(f"# {line}".rstrip() for line in text.split("\n")) + "\nimport os\nprint(os.name)\n"

    gnu = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
    full = dict(licenses.full_texts())
    story = "The boat lay in the yard for three summers, and every evening he sat in it and read the paper."
    files = {f"{n}.py": (comment(full[n]), n) for n in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")}
    files |= {f"{v}.py": (comment(gnu.format(v)), f"GPL-{v}.0") for v in (2, 3)}
    files |= {f"full/{n}/text": (t, n) for n, t in full.items()}
    files |= {"amid": (f"{story}\n\n{full['BSD-3-Clause']}\n\n{story}", "BSD-3-Clause"), "none": (f"{story}\n\n4.0\n\n{story}", None)}
    df = spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.find_licenses(df).collect()} == {p: n for p, (_, n) in files.items()}


def test_shards_are_even_and_keep_groups_together(spark):
    # One group holds a third of all rows, more than a shard may.
    rows = [(i, 0 if i % 3 == 0 else i // 4 if i % 2 else None) for i in range(1200)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, g bigint"), 7, "g").collect()
    assert len(placed) == 1200 and len({r.doc_id for r in placed}) == 1200
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert len(shards) == 7 and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    groups = defaultdict(set)
    for r in placed:
        if r.g:
            groups[r.g].add(r.shard)
    assert np.mean([len(s) == 1 for s in groups.values()]) > 0.9
    assert not sharding.assign_shards(spark.createDataFrame([], "doc_id bigint, g bigint"), 7, "g").collect()


def test_queries_give_every_document(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = queries.table(spark, root, "documents").count()
    scores = queries.toxicity_scores(spark, root).collect()
    assert len(scores) == n and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scores)
    assert queries.document_licenses(spark, root).count() == n


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert not bpe.encode_documents(none, vocabulary).collect()
    assert not packing.pack_documents(none, vocabulary).collect()
    assert not simhash.near_duplicate_groups(none).collect()
    assert not secret_scan.mask_secrets(none).collect()
    assert not order_hash.with_edited_text(none).collect()
    assert toxicity.train_toxicity(none.selectExpr("text", "0 as toxic")).weights == {}
