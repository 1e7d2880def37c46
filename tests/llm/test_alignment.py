"""Token alignment against a plain comparison of all tokens; the texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martforge.llm import alignment, queries
from martforge.llm.bpe import byte_symbols
from martforge.llm.token_fragments import EDGE, Aligner, windows


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{queries.BYTE_VOCABULARY_FILE}") as a, open(f"{folder}/{queries.PIECE_MODEL_FILE}", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def plain(files):
    """A function of a text: the tokens of both libraries as (id, first byte, last byte), or None."""
    known = Tokenizer.from_str(files[0])
    known.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    value = {c: b for b, c in enumerate(byte_symbols())}

    def placed(tokens, text):
        out, at = [], 0
        for i, spelled in tokens:
            out.append((i, at, at + len(spelled)))
            at += len(spelled)
        return out if b"".join(s for _, s in tokens) == text else None

    def run(text):
        if not text:
            return None
        a = [(i, bytes(value[c] for c in known.id_to_token(i))) for i in known.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text):
            p = pieces.id_to_piece(i)
            b.append((i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()))
        a, b = (placed(t, (" " + text).encode()) for t in (a, b))
        return (a, b) if a and b else None

    return run


def described(found):
    """The groups as text, and each linked pair with its links."""
    if not found:
        return "", Counter()
    a, b = found
    common = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [
        "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
        for low, high in zip([0, *common], common)
    ]
    return ";".join(groups), Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)


TEXTS = [
    "Hello world, it's 12 o'clock!", "naïve  café ﬁ <|endoftext|> <s> <0x41>", None, "", " ", "\n\n x \t", "a ▁ void text",
    "中文没有空格" * 30, "word " * 70 + "nowordends" * 20, "x" * 300, "Hello world, it's 12 o'clock!", "é \x00 \x1c \x85 end",
]


def test_alignment_and_scores_equal_a_plain_comparison(spark, files, plain, monkeypatch):
    # Short ranges and few frequent pairs, so that the ways of long texts and of rare pairs are taken too.
    monkeypatch.setattr(alignment, "RANGE", 40)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(alignment, "FREQUENT", 1 / 100)
    rows = [(i // 2 if i > 8 else i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, key string, part int").repartition(3)
    size = alignment.vocabulary_size(files[1])
    got = alignment.score_links(alignment.align_tokens(documents, *files), size).collect()

    expected = [(i, plain(t)) for i, t, *_ in rows]
    links = [described(f)[1] for _, f in expected]
    total = sum(links, Counter())
    highest = {}
    for (_, b), n in total.items():
        highest[b] = max(highest.get(b, 0), n)
    wanted = [
        (i, len(f[0]) if f else 0, len(f[1]) if f else 0, g.count(";") + bool(g), sum(c.values()),
         sum(n for p, n in c.items() if total[p] == highest[p[1]]), sum(n * total[p] for p, n in c.items()), g)
        for (i, f), c, g in ((e, c, described(e[1])[0]) for e, c in zip(expected, links))
    ]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r[n] for n in names) for r in got) == Counter(wanted)


def test_fragments_compose_in_any_order(files, plain):
    rng, aligner = random.Random(1), Aligner(*files)
    bits = ["abc", "the ", "  ", "\n", " int", "er", "national ", "中", "é", "12", ", ", "'s", " "]
    for _ in range(60):
        text = "".join(rng.choices(bits, k=rng.randint(1, 120)))
        parts = [aligner.fragment(*w) for w in windows(text, rng.randint(1, 40))]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [aligner.compose(*parts[i : i + 2])]
        whole = aligner.compose(aligner.compose(EDGE, parts[0]), EDGE)
        groups, links = described(plain(text))
        got = Counter()
        for pair, n in zip(whole.pairs.tolist(), whole.counts.tolist()):
            got[divmod(pair, aligner.n_pieces)] += n
        assert (whole.groups, got) == (groups, links)


def test_packaged_query_digests_every_document(spark, plain):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in queries.table(spark, root, "documents").collect()}
    rows = queries.token_alignment(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in sorted(rows, key=lambda r: r.doc_id)[::12]:
        groups, links = described(plain(texts[r.doc_id]) if len(texts[r.doc_id] or "") < 3000 else None)
        if groups:
            assert (r.groups_sha256, r.n_links) == (hashlib.sha256(groups.encode()).hexdigest(), sum(links.values()))


def test_an_empty_table_has_no_alignment(spark, files):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.score_links(alignment.align_tokens(documents, *files), 32000).collect() == []
