"""Alignment of two tokenizers' tokens within byte ranges of a text, and its composition.

Tokens of both tokenizers are grouped at every byte where a token of each
ends.  A byte range of a text knows its inner groups, but not what lies beyond
its ends: its fragment keeps the tokens before the first common end and those
after the last open.  Fragments compose: open tokens that meet form one more
group.  Composition is associative, so neighbours may be joined in any order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from martforge.llm.bpe import byte_symbols
from martforge.llm.suffix_ranks import spread

# How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token of either vocabulary reaches across the start of a single space between two other characters.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Fragment(NamedTuple):
    """The alignment of a byte range.

    Without any common end all tokens are in ``a1`` and ``b1``; else these
    lead to the first one, ``a2`` and ``b2`` follow the last one, and the
    other fields describe the groups between.
    """

    closed: bool
    a1: Sequence[int] = ()
    b1: Sequence[int] = ()
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: Sequence[int] = ()
    counts: Sequence[int] = ()
    a2: Sequence[int] = ()
    b2: Sequence[int] = ()


# The start or end of a text is an end of both tokenizers.
EDGE = Fragment(True)


class Summary(NamedTuple):
    """Per text of a batch: number of groups and links, the groups as text, and distinct pairs with their links."""

    n_groups: np.ndarray
    n_links: np.ndarray
    groups: pa.StringArray
    offsets: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


class Aligner:
    """Two tokenizers: a byte-level vocabulary (A) and a sentence piece model (B), from their files' contents."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        value = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(value[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [
            bytes.fromhex(BYTE_PIECE.fullmatch(p)[1]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.n_pieces = len(b_bytes)
        self.spelled = [pa.array(t, pa.binary()) for t in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(x) for x in t]) for t in (a_bytes, b_bytes)]
        # Each id as it is written inside a group, at the end of its side, and at the end of the text.
        written = [f"{i}{end}" for ids, stop in ((a_bytes, "|"), (b_bytes, ";")) for i in range(len(ids)) for end in (",", stop, "")]
        self.written = pa.array(written, pa.string())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Tokens of each text, which begins with a space; None where a tokenizer does not keep its bytes."""
        both = [[self.a.encode_to_numpy(t).astype(np.int64) for t in texts],
                [np.array(ids, np.int64) for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]]
        kept = np.ones(len(texts), bool)
        for tokens, spelled in zip(both, self.spelled):
            taken = spelled.take(pa.array(np.concatenate([*tokens, np.empty(0, np.int64)])))
            places = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
            data = memoryview(taken.buffers()[2] or b"").cast("B")
            ends = places[np.cumsum([0, *map(len, tokens)])]
            kept &= [data[ends[i] : ends[i + 1]] == t.encode() for i, t in enumerate(texts)]
        return [(a, b) if k else None for a, b, k in zip(*both, kept)]

    def summarise(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Summary:
        """Groups and links of token runs that span the same bytes."""
        n = len(texts)
        cut_a, cut_b = (np.cumsum([0, *(len(t[side]) for t in texts)]) for side in (0, 1))
        a, b = (np.concatenate([*(t[side] for t in texts), np.empty(0, np.int64)]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # The B token that holds each A token's last byte, and whether both end there.
        last = np.searchsorted(ends_b, ends_a)
        closed = ends_b[last] == ends_a
        closed_b = np.zeros(len(b), bool)
        closed_b[last[closed]] = True
        first = np.concatenate([[0], (last + closed)[:-1]])[: len(a)]
        owner, nth = spread(last - first + 1)
        text = np.repeat(np.arange(n), np.diff(cut_a))
        size = len(self.sizes[0]) * self.n_pieces
        keys, counts = np.unique(text[owner] * size + a[owner] * self.n_pieces + b[first[owner] + nth], return_counts=True)
        links = np.concatenate([[0], np.cumsum(last - first + 1)])[cut_a]
        groups = np.concatenate([[0], np.cumsum(closed)])[cut_a]
        # Of each group, first its A tokens are written, then its B tokens.
        stops_a, stops_b = np.flatnonzero(closed) + 1, np.concatenate([[0], np.flatnonzero(closed_b) + 1])
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + stops_b[np.cumsum(closed) - closed]] = 3 * a + closed
        ending = closed_b.astype(np.int64)
        ending[cut_b[1:][np.diff(cut_b) > 0] - 1] = 2
        codes[np.arange(len(b)) + stops_a[np.cumsum(closed_b) - closed_b]] = 3 * (len(self.sizes[0]) + b) + ending
        taken = self.written.take(pa.array(codes))
        if len(taken):
            places = np.frombuffer(taken.buffers()[1], np.int32)[cut_a + cut_b]
            written = pa.StringArray.from_buffers(n, pa.py_buffer(places.tobytes()), taken.buffers()[2])
        else:
            written = pa.array([""] * n, pa.string())
        offsets = np.searchsorted(keys, np.arange(n + 1) * size)
        return Summary(np.diff(groups), np.diff(links), written, offsets, keys % size, counts)

    def between(self, a1: Sequence[int], b1: Sequence[int], a: np.ndarray, b: np.ndarray, a2: Sequence[int], b2: Sequence[int]) -> Fragment:
        """The fragment of groups ``a`` and ``b`` with open tokens on both sides."""
        s = self.summarise([(a, b)])
        return Fragment(True, a1, b1, len(a), len(b), int(s.n_groups[0]), int(s.n_links[0]), s.groups[0].as_py(), s.pairs, s.counts, a2, b2)

    def fragment(self, window: str, low: int, high: int) -> Fragment | None:
        """The alignment of the bytes from ``low`` to ``high`` of ``window``, a text from one safe cut to another.

        None if a tokenizer does not keep the window's bytes.
        """
        tokens = self.encode([window])[0]
        if tokens is None:
            return None
        ends = [np.cumsum(size[t]) for size, t in zip(self.sizes, tokens)]
        own = [(e > low) & (e <= high) for e in ends]
        (a, b), (ends_a, ends_b) = [t[o] for t, o in zip(tokens, own)], [e[o] for e, o in zip(ends, own)]
        common = np.intersect1d(ends_a, ends_b)
        if not len(common):
            return Fragment(False, a, b)
        a1, a2 = np.searchsorted(ends_a, common[[0, -1]]) + 1
        b1, b2 = np.searchsorted(ends_b, common[[0, -1]]) + 1
        return self.between(a[:a1], b[:b1], a[a1:a2], b[b1:b2], a[a2:], b[b2:])

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        join = lambda x, y: np.concatenate([x, y]).astype(np.int64)
        if not right.closed:
            if not left.closed:
                return Fragment(False, join(left.a1, right.a1), join(left.b1, right.b1))
            return left._replace(a2=join(left.a2, right.a1), b2=join(left.b2, right.b1))
        if not left.closed:
            return right._replace(a1=join(left.a1, right.a1), b1=join(left.b1, right.b1))
        middle = self.between((), (), join(left.a2, right.a1), join(left.b2, right.b1), (), ())
        parts = (left, middle, right)
        return Fragment(
            True, left.a1, left.b1, *(sum(p[i] for p in parts) for i in range(3, 7)),
            ";".join(p.groups for p in parts if p.groups), *(np.concatenate([p[i] for p in parts]).astype(np.int64) for i in (8, 9)),
            right.a2, right.b2,
        )


def windows(text: str, length: int) -> list[tuple[str, int, int]]:
    """``text``, led by a space, as ranges of ``length`` characters: (window, first byte, last byte).

    A range may begin and end within words.  Its window reaches to the safe
    cuts around it, so that its tokens are those of the whole text.  Where a
    range would hold no safe cut, it is joined to the one before.
    """
    text = " " + text
    ranges = [(0, 0)]
    for at in range(length, len(text), length):
        cut = at + 1
        while (cut := text.rfind(" ", ranges[-1][0] + 1, cut)) > 0 and not SAFE_CUT.match(text, cut):
            pass
        if cut > 0:
            ranges.append((at, cut))
    out = []
    for (at, cut), (end, _) in zip(ranges, [*ranges[1:], (len(text), 0)]):
        after = SAFE_CUT.search(text, end)
        window = text[cut : after.start() if after else len(text)]
        low = len(text[cut:at].encode())
        out.append((window, low, low + len(text[at:end].encode())))
    return out
