"""Byte-pair encoding with word-end symbols, many words at a time.

The symbols of all words that a batch brings for the first time lie in one
flat array.  Each merge round looks every adjacent pair up by binary search
in the sorted pair keys, finds the lowest rank within each word, and merges
all its occurrences at once; words without a known pair leave the array.
A text is then the concatenation of its words' ids.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame

from martforge.llm.batches import add_columns

# Unicode white space; U+001C to U+001F are symbols here.
WHITE = "\t-\r \x85\xa0  -     　"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d|"
PIECES = ENDINGS + r"\p{L}+|\p{N}|[^" + WHITE + r"\p{L}\p{N}]+"
LATIN_PIECES = ENDINGS + r"[^\W\d_]+|\d|(?:[^" + WHITE + r"\w]|_)+"
WORD_END = "</w>"
# Words remembered per task; beyond that the memory starts anew.
MAX_KNOWN_WORDS = 150_000
NO_PAIR = np.iinfo(np.int64).max


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file (a few megabytes), to hand to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file of lower-cased words with end symbols."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self.size = max(self.tokens) + 1
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.final = np.array([ids[s + WORD_END] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.ranks], made[self.ranks]
        self.pieces = regex.compile(PIECES)
        # The standard module is faster, and finds the same in Latin texts without numerals such as a half.
        self.plain = re.compile(LATIN_PIECES)
        self.unusual = re.compile("[¹²³¼½¾ɐ-\U0010ffff]")
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.special_ids = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.known = dict(self.special_ids)

    def look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merge rank of each symbol pair and its place among the sorted pairs."""
        keys = first * self.size + second
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), at

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word as 32-bit numbers, merged in rounds over one flat array."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes) - 1
        symbols = self.inner[flat]
        symbols[ends] = self.final[flat[ends]]
        word = np.repeat(np.arange(len(raw)), sizes)
        rank, at = self.look_up(symbols[:-1], symbols[1:])
        rank = np.r_[np.where(word[1:] == word[:-1], rank, NO_PAIR), NO_PAIR]
        at = np.r_[at, 0]
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            ended = lowest == NO_PAIR
            merging = (rank == lowest) & ~ended
            # In a run such as "aaaa" the pairs overlap; every other one is merged, from the left.
            index = np.arange(len(symbols))
            run_start = np.maximum.accumulate(np.where(merging & ~np.r_[False, merging[:-1]], index, 0))
            left = np.flatnonzero(merging & ((index - run_start) % 2 == 0))
            symbols[left] = self.made[at[left]]
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            kept = ~ended
            kept[left + 1] = False
            symbols, word, rank, at = symbols[kept], word[kept], rank[kept], at[kept]
            # Only pairs that touch a merged symbol are new.
            touched = np.zeros(len(symbols) + 1, bool)
            merged = np.cumsum(kept)[left]
            touched[merged] = touched[merged - 1] = True
            rank[touched[1:]] = NO_PAIR
            changed = np.flatnonzero(touched[1:-1] & (word[1:] == word[:-1]))
            rank[changed], at[changed] = self.look_up(symbols[changed], symbols[changed + 1])
        order = np.concatenate(done_words)
        merged = np.concatenate(done_symbols)[np.argsort(order, kind="stable")].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(order, minlength=len(words)))).tolist()
        return [merged[a:b] for a, b in zip([0, *stops], stops)]

    def words(self, text: str) -> list[str]:
        """The lower-cased words, numerals and runs of signs of a text; special tokens written out in it stay whole."""
        if "<|" in text and (parts := self.split_special.split(text))[1:]:
            return [w for p in parts for w in ([p] if p in self.special else self.words(p))]
        if text.isascii():
            return self.plain.findall(text.lower())
        # Capital sigma is lower-cased alike at the end of a word and inside it.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (self.pieces if self.unusual.search(text) else self.plain).findall(text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's token ids (unsigned 32-bit); a missing text counts as empty."""
        out: list[np.ndarray] = []
        while len(out) < len(texts):
            # A block of texts at a time, so that the words remembered stay bounded.
            block, size = [], 0
            for text in texts[len(out):]:
                block.append(self.words(text or ""))
                size += len(block[-1])
                if size > MAX_KNOWN_WORDS // 2:
                    break
            used = set().union(*block)
            new = used - self.known.keys()
            if len(self.known) + len(new) > MAX_KNOWN_WORDS:
                self.known = dict(self.special_ids)
                new = used - self.known.keys()
            if new := list(new):
                self.known.update(zip(new, self.merge(new)))
            out += [np.frombuffer(b"".join(map(self.known.__getitem__, c)), "<u4") for c in block]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, joined by spaces (the vocabulary names no other decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``documents`` with the tokens of each text.

    Adds ``n_tokens``, ``ids`` (decimal token ids joined by one space) and
    ``decoded`` (the tokens those ids stand for).  One row per input row; a
    missing or empty text has no tokens and empty ``ids`` and ``decoded``.
    """

    def start():
        bpe = WordBpe(vocabulary)
        number = {i: str(i) for i in bpe.tokens}

        def run(texts):
            coded = bpe.encode(texts)
            written = [" ".join(map(number.__getitem__, ids.tolist())) for ids in coded]
            return [list(map(len, coded)), written, list(map(bpe.decode, coded))]

        return run

    return add_columns(documents, [text], {"n_tokens": "bigint", "ids": "string", "decoded": "string"}, start)
