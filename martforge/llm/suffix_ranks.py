"""Search for words with one error, in an index of suffix ranks.

The words lie in one delimited text that is read from their ends.  All its
suffixes are ranked, and what stands before each suffix is kept in rank order
(the Burrows-Wheeler transform).  The words that begin with some letters then
own an interval of ranks, and one more letter narrows the interval by two
binary searches.  Millions of words advance together, letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Codes beyond all characters, for the marks that tell groups of words apart.
MARKS = 0x110000


def spelled(words: Sequence[str], marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words, each led by its mark, and where each begins (with the end last)."""
    codes = np.frombuffer("".join(["\0" + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    codes[starts[:-1]] = MARKS + marks
    return codes, starts


def ranked(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order; ``text`` ends with a symbol that occurs once."""
    rank, length = np.unique(text, return_inverse=True)[1], 1
    while True:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:]
        key = rank * (len(text) + 1) + following
        order = np.argsort(key)
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = steps
        if steps[-1] == len(text) - 1:
            return order
        length *= 2


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items: whose it is, and its number there from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class SuffixRanks:
    """An index of marked words; ``marks`` are small numbers, and a search finds only words with its own mark."""

    def __init__(self, words: Sequence[str], marks: np.ndarray):
        codes, starts = spelled(words, marks)
        self.symbols = np.unique(codes)
        word = np.repeat(np.arange(len(words)), np.diff(starts))
        # From the last letter of each word to its mark, then its delimiter; delimiters are the lowest symbols and all differ.
        place = starts[word] + starts[word + 1] - 1 - np.arange(len(codes)) + word
        text = np.empty(len(codes) + len(words), np.int64)
        text[place] = len(words) + np.searchsorted(self.symbols, codes)
        text[starts[1:] + np.arange(len(words))] = np.arange(len(words))
        order = ranked(text)
        before = text[order - 1]
        # Delimiters count as one symbol, 0; the letters follow from 1.
        self.before = np.maximum(before - len(words) + 1, 0)
        self.by_symbol = np.argsort(self.before, kind="stable")
        self.size = len(text)
        self.keys = self.before[self.by_symbol] * self.size + self.by_symbol
        # A suffix that follows a delimiter is a whole word; its delimiter tells the word before it.
        self.word = np.where(before < len(words), (before + 1) % len(words), -1)
        self.n_words = len(words)

    def narrow(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How the bounds ``rank`` move when ``symbol`` is added."""
        return np.searchsorted(self.keys, symbol * self.size + rank)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with each letter that can follow there."""
        wide = high - low > len(self.symbols)
        owner, nth = spread(np.where(wide, len(self.symbols), high - low))
        symbol = np.where(wide[owner], nth + 1, self.before[np.minimum(low[owner] + nth, self.size - 1)])
        pairs = np.unique(owner * (len(self.symbols) + 1) + symbol)
        owner, symbol = np.divmod(pairs, len(self.symbols) + 1)
        return owner[symbol > 0], symbol[symbol > 0]

    def one_error(self, words: Sequence[str], marks: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) that differ by one letter.

        The letter is inserted, deleted or replaced after the first ``exact``
        letters, which must agree.  Each pair comes once.
        """
        codes, starts = spelled(words, marks)
        codes = np.append(np.searchsorted(self.symbols, codes), 0)
        known = np.append(self.symbols, -1)[codes[:-1]] == spelled(words, marks)[0]
        # Letters that the index lacks match nothing.
        codes = np.where(np.append(known, False), codes + 1, len(self.symbols) + 1)
        ends, free = starts[1:], starts[:-1] + 1 + exact
        who = np.arange(len(words))
        at, low, high = starts[:-1].copy(), np.zeros_like(who), np.full_like(who, self.n_words)
        erred = np.empty((4, 0), np.int64)
        found = []
        while len(who) or erred.shape[1]:
            # Words with their error behind them go on exactly.
            done = erred[1] == ends[erred[0]]
            w, _, lo, hi = erred[:, done]
            first, last = self.narrow(np.zeros_like(lo), lo), self.narrow(np.zeros_like(hi), hi)
            owner, nth = spread(last - first)
            found.append((w[owner], self.word[self.by_symbol[first[owner] + nth]]))
            w, p, lo, hi = erred[:, ~done]
            ahead = [np.stack([w, p + 1, self.narrow(codes[p], lo), self.narrow(codes[p], hi)])]
            # The others may err here.  Runs of one letter are changed only at their end, so that no pair comes twice.
            open_ = np.flatnonzero(at >= free[who])
            w, p, lo, hi = who[open_], at[open_], low[open_], high[open_]
            inside = p < ends[w]
            owner, symbol = self.choices(lo, hi)
            other = ~inside[owner] | (symbol != codes[p[owner]])
            owner, symbol = owner[other], symbol[other]
            lo2, hi2 = self.narrow(symbol, lo[owner]), self.narrow(symbol, hi[owner])
            ahead.append(np.stack([w[owner], p[owner], lo2, hi2]))
            replaced = inside[owner]
            ahead.append(np.stack([w[owner], p[owner] + 1, lo2, hi2])[:, replaced])
            deleted = inside & ((p + 1 == ends[w]) | (codes[np.minimum(p + 1, len(codes) - 1)] != codes[p]))
            ahead.append(np.stack([w, p + 1, lo, hi])[:, deleted])
            erred = np.concatenate(ahead, axis=1)
            erred = erred[:, erred[2] < erred[3]]
            going = at < ends[who]
            who, at, low, high = who[going], at[going], low[going], high[going]
            low, high, at = self.narrow(codes[at], low), self.narrow(codes[at], high), at + 1
            going = low < high
            who, at, low, high = who[going], at[going], low[going], high[going]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (who, who)
