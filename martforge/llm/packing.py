"""Packing of tokenized documents into fixed-length training sequences.

Documents keep their order.  Within a task they form one stream of tokens,
which is cut into windows of at most the sequence length.  Cuts lie at
document ends, at sentence ends or, in sentences of many tokens, at regular
steps.  Dynamic programming picks the cuts with the least padding plus
penalties for dividing documents: the cost of a window that ends at a cut is
the smallest (cost + position) among the cuts within reach, plus a term of
the end alone, so a monotone queue over the reachable cuts gives each step
in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martforge.llm.batches import ddl, record_batch, text_slices
from martforge.llm.bpe import WORD_END, WordBpe

# Cost of a cut inside a document, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 4, 24
# A stretch without a sentence end is open to cuts every so many tokens.
WORD_CUT_STEP = 64
# Tokens of a stream solved at a time; the window left open passes on to the next part.
TOKENS_AT_ONCE = 1 << 18
# Bytes of text encoded at a time.
TEXT_AT_ONCE = 1_000_000
# Sequences of one task are numbered from its own multiple of this.
SEQUENCES_PER_TASK = 1 << 36

PIECE = {
    "doc_id": "bigint", "start": "bigint", "length": "bigint", "ids": "binary", "doc_tokens": "bigint",
    "sequence_id": "bigint", "offset": "bigint",
}


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """The cheapest cuts from the first to the last of ``positions``.

    ``positions`` increase by at most ``length``; a window from i to j costs
    its padding ``length - (positions[j] - positions[i])`` plus
    ``penalties[j]``.
    """
    reach = [positions[0]] * len(positions)  # cost of a cut plus its position
    before = [0] * len(positions)
    queue = deque([0])
    for j in range(1, len(positions)):
        position = positions[j]
        while positions[queue[0]] < position - length:
            queue.popleft()
        before[j] = queue[0]
        reach[j] = reach[queue[0]] + length + penalties[j]
        while queue and reach[queue[-1]] >= reach[j]:
            queue.pop()
        queue.append(j)
    chosen = [len(positions) - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return [positions[j] for j in reversed(chosen)]


def open_cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the stream ``ids`` may be cut, and at what cost; ``ends`` are the document ends."""
    cost = np.full(len(ids) + 1, -1)
    cost[np.flatnonzero(sentence_end[ids]) + 1] = SENTENCE_CUT
    cost[ends] = cost[0] = 0
    cuts = np.flatnonzero(cost >= 0)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > WORD_CUT_STEP:
            cost[a + WORD_CUT_STEP : b : WORD_CUT_STEP] = WORD_CUT
    cuts = np.flatnonzero(cost >= 0)
    return cuts.tolist(), cost[cuts].tolist()


def pack_documents(documents: DataFrame, vocabulary: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    Each text (missing: empty) gives its token ids and then ``end_id``.  One
    row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (all
    ids of the document), ``sequence_id`` and ``offset`` in the sequence.
    Every id lies in exactly one piece and the pieces of a sequence leave no
    gap.  Repeated rows are packed each time they come; an empty table gives
    no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(vocabulary)
        sentence_end = np.zeros(bpe.size, bool)
        sentence_end[[i for i, t in bpe.tokens.items() if t.endswith(WORD_END) and set(t) & set(".!?")]] = True
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        waiting: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, ids before, ids of the document, ids

        def solve(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, sequence
            stream = np.concatenate([ids for *_, ids in waiting])
            ends = np.cumsum([len(ids) for *_, ids in waiting])
            cuts = choose_cuts(*open_cuts(stream, ends, sentence_end), length)
            if not last:
                cuts.pop()
            rows, left, window = [], [], 0
            for (doc_id, before, total, ids), end in zip(waiting, ends.tolist()):
                first = end - len(ids)
                at = first
                while at < end and window < len(cuts) - 1:
                    stop = min(end, cuts[window + 1])
                    rows.append((doc_id, before + at - first, stop - at, stream[at:stop].tobytes(), total,
                                 sequence + window, at - cuts[window]))
                    at = stop
                    window += at == cuts[window + 1]
                if at < end:
                    left.append((doc_id, before + at - first, total, stream[at:end].copy()))
            sequence += len(cuts) - 1
            waiting = left
            yield record_batch(PIECE, list(zip(*rows)) or [[]] * len(PIECE))

        size = 0
        for batch in text_slices(batches, "text", TEXT_AT_ONCE):
            for doc_id, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1).to_pylist())):
                waiting.append((doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
            if size > TOKENS_AT_ONCE:
                yield from solve(last=False)
                size = sum(len(ids) for *_, ids in waiting)
        if waiting:
            yield from solve(last=True)

    return documents.select("doc_id", "text").mapInArrow(run, ddl(PIECE))
