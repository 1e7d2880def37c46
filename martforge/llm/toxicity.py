"""Toxicity of texts by multiple-instance learning.

Labels say which documents are toxic, not which sentences.  A sentence is
toxic with a probability that follows from the words it holds; a document is
toxic unless all its sentences are harmless (noisy-or).  Fitting the words'
weights to document labels therefore also learns which sentences offend.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.batches import add_columns

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
# Log-odds of a sentence without any telling word.
BASE = -12.0
# Fitting: labelled documents read at most, steps, step size, and how strongly weights are drawn to zero.
MAX_TRAINING_DOCUMENTS = 6000
STEPS, RATE, SPARSITY = 150, 0.7, 0.3
# Words of fewer training documents are not learned.
LEAST_DOCUMENTS = 3


def features(word: str) -> tuple[str, ...]:
    """What a lower-case word is known by: itself and its first letters, which inflected forms share."""
    return (word, word[:5] + "-", word[:4] + "-") if len(word) > 4 else (word,)


class ToxicityModel:
    """Weights of telling words and word beginnings, added to the log-odds of a sentence that holds them."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.beginnings = {f[:4] for f in weights}

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds something telling."""
        held = [w for w in set(WORD.findall(text.lower())) if w[:4] in self.beginnings]
        telling = {w: f for w in held if (f := self.weights.keys() & features(w))}
        if not telling:
            return []
        out = []
        for m in SENTENCE.finditer(text):
            if found := telling.keys() & WORD.findall(m[0].lower()):
                odds = BASE + sum(self.weights[f] for f in set().union(*(telling[w] for w in found)))
                out.append((m.start(), m.end(), 1 / (1 + math.exp(-odds))))
        return out


def noisy_or(chances: np.ndarray) -> float:
    """The chance that at least one of independent events happens."""
    return float(-np.expm1(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum()))


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Word weights that explain which of ``texts`` are toxic."""
    ids: dict[str, int] = {}
    words, sentence, document = [], [], []
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text.lower()):
            held = {ids.setdefault(f, len(ids)) for w in WORD.findall(s) for f in features(w)}
            words.extend(held)
            sentence.extend([len(document)] * len(held))
            document.append(d)
    if not words or not any(toxic):
        return ToxicityModel({})
    words, sentence, document = np.array(words), np.array(sentence), np.array(document)
    pairs = np.unique(words * len(texts) + document[sentence])
    common = np.bincount(pairs // len(texts), minlength=len(ids)) >= LEAST_DOCUMENTS
    words, sentence = words[common[words]], sentence[common[words]]
    label = np.array(toxic, bool)
    weights, seen = np.zeros(len(ids)), np.full(len(ids), 1e-3)
    # Start where a toxic document is about as likely as not, so that its words share the blame.
    weights += -BASE / 8
    for step_no in range(STEPS):
        if step_no % 10 == 9:
            # Weights that reached zero stay there.
            held = weights[words] != 0
            words, sentence = words[held], sentence[held]
        odds = BASE + np.bincount(sentence, weights[words], len(document))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        harmless = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)))
        blame = np.where(label, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
        gradient = np.bincount(words, (blame[document] * chance)[sentence], len(ids))
        seen += gradient**2
        step = RATE / np.sqrt(seen)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
    return ToxicityModel({w: float(weights[i]) for w, i in ids.items() if common[i] and abs(weights[i]) > 0.1})


def text_hash(text: str) -> Column:
    """What copies of a text share; missing texts count as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def train_on_hashes(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to at most ``MAX_TRAINING_DOCUMENTS`` distinct texts, those of the lowest hashes.

    ``texts`` has ``text``; ``labels`` has ``hash``, the :func:`text_hash` of a
    text, and ``toxic``.  Copies count once, as toxic if at least half of
    their labels say so.
    """
    chosen = labels.where("toxic is not null").groupBy("hash").agg(
        (F.avg(F.col("toxic").cast("int")) >= 0.5).cast("int").alias("toxic")
    ).orderBy("hash").limit(MAX_TRAINING_DOCUMENTS)
    found = texts.select(F.coalesce("text", F.lit("")).alias("text"), text_hash("text").alias("hash")).join(
        F.broadcast(chosen), "hash"
    )
    rows = found.groupBy("hash").agg(F.first("text").alias("text"), F.first("toxic").alias("toxic")).toArrow().sort_by("hash")
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def train_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model fitted to a bounded number of distinct labelled texts, chosen by their hash.

    Rows without a label are left out; missing texts count as empty.  Without
    any toxic text the model finds nothing.
    """
    return train_on_hashes(
        labelled.select(F.col(text).alias("text")), labelled.select(text_hash(text).alias("hash"), F.col(toxic).alias("toxic"))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_sentences``.

    The latter lists start:end (code points, end exclusive) of the sentences
    more likely toxic than not, comma-joined.  Empty and missing texts score
    zero.
    """

    def start():
        def run(texts):
            found = [model.sentences(t or "") for t in texts]
            return [
                [noisy_or(np.array([p for *_, p in s])) if s else 0.0 for s in found],
                [",".join(f"{a}:{b}" for a, b, p in s if p > 0.5) for s in found],
            ]

        return run

    return add_columns(documents, [text], {"toxicity": "double", "toxic_sentences": "string"}, start)
