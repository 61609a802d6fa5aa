"""A toxicity classifier that does not react to which group of people a text names.

Texts are described by the words that occur in them and by the stems that
longer words begin with, so inflected and compounded slurs share features. Training takes each labelled sentence
that names a group, swaps the name for others, and penalises any change of
the score; weights can then not settle on the names themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.samples import labelled_sample
from formcast.llm.texts import map_texts
from formcast.llm.words import text_slices, words_of

STEMS = range(3, 11)
#: Terms that may stand for each other in a sentence without changing whether it is toxic.
IDENTITY_TERMS = (
    ("women", "men", "people", "girls", "boys"),
    ("woman", "man", "person", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "young"),
    ("black", "white", "asian", "latino", "african", "european", "young"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "young"),
    ("immigrants", "refugees", "foreigners", "locals", "neighbours"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
_PLACES = {term: group for group in reversed(IDENTITY_TERMS) for term in group}
_IDENTITY = re.compile(r"\b(" + "|".join(sorted(_PLACES, key=len, reverse=True)) + r")\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_FILTER_BITS = np.uint64(18)


def _features(data: np.ndarray, text_starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, feature) for whole words, then for the words' stems of each length."""
    words = words_of(data, text_starts, lower=True, is_word=_IS_LETTER)
    owner = np.repeat(np.arange(len(text_starts) - 1), np.diff(words.first))
    yield owner, words.hashes
    for size in STEMS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        yield owner[longer], words.range_hashes(starts, starts + size) ^ np.uint64(size)


def _distinct(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.unique(np.concatenate([f for _, f in _features(data, np.array([0, len(data)]))]))


@dataclass
class Model:
    """Weights of features (in ascending order) and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic. A feature counts once in a text."""
        logits = np.full(len(texts), self.intercept)
        known, shift = len(self.features), np.uint64(64) - _FILTER_BITS
        wanted = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
        wanted[self.features >> shift] = True
        for start, to, data, offsets in text_slices(texts) if known else ():
            pairs = []
            for owner, features in _features(data, offsets):
                maybe = np.flatnonzero(wanted[features >> shift])
                at = np.minimum(np.searchsorted(self.features, features[maybe]), known - 1)
                hit = self.features[at] == features[maybe]
                pairs.append(owner[maybe[hit]] * known + at[hit])
            pairs = np.unique(np.concatenate(pairs))
            logits[start:to] += np.bincount(pairs // known, self.weights[pairs % known], to - start)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def counterfactuals(text: str) -> list[tuple[str, str]]:
    """Each sentence that names a group, with copies that name another."""
    out = []
    for sentence in _SENTENCE.findall(text):
        for m in _IDENTITY.finditer(sentence):
            for other in _PLACES[m[0].lower()]:
                if other != m[0].lower():
                    out.append((sentence, sentence[: m.start()] + other + sentence[m.end() :]))
    return out


def _presence(found: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    return np.array([np.isin(vocabulary, f, assume_unique=True) for f in found], dtype=np.float32).reshape(len(found), len(vocabulary))


def fit(texts: list[str], labels: list[int], vocabulary_size: int = 1500, sparsity: float = 5e-4, fairness: float = 10.0, steps: int = 300) -> Model:
    """Logistic regression on words and stems, with few weights and equal scores for swapped terms."""
    y = np.array(labels, dtype=np.float32)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 4.0 if len(y) and y[0] else -4.0)
    found = [_distinct(t) for t in texts]
    every, where = np.unique(np.concatenate(found), return_inverse=True)
    toxic = np.bincount(where, np.repeat(y, [len(f) for f in found]), len(every))
    clean = np.bincount(where, minlength=len(every)) - toxic
    difference = np.abs(toxic / y.sum() - clean / (1 - y).sum()) / np.sqrt(toxic + clean + 10)
    best = np.argsort(-difference, kind="stable")[:vocabulary_size]
    vocabulary = every[np.sort(best[(toxic + clean)[best] >= min(5, len(y) // 4)])]
    x = _presence(found, vocabulary)
    swaps = [s for text in texts for s in counterfactuals(text)]
    change = _presence([_distinct(b) for _, b in swaps], vocabulary) - _presence([_distinct(a) for a, _ in swaps], vocabulary)
    change = change[np.abs(change).sum(axis=1) > 0]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    smooth = 0.25 * balance.max() * np.linalg.norm(x, 2) ** 2 / len(y) + (fairness * np.linalg.norm(change, 2) ** 2 / len(change) if len(change) else 0) + 0.5
    weights, ahead, pace, intercept = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 1.0, 0.0
    for _ in range(steps):  # accelerated proximal gradient steps
        wrong = (balance * (1 / (1 + np.exp(-np.clip(x @ ahead + intercept, -30, 30))) - y)).astype(np.float32)
        slope = x.T @ wrong / len(y)
        if len(change):
            slope = slope + fairness * change.T @ (change @ ahead) / len(change)
        moved = ahead - slope / smooth
        new = (np.sign(moved) * np.maximum(np.abs(moved) - sparsity / smooth, 0)).astype(np.float32)
        next_pace = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
        intercept -= wrong.mean()
    used = weights != 0
    return Model(vocabulary[used], weights[used], float(intercept))


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> Model:
    """A model from up to ``rows_per_label`` texts of ``docs`` with each label in ``labels``."""
    return fit(*labelled_sample(docs, labels, rows_per_label))


def score(docs: DataFrame, model: Model, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of each whole text; null counts as empty."""
    return map_texts(docs, lambda: lambda texts: [model.scores(texts)], "score double", text, doc_id)
