"""Document quality from labelled lines.

A linear-chain conditional random field labels every line good or bad by its
own make-up and that of the lines around it. The probability that each line is
good, weighted by its length, gives the quality of the document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from formcast.llm import crf
from formcast.llm.samples import labelled_sample
from formcast.llm.texts import map_texts

BAD, GOOD = 0, 1
PART_LINES = 50
_ALL_BYTES = bytes(range(256))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: ASCII letters, and the bytes that open any other character.
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(0xC0, 256))
_SYMBOLS = b"#*$%&<>|_=~^\\{}[]@!"


def _other_than(wanted: bytes) -> bytes:
    return _ALL_BYTES.translate(None, wanted)


_NOT_CAPITALS, _NOT_LETTERS, _NOT_SYMBOLS = map(_other_than, (_CAPITALS, _LETTERS, _SYMBOLS))
_LEVELS = 6
_SPREAD = np.array([0.02, 0.1, 0.25, 0.5, 0.8])
_SIZES = np.array([2, 5, 12, 40, 150])
#: Measures of a line; the first five are also seen by its neighbours.
_MEASURES, _SHARED = 9, 5
N_FEATURES = (_MEASURES + 2 * _SHARED) * (_LEVELS + 1) + 1


def _measures(line: str, repeated: bool) -> tuple:
    words = line.split()
    n = len(words)
    data = line.encode("utf-8", "surrogatepass")
    letters = len(data.translate(None, _NOT_LETTERS)) or 1
    capitals = len(data.translate(None, _NOT_CAPITALS))
    symbols = len(data.translate(None, _NOT_SYMBOLS))
    return (
        min(symbols / n, 1),
        capitals / letters,
        1 - len(set(words)) / n if n >= 5 else 0,
        sum(1 for w in words if len(w) == 1 and not w.isalnum()) / n,
        1.0 if repeated else 0.0,
        1 - letters / len(line),
        0.0 if line.rstrip()[-1] in ".!?\"'):;。" else 1.0,
        n,
        len(line) / n,
    )


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that has words, and the lines' lengths."""
    seen: set[str] = set()
    rows, sizes = [], []
    for line in text.split("\n"):
        if line.strip():
            rows.append(_measures(line, line in seen))
            sizes.append(len(line))
            seen.add(line)
    if not rows:
        return np.zeros((0, _MEASURES + 2 * _SHARED + 1), dtype=np.int32), np.zeros(0)
    measures = np.array(rows)
    levels = np.empty(measures.shape, dtype=np.int32)
    levels[:, :7] = np.searchsorted(_SPREAD, measures[:, :7], "right")
    levels[:, 7:] = np.searchsorted(_SIZES, measures[:, 7:], "right")
    none = np.full((1, _SHARED), _LEVELS, dtype=np.int32)
    shared = levels[:, :_SHARED]
    every = np.hstack([levels, np.vstack([none, shared[:-1]]), np.vstack([shared[1:], none])])
    every += np.arange(every.shape[1], dtype=np.int32) * (_LEVELS + 1)
    return np.hstack([every, np.full((len(rows), 1), N_FEATURES - 1, dtype=np.int32)]), np.array(sizes, dtype=float)


def _stacked(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [line_features(t) for t in texts]
    return np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), np.array([len(p[1]) for p in parts])


def scores_of(texts: list[str], model: crf.Chain) -> np.ndarray:
    """The length-weighted share of good lines in each text; 0 for a text without words."""
    if not texts:
        return np.zeros(0)
    features, sizes, lengths = _stacked(texts)
    good = model.marginals(features, lengths)[:, GOOD]
    owner = np.repeat(np.arange(len(texts)), lengths)
    return np.bincount(owner, good * sizes, len(texts)) / np.maximum(np.bincount(owner, sizes, len(texts)), 1)


def fit(texts: list[str], labels: list[int], rounds: int = 2) -> crf.Chain:
    """Fit the random field to texts that are labelled as a whole.

    Every line first takes its text's label. As bad texts also hold good
    lines, their lines are then labelled anew by the model and it is fitted
    again; the likeliest bad line of a bad text stays bad. For training only,
    long texts are cut into sequences of ``PART_LINES`` lines.
    """
    features, _, lengths = _stacked(texts)
    parts = np.concatenate([[min(PART_LINES, n - i) for i in range(0, n, PART_LINES)] or [0] for n in lengths.tolist()]).astype(np.int64)
    own = np.repeat(np.array(labels, dtype=np.int64), lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    lines = own.copy()
    for i in range(rounds):
        model = crf.fit(features, lines, parts, N_FEATURES, 2, steps=60)
        if i + 1 < rounds:
            good = model.marginals(features, lengths)[:, GOOD]
            least = np.full(len(texts), np.inf)
            np.minimum.at(least, owner, good)
            lines = np.where((own == BAD) & (good > 0.5) & (good > least[owner]), GOOD, own)
    return model


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1500) -> crf.Chain:
    """A model from up to ``rows_per_label`` texts of ``docs`` with each label in ``labels``."""
    texts, known = labelled_sample(docs, labels, rows_per_label)
    return fit(texts or [""], known or [BAD])


def score(docs: DataFrame, model: crf.Chain, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of each whole text; null counts as empty."""
    return map_texts(docs, lambda: lambda texts: [scores_of(texts.to_pylist(), model)], "score double", text, doc_id)
