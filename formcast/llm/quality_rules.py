"""Line-first cleaning: drop the lines that fail a rule, then the documents that lose too much.

Rules look at one line at a time, so one page with a menu or a broken table
loses those lines and keeps its prose. A document is rejected when the lines
that pass hold too small a share of its characters, or when whole-text counts
(words, repeated three-word windows) are out of bounds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.texts import map_texts, replace_texts
from formcast.llm.words import shingles, text_slices, words_of

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: All bytes but capitals, and all but ASCII letters and those that open another character.
_NOT_CAPITALS = bytes(range(256)).translate(None, _CAPITALS)
_NOT_LETTERS = _NOT_CAPITALS.translate(None, _CAPITALS.lower() + bytes(range(0xC0, 256)))
_SYMBOL_WORD = re.compile(r"[#*$%&<>|]|!!|\.\.\.|…")
_SEPARATORS = frozenset("|›»>/•·")
_BOILERPLATE = re.compile(
    r"cookie|javascript|all rights reserved|terms of (use|service)|privacy policy|licen[sc]ed under|released under"
    r"|sign (in|up)|log ?in|subscribe|read more|click here|copyright|lorem ipsum",
    re.IGNORECASE,
)
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_lines_removed long, kept_share double, cleaned_text string"
)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A line fails if more than ``max_symbol_words`` of its words hold symbols,
    if more than ``max_separators`` of them are menu separators, if more than
    ``max_capitals`` of its letters are capitals (lines of five words or
    more), if less than ``min_distinct`` of its words differ (lines of ten
    words or more), if it repeats an earlier line, or if it is a short line
    with a stock phrase. A document fails below ``min_words`` words, above
    ``max_repeat_percent`` percent of words in repeated three-word windows, or
    if less than ``min_kept_share`` of its characters are on lines that pass.
    """

    max_symbol_words: float = 0.3
    max_separators: float = 0.2
    max_capitals: float = 0.7
    min_distinct: float = 0.3
    boilerplate_words: int = 25
    min_words: int = 50
    max_repeat_percent: int = 50
    min_kept_share: float = 0.5


def line_passes(line: str, rules: Rules) -> bool:
    """Whether one line reads as prose; lines without words pass."""
    words = line.split()
    if not words:
        return True
    n = len(words)
    if sum(1 for w in words if w in _SEPARATORS) > rules.max_separators * n:
        return False
    if len(_SYMBOL_WORD.findall(line)) > rules.max_symbol_words * n and sum(1 for w in words if _SYMBOL_WORD.search(w)) > rules.max_symbol_words * n:
        return False
    if n >= 10 and len(set(words)) < rules.min_distinct * min(n, 500):
        return False
    if n >= 5 and not line[1:].islower():
        data = line.encode("utf-8", "surrogatepass")
        if len(data.translate(None, _NOT_CAPITALS)) > rules.max_capitals * len(data.translate(None, _NOT_LETTERS)):
            return False
    return n > rules.boilerplate_words or not _BOILERPLATE.search(line)


def cleaned(text: str, rules: Rules) -> tuple[int, int, int, float, str]:
    """Duplicate lines, lines, removed lines, share of characters kept, and the text that is left."""
    seen: set[str] = set()
    kept, duplicates, lost, total = [], 0, 0, 0
    lines = text.split("\n")
    for line in lines:
        repeated = line in seen
        if not repeated:
            seen.add(line)
        elif line.strip(" \t\v\f\r"):
            duplicates += 1
        total += len(line)
        if (repeated and line.strip()) or not line_passes(line, rules):
            lost += len(line)
        else:
            kept.append(line)
    return duplicates, len(lines), len(lines) - len(kept), 1 - lost / total if total else 1.0, "\n".join(kept)


def repeated_window_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which the text holds twice or more."""
    if len(hashes) < size:
        return 0
    windows = shingles(hashes, size)
    order = np.argsort(windows)
    ordered = windows[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(size):
        covered[i : i + len(windows)] |= repeated
    return int(covered.sum())


def _measure(texts: pa.Array, rules: Rules) -> list:
    columns: list[list] = [[] for _ in range(5)]
    for start, to, data, offsets in text_slices(texts):
        words = words_of(data, offsets, lower=False)
        for i in range(to - start):
            first, last = words.first[i], words.first[i + 1]
            columns[0].append(last - first)
            columns[4].append(repeated_window_words(words.hashes[first:last]))
        opens = np.concatenate(([0], np.cumsum(words.inside & ((data & 0xC0) != 0x80))))
        columns[1].extend(np.diff(opens[offsets]))
        columns[2].extend(np.diff(np.concatenate(([0], np.cumsum(_IS_SYMBOL[data])))[offsets]))
    lines = [cleaned(text, rules) for text in texts.to_pylist()]
    columns[3] = [x[0] for x in lines]
    return [*columns, *([x[i] for x in lines] for i in range(1, 5))]


def passes(words: int, repeated: int, kept_share: float, rules: Rules) -> bool:
    """The verdict on a document from its counts."""
    return words >= rules.min_words and 100 * repeated <= rules.max_repeat_percent * words and kept_share >= rules.min_kept_share


def clean_lines(docs: DataFrame, rules: Rules = Rules(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Counts, cleaned text and verdict for each row of ``docs``.

    ``base_failed`` states the whole-text limits; ``kept`` also needs enough
    text on passing lines. Null and empty texts have no words and fail.
    Repeated rows and null ids are judged like any other row.
    """
    measured = map_texts(docs, lambda: lambda texts: _measure(texts, rules), SCHEMA, text, doc_id)
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("kept_share") >= rules.min_kept_share))


def kept_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass, with failing lines cut from ``text``.

    All other columns stay as they are. Null and empty texts do not pass.
    """

    def passing(texts: list[str]) -> list[str | None]:
        columns = _measure(pa.array(texts, pa.string()), rules)
        rows = zip(columns[0], columns[4], columns[7], columns[8], strict=True)
        return [text if passes(n, repeated, share, rules) else None for n, repeated, share, text in rows]

    return replace_texts(docs, lambda: passing).where("text is not null")
