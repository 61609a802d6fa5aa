"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

Leaves are short runs of text that end with a sentence or line. A section
ends at a blank line or after a leaf whose own hash says so, so sections keep
their borders when text elsewhere changes. Equal roots mean equal texts; where
roots differ, only sections with differing hashes need to be looked into.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.llm.texts import map_texts

LEAF_HEX, NODE_HEX, ROOT_HEX = 10, 16, 32
#: A leaf ends after a line, or after a sentence, or at the latest after 240 characters and the word they end in.
_LEAF = re.compile(r"(?:[^\n.!?]{1,240}[^\s.!?]*|[.!?])(?:[.!?]*[^\S\n]*\n*)|\s+")


def _hash(data: bytes, digits: int) -> str:
    return blake2b(data, digest_size=digits // 2).hexdigest()


def fingerprint(text: str) -> str:
    """``root:section=leaf+leaf;section=leaf...``, all in hexadecimal.

    An empty text has a root and no sections.
    """
    sections: list[str] = []
    leaves: list[str] = []
    nodes = []
    parts = _LEAF.findall(text)
    for i, part in enumerate(parts):
        leaf = _hash(part.encode("utf-8", "surrogatepass"), LEAF_HEX)
        leaves.append(leaf)
        if leaf[0] == "0" or part.endswith("\n\n") or i == len(parts) - 1:
            joined = "+".join(leaves)
            nodes.append(_hash(joined.encode(), NODE_HEX))
            sections.append(f"{nodes[-1]}={joined}")
            leaves = []
    return f"{_hash(''.join(nodes).encode(), ROOT_HEX)}:{';'.join(sections)}"


def _sections(tree: str) -> list[tuple[str, list[str]]]:
    body = tree.partition(":")[2]
    return [(node, leaves.split("+")) for node, _, leaves in (s.partition("=") for s in body.split(";"))] if body else []


def likeness(left: str, right: str) -> float:
    """The share of leaves that two trees have in common, from 0 to 1."""
    if left[:ROOT_HEX] == right[:ROOT_HEX]:
        return 1.0
    a, b = (Counter(leaf for _, leaves in _sections(tree) for leaf in leaves) for tree in (left, right))
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 1.0


def changed_sections(left: str, right: str) -> list[int]:
    """The sections of ``left``, counted from 0, that ``right`` does not hold."""
    if left[:ROOT_HEX] == right[:ROOT_HEX]:
        return []
    there = {node for node, _ in _sections(right)}
    return [i for i, (node, _) in enumerate(_sections(left)) if node not in there]


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text; null counts as empty."""
    return map_texts(docs, lambda: lambda texts: [[fingerprint(t) for t in texts.to_pylist()]], "fingerprint string", text, doc_id)


COMPARED = "n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, changed_sections array<int>"
ROWS_PER_RANGE = 100_000


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _comparison(doc_id, text: str, tree: str, following: str, next_tree: str) -> tuple:
    edited = spliced(text, following)
    own = fingerprint(edited)
    return doc_id, len(text), edited, tree, own, likeness(tree, own), likeness(tree, next_tree), changed_sections(tree, own)


def _compared(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Results for rows (range, only the next of another, id, text), which come in order."""
    held = None
    for part, only_next, doc_id, text in rows:
        tree = fingerprint(text)
        if held and held[0] == part:
            yield _comparison(*held[1:], text, tree)
        held = None if only_next else (part, doc_id, text, tree)
        if doc_id is None:
            yield _comparison(None, text, tree, "", fingerprint(""))
            held = None


def _range_starts(ids: DataFrame, ranges: int) -> list:
    """Ids that cut the order of all ids into about equal ranges; each is the first of its range."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or [])) if shares else []
    part = F.udf(lambda x: bisect_right(cuts, x), "int")("doc_id")
    return sorted(r[0] for r in ids.where("doc_id is not null").groupBy(part).agg(F.min("doc_id").alias("start")).select("start").collect())


def compare_with_next(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of each text and of a copy edited with the next document.

    Documents are taken in order of their numeric ids, rows with equal ids in
    order of their text; the first document follows the last. Rows without an
    id have no next document and are compared with an empty text.

    The order is cut into ranges, and the row that opens a range is also sent
    to the range before it, so texts are shuffled once and tasks hold two
    texts at a time. Only the first id of each range passes the driver.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ids = rows.select("doc_id")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = _range_starts(ids, max(4 * tasks, ids.count() // ROWS_PER_RANGE))
    last = len(starts) - 1

    @F.udf("array<struct<part:int,only_next:boolean>>")
    def places(x):
        if x is None:
            return [(-1, False)]
        part = bisect_right(starts, x) - 1
        return [(part, False)] + ([((part or last + 1) - 1, True)] if starts[part] == x else [])

    placed = rows.select(F.inline(places("doc_id")), "doc_id", "text")
    ordered = placed.repartition(tasks, "part").sortWithinPartitions("part", "only_next", "doc_id", "text")
    out = StructType([rows.schema["doc_id"], *StructType.fromDDL(COMPARED)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _compared(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while some := list(islice(results, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    return ordered.mapInArrow(run, out)
