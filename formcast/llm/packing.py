"""Pack tokenized documents into sequences of fixed length by minimum bin slack.

Which lengths share a sequence depends only on how many pieces there are of
each length, and there are at most as many lengths as tokens in a sequence.
So the plan is made once from that histogram: starting from the longest piece
left, a bitset subset-sum over the available lengths finds the fullest
combination, and it is taken as often as the counts allow. Pieces then find
their places by their number among the pieces of their length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.texts import map_texts
from formcast.llm.storage import checkpointed

SEQUENCE_TOKENS = 2048
TABLE_SIZE = 200_000
ROWS_PER_GROUP = 50_000
#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that such vocabularies hold beside their ranks, whole wherever a text has them.
ADDED = {"<|endoftext|>": 50256}
_CUT = re.compile(r" (?=\S)")
_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class ChunkTokenizer:
    """Byte-level ids of texts by way of a table of distinct chunks.

    The split pattern always starts a new part at a space before a visible
    character, so texts can be cut there.
    """

    def __init__(self, ranks: dict[bytes, int], table_size: int = TABLE_SIZE, added: dict[str, int] = ADDED) -> None:
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        self.marks = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.table_size = table_size
        self.table: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The little-endian unsigned 32-bit ids of a text; what lies between added tokens is encoded on its own."""
        if self.marks and self.marks.search(text):
            return b"".join(self.added.get(part) or self._encoded(part) for part in self.marks.split(text) if part)
        return self._encoded(text)

    def _encoded(self, text: str) -> bytes:
        first, *rest = _CUT.split(text)
        table = self.table
        if len(table) > self.table_size:
            table.clear()
        for chunk in rest:
            if chunk not in table:
                table[chunk] = self._bytes(" " + chunk)
        return self._bytes(first) + b"".join(map(table.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def cut(ids: bytes, size: int) -> list[dict]:
    """Pieces of at most ``size`` ids; only the first may be shorter."""
    n = len(ids) // 4
    first = n % size or min(n, size)
    ends = range(first, n + 1, size)
    starts = [0, *ends][: len(ends)]
    return [
        {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
        for i, (a, b) in enumerate(zip(starts, ends, strict=True))
    ]


def tokenize(docs: DataFrame, ranks_file: str, end_id: int = 0, size: int = SEQUENCE_TOKENS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of each whole text, followed by ``end_id``: number, start, length and a checksum of the ids.

    Null counts as an empty text, which is one piece that holds ``end_id``.
    """
    ranks = read_ranks(ranks_file)
    end = np.array([end_id], "<u4").tobytes()

    def make():
        tokenizer = ChunkTokenizer(ranks)
        return lambda texts: [[cut(tokenizer.encode(t) + end, size) for t in texts.to_pylist()]]

    return map_texts(docs, make, f"pieces {_PIECES}", text, doc_id).select("doc_id", F.inline("pieces"))


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The lengths, with how often each, that fill ``room`` as far as they can.

    Bit s of a set says that some combination adds up to s. The sets before
    each length are kept to read the combination back.
    """
    reached, before = 1, []
    within = (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        before.append((length, reached))
        left, copies = min(counts[length], room // length), 1
        while left:  # in powers of two, so that any number of copies can be met
            copies = min(copies, left)
            reached |= (reached << (copies * length)) & within
            left -= copies
            copies *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, earlier in reversed(before):
        copies = 0
        while not earlier >> total & 1:
            total -= length
            copies += 1
        if copies:
            chosen.append((length, copies))
    return chosen


def plan(histogram: Iterable[tuple[int, int]], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces of each length go.

    Each row is (length, first, last, copies, sequence, offset): the pieces of
    ``length`` numbered ``first`` to ``last`` go, ``copies`` at a time, to the
    sequences from ``sequence`` on, at ``offset`` and after.
    """
    counts = {length: count for length, count in histogram if count}
    used = dict.fromkeys(counts, 0)
    lengths = sorted(counts, reverse=True)
    rows, sequence = [], 0
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        chosen = dict(fullest([x for x in lengths if counts[x]], counts, size - longest))
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            taken = times * copies
            rows.append((length, used[length], used[length] + taken - 1, copies, sequence, offset))
            used[length] += taken
            counts[length] -= taken
            offset += copies * length
        sequence += times
        lengths = [x for x in lengths if counts[x]]
    return rows


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``size``).

    Sequences are as few as the combinations allow, and offsets leave no gap.
    The histogram, of at most ``size`` rows, and the plan made from it are all
    that passes through the driver. Pieces are numbered in salted groups, so
    a length that most of them share is still spread over many tasks.
    """
    pieces = checkpointed(pieces)
    histogram = [(int(r["length"]), int(r["count"])) for r in pieces.groupBy("length").count().collect()]
    salts = max(64, sum(c for _, c in histogram) // ROWS_PER_GROUP)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", *(c for c in pieces.columns if c not in ("doc_id", "piece", "length")))
    numbered = salted.withColumn("number", F.row_number().over(own) - 1).join(starts, ["length", "salt"]).withColumn("number", F.col("number") + F.col("earlier"))
    places = pieces.sparkSession.createDataFrame(
        plan(histogram, size) or [(0, 0, -1, 1, 0, 0)],
        "place_length long, first long, last long, copies long, first_sequence long, first_offset long",
    )
    placed = numbered.join(F.broadcast(places), (F.col("length") == F.col("place_length")) & F.col("number").between(F.col("first"), F.col("last")))
    nth = F.col("number") - F.col("first")
    return placed.select(
        *(F.col(c) for c in pieces.columns),
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
    )
