"""Near-duplicate documents by MinHash, banding and connected components.

1. Each text becomes its set of word shingles; texts with equal sets count as
   one from here on.
2. Universal hash minima of the set are cut into bands. Documents that share a
   band are candidates, and the components of the candidate links are groups
   that no true link leaves.
3. Inside each group, signatures rule out most pairs and full shingle sets
   confirm the rest. The search runs outwards from one document at a time and
   compares only with documents not reached yet, so a group of copies costs
   little more than one comparison each and no pairs are written out.

Groups are dealt to blocks of bounded size; where a group fills several, every
two blocks are also compared.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.components import components
from formcast.llm.storage import checkpointed
from formcast.llm.texts import map_texts
from formcast.llm.words import mixed, shingles, text_slices, words_of

BLOCK_SHINGLES = 3_000_000


@dataclass(frozen=True)
class Settings:
    """Shingle length in words, least similarity in percent, and the banding.

    Two sets of similarity s share a band with probability
    1 - (1 - s**band_size)**bands: over 0.9999 at 0.8, under 0.0001 at 0.15.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 7

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def least_agreement(self) -> int:
        """Signature places that agree in all but one of a billion pairs that count."""
        share = self.percent / 100
        return int(self.hashes * share - 6 * (self.hashes * share * (1 - share)) ** 0.5)


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` universal hash functions."""
    seeds = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64))
    return (seeds[:count] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (seeds[count:] >> np.uint64(32)).astype(np.uint32)


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under each of ``count`` hash functions."""
    factors, offsets = hash_functions(count)
    short = (values >> np.uint64(32)).astype(np.uint32)
    low = np.full(count, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(short), 512):
        hashed = np.multiply.outer(factors, short[i : i + 512])
        hashed += offsets[:, None]
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, in ascending order."""
    out = []
    for start, to, data, offsets in text_slices(texts):
        words = words_of(data, offsets, lower=True)
        out += [np.unique(shingles(words.hashes[words.first[i] : words.first[i + 1]], size)) for i in range(to - start)]
    return out


def _summaries(texts: pa.Array, settings: Settings) -> list:
    """Set size, set digest and band keys of each text."""
    sizes, digests, bands = [], [], []
    places = np.arange(settings.band_size, dtype=np.uint64) + np.uint64(1)
    numbers = mixed(np.arange(settings.bands, dtype=np.uint64))
    for values in _sets(texts, settings.shingle_words):
        sizes.append(len(values))
        digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
        if len(values):
            low = minima(values, settings.hashes).reshape(settings.bands, settings.band_size).astype(np.uint64)
            keys = mixed(np.bitwise_xor.reduce(mixed(low * np.uint64(16) + places), axis=1) + numbers)
            bands.append(keys.view(np.int64))
        else:
            bands.append(np.zeros(0, np.int64))
    return [sizes, digests, bands]


def reached(sets: list[np.ndarray], signatures: np.ndarray, settings: Settings, apart: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first one (by position) that links lead to.

    With ``apart``, only sets with different values there are compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    every, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(every), dtype=bool)
    root = np.arange(len(sets))
    left = np.arange(len(sets))
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            x = queue.pop()
            low, high = np.minimum(sizes[left], sizes[x]), np.maximum(sizes[left], sizes[x])
            maybe = left[100 * low >= settings.percent * high]
            if apart is not None:
                maybe = maybe[apart[maybe] != apart[x]]
            maybe = maybe[(signatures[maybe] == signatures[x]).sum(axis=1) >= settings.least_agreement()]
            if not len(maybe):
                continue
            own = codes[starts[x] : starts[x] + sizes[x]]
            marked[own] = True
            ends = np.cumsum(sizes[maybe])
            places = np.arange(ends[-1]) + np.repeat(starts[maybe] - ends + sizes[maybe], sizes[maybe])
            common = np.add.reduceat(marked[codes[places]].astype(np.int64), ends - sizes[maybe])
            marked[own] = False
            hits = maybe[100 * common >= settings.percent * (sizes[x] + sizes[maybe] - common)]
            root[hits] = first
            queue += hits.tolist()
            left = left[~np.isin(left, hits, assume_unique=True)]
    return root


def _links_in(table: pa.Table, settings: Settings) -> pa.Table:
    """(node, root) of the linked nodes in a block, or across the two halves of a pair of blocks."""
    table = table.sort_by("node")
    sets = [np.frombuffer(s, np.uint64) for s in table["members"].to_pylist()]
    signatures = np.array([np.frombuffer(s, np.uint8) for s in table["signature"].to_pylist()])
    parts = table["part"].to_numpy()
    pair = table["left"][0].as_py() != table["right"][0].as_py()
    root = reached(sets, signatures, settings, parts if pair else None)
    nodes = table["node"].to_numpy()
    linked = root != np.arange(len(root))
    return pa.table({"node": nodes[linked], "root": nodes[root[linked]]}, schema=pa.schema([("node", pa.int64()), ("root", pa.int64())]))


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """``node``, ``component`` of documents that share a band with another."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return components(banded.join(buckets, "band").where("node != hub").select("node", "hub"))


def _confirmed(docs: DataFrame, nodes: DataFrame, settings: Settings) -> DataFrame:
    """``node``, ``component`` of documents with a link that full sets confirm."""
    groups = _candidate_groups(nodes).join(nodes.select("node", "n_shingles"), "node")
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    placed = checkpointed(groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))

    def contents(texts: pa.Array) -> list:
        sets = _sets(texts, settings.shingle_words)
        return [[s.tobytes() for s in sets], [minima(s, settings.hashes).astype(np.uint8).tobytes() for s in sets]]

    texts = docs.join(placed.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = map_texts(texts, lambda: contents, "members binary, signature binary").withColumnRenamed("doc_id", "node")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = sets.join(placed, "node").withColumn("other", F.explode(other))
    blocks = blocks.select("component", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "node", "members", "signature")
    links = blocks.groupBy("component", "left", "right").applyInArrow(lambda table: _links_in(table, settings), "node long, root long")
    if placed.where("parts > 1").isEmpty():
        links = checkpointed(links)
        return links.select("node", F.col("root").alias("component"))
    return components(links)


def find(docs: DataFrame, settings: Settings = Settings(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``doc_id`` must be an integer; ``component_id`` is the smallest id that
    links lead to. Texts without words are linked with nothing. Rows that
    share an id count as one document; rows without an id are linked with
    nothing and have no component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = checkpointed(map_texts(docs, lambda: lambda texts: _summaries(texts, settings), "n_shingles long, set_id binary, bands array<long>"))
    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
    nodes = checkpointed(sets.agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    found = nodes.select("set_id", "node").join(_confirmed(docs, nodes, settings), "node", "left")
    found = found.select("set_id", F.coalesce("component", "node").alias("component"))
    joined = rows.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without near duplicates: the smallest id of each group stays."""
    found = find(docs, settings)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
