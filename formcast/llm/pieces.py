"""Encoding and decoding with a SentencePiece model, one distinct chunk at a time.

No piece of the model holds a white-space marker after another character, so
a text can be cut before each run of spaces, and each distinct chunk needs to
be segmented only once. Each task keeps a table of the chunks it has seen and
joins their ids back by position. The table is emptied when it is full, so a
task's memory is bounded and results never depend on it. Chunks are not
shuffled: sending every word of the corpus to its distinct chunk and back would
move several times the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.texts import map_texts

MARKER = "▁"
TABLE_SIZE = 200_000
_CUT = re.compile(f"(?<=[^ {MARKER}]) ")


class ChunkEncoder:
    """Ids of texts by way of a table of distinct chunks."""

    def __init__(self, model: bytes, table_size: int = TABLE_SIZE) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.cuts = not any(MARKER in p.lstrip(MARKER) for p in pieces)
        # A chunk is empty only where a text ends in a space.
        self.last_space = np.array(self.processor.encode("a ")[len(self.processor.encode("a")) :], "<i4").tobytes()
        self.table_size = table_size
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each text."""
        chunks = [_CUT.split(text) if self.cuts else [text] for text in texts]
        new = {c for row in chunks for c in row}.difference(self.table)
        if len(self.table) + len(new) > self.table_size:
            self.table = {}
            new = {c for row in chunks for c in row}
        new = list(new)
        self.table.update(zip(new, (np.array(ids, "<i4").tobytes() for ids in self.processor.encode(new, num_threads=1)), strict=True))
        self.table[""] = self.last_space
        return [b"".join(map(self.table.__getitem__, row)) if text else b"" for text, row in zip(texts, chunks, strict=True)]


def _lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode(docs: DataFrame, model_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids``, the model's ids for each whole text.

    Null counts as an empty text, which has no ids. The model is read where
    this is called and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def make():
        encoder = ChunkEncoder(model)
        return lambda texts: [_lists(encoder.encode(texts.to_pylist()))]

    return map_texts(docs, make, "ids array<int>", text, doc_id)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to a table with ``ids``."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield ids.map(lambda x: processor.decode(x.tolist()) if x is not None else None)

    return encoded.withColumn("decoded", text_of("ids"))
