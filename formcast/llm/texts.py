"""Apply a function to whole texts in bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from formcast.llm.words import text_slices

TextFunction = Callable[[pa.Array], list]


def replace_texts(docs: DataFrame, make: Callable[[], Callable[..., list]], text: str = "text", *others: str) -> DataFrame:
    """``docs`` with new values in ``text``; all other columns stay as they are.

    ``make()`` runs once per task. The function it returns gets a list of about
    a megabyte of texts (null comes as an empty text) and a list for each column
    named in ``others``, and returns the new texts.
    """
    names = docs.columns
    places = [names.index(name) for name in (text, *others)]
    docs = docs.withColumn(text, F.col(text).cast("string"))
    arrow = to_arrow_schema(docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start, to, _, _ in text_slices(batch.column(places[0])):
                columns = batch.slice(start, to - start).columns
                old = [columns[i].to_pylist() for i in places]
                columns[places[0]] = pa.array(function([t or "" for t in old[0]], *old[1:]), pa.string())
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.mapInArrow(run, docs.schema)


def map_texts(docs: DataFrame, make: Callable[[], TextFunction], schema: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and what a function returns for each text, row by row.

    ``make()`` runs once per task and returns the function. That gets an Arrow
    array of about a megabyte of texts (a longer text comes alone; null comes
    as an empty text) and returns one column, with a value for each text, per
    field of ``schema``. Only the two named columns of ``docs`` are read, so
    others may have any names.
    """
    out = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for start, to, _, _ in text_slices(texts):
                columns = [batch.column(0).slice(start, to - start), *function(texts.slice(start, to - start))]
                arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, out)
