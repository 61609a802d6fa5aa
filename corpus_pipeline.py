"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. It returns a DataFrame, which is stored before the
next stage reads it. All stages but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import near_duplicates, packing, passages, personal_data, quality_rules
from formcast.llm.queries import documents, tokenizer_file
from formcast.session import run_folder


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, brought in line with ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that are not prose, and drop documents that lose too much by it."""
    return _with_lengths(quality_rules.kept_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id also holds."""
    return _with_lengths(passages.without(docs, passages.find(docs)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of data in place of e-mail and IP addresses, cards and phone numbers."""
    return _with_lengths(personal_data.masked(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 2048 tokens."""
    return packing.pack(packing.tokenize(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("clean", clean),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mask personal data", mask_personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored below the checkpoint folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
