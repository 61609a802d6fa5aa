"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> tuple[list[str], list[int]]:
    """Up to ``rows_per_label`` texts with each of the labels 0 and 1, the same ones on every run.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``.
    Ids are taken in order of their hash, and only the texts of the ids taken
    are moved. Null labels and null texts are left out; of texts that share an
    id, the least one counts.
    """
    order = F.xxhash64(F.col("doc_id").cast("string")).alias("order")
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label"), order).distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    of_label = [usable.where(F.col("label") == label).orderBy("order", "doc_id").limit(rows_per_label) for label in (0, 1)]
    taken = docs.select("doc_id", "text").join(F.broadcast(of_label[0].union(of_label[1])), "doc_id")
    rows = taken.where("text is not null").groupBy("label", "order", "doc_id").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r["label"], r["order"], r["doc_id"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
