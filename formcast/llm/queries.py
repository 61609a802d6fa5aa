"""Corpus jobs: each applies one operator to the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm import line_quality as lines
from formcast.llm import centroids, fill_in_middle, main_text, merkle, near_duplicates, packing, pieces, quality_rules, secret_scan, toxicity
from formcast.llm import personal_data as pii
from formcast.session import job_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_of(kind: str, spans: Column | str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(packing.tokenize(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken")))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(documents(spark, data_dir), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, by way of a stored ledger: contents that an earlier run scanned are not scanned again."""
    docs = documents(spark, data_dir)
    found = secret_scan.findings_by_path(docs, secret_scan.updated_ledger(docs, job_folder(spark, "secret_ledger", "blobs")))
    base = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count_of(kind, "findings").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        digest(joined(base)).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy edited with the next one."""
    compared = merkle.compare_with_next(documents(spark, data_dir))
    return compared.select("doc_id", "n_chars", digest(F.col("edited_text")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next", "changed_sections")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of line-first cleaning for each document."""
    return quality_rules.clean_lines(documents(spark, data_dir)).drop("cleaned_text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: pattern counts, and all spans."""
    found = pii.find(documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *(count_of(kind, base).alias(f"n_{kind}") for kind in pii.KINDS),
        digest(joined(base)).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def labels_outside(spark: SparkSession, data_dir: str, label: str, parts: int, held_out: int) -> DataFrame:
    """``doc_id`` and ``label``, without documents whose id's checksum falls to the held-out part."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    return labels.where("label is not null").where(~in_part(parts, held_out))


def in_part(parts: int, part: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def scored(scores: DataFrame, parts: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", in_part(parts, held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    model = toxicity.train(docs, labels_outside(spark, data_dir, "toxic", 3, 1))
    return scored(toxicity.score(docs, model), 3, 1)


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    model = lines.train(docs, labels_outside(spark, data_dir, "quality", 4, 2))
    return scored(lines.score(docs, model), 4, 2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share four fifths of their word pairs with another."""
    found = near_duplicates.find(documents(spark, data_dir), near_duplicates.Settings(shingle_words=2))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster after exact k-means, with the figures of the cluster."""
    found = centroids.cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    values = F.array_join(F.col("centroid").cast("array<string>"), ",")
    clusters = found.clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"), digest(values).alias("centroid_sha256"))
    # One row per cluster, so the side that is broadcast has a fixed size.
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lengths and digests of each document's fill-in-the-middle form, and of the text rebuilt from it."""
    found = fill_in_middle.transform(documents(spark, data_dir)).withColumn("parts", fill_in_middle.parts("output", "form"))
    moved = F.col("form") != "plain"
    return found.select(
        "doc_id",
        "n",
        "form",
        *(F.when(moved, F.length(f"parts.{part}").cast("long")).alias(f"{part}_chars") for part in ("prefix", "middle")),
        digest(F.col("output")).alias("output_sha256"),
        digest(F.concat("parts.prefix", "parts.middle", "parts.suffix")).alias("restored_sha256"),
    )
