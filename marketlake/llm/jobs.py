"""Runnable jobs over the stored corpus: each takes a Spark session and the folder of its tables.

The folder holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet. Jobs return compact
results, such as digests of token ids; the operators they call return the tokens, texts and files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    bpe,
    clustering,
    contamination,
    embeddings,
    jaccard,
    language,
    licenses,
    packing,
    passages,
    quality,
    toxicity,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed split of documents into folds, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")]
    return pieces.select(*columns, "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digest of every document's byte-level BPE ids and of the text they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    decoded = bpe.decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def ngram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs."""
    return jaccard.jaccard_components(_table(spark, folder, "documents"), width=4, share=85)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98, their link counts and groups."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), least_cosine=0.98)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four folds out of five."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(_fold("doc_id", 5) != 0)
    model = toxicity.fit(documents, labels)
    scored = documents.select("doc_id", toxicity.toxicity(documents, model).alias("score"))
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base and the learned rules keep it."""
    documents = _table(spark, folder, "documents")
    rules = quality.learn(documents, _table(spark, folder, "labels"))
    failed, broken = quality.base_failed(), quality.verdict(rules)
    return quality.statistics(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (broken == 0)).alias("kept"),
        broken.alias("broken_rule"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives and read back from them."""
    archives = warc.write_archives(_table(spark, folder, "pages"), warc.archive_folder(spark))
    # The archives are written once, here; reading them is a job of its own.
    written = spark.createDataFrame(archives.select("archive").collect(), "archive string")
    records = warc.read_archives(written.repartition(max(1, written.count())))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three folds out of four."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(documents, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 35-word passages that occur more than once."""
    cleaned = passages.remove_repeated_passages(_table(spark, folder, "documents"), width=35)
    return cleaned.select(
        "doc_id",
        "cleaned.n_words",
        "cleaned.n_removed",
        F.sha2(F.col("cleaned.text").cast("binary"), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items, and the items' digest."""
    found = contamination.benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), width=10)
    hit = F.aggregate("leaked.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "leaked.n_words",
        hit.alias("n_hit"),
        F.size("leaked.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen exact k-means clusters of the embeddings with 64 components."""
    found = clustering.clusters(_table(spark, folder, "embeddings"), count=16, rounds=3, size=64, scale=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
