"""The corpus operators applied to the tables of one data folder: ``job(spark, sf_dir)``.

Each job reads all documents of ``<sf_dir>/documents.parquet`` and returns the
operator's full result. Classifiers learn from ``labels``, except for the documents
that are held out to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    class_model, collocations, decontamination, licenses, line_rules, manifest, near_copies, packing, quality, sequences,
    sharding, token_counts, toxicity,
)

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def key_remainder(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decontamination.find_leaks(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return licenses.scan_licenses(_read(spark, sf_dir, "documents"))


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return class_model.score_texts(_read(spark, sf_dir, "documents"), key_remainder(5) != 1)


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_copies.join_near_copies(_read(spark, sf_dir, "documents"))


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return packing.pack_documents(_read(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    placed = sharding.shard_documents(_read(spark, sf_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def piece_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """``model_path`` defaults to a vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = token_counts.read_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return token_counts.count_pieces(_read(spark, sf_dir, "documents"), pieces)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _read(spark, sf_dir, "documents")
    model = quality.train_quality(docs, _read(spark, sf_dir, "labels"), key_remainder(4) != 2)
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", (key_remainder(4) == 2).alias("held_out"), "score", "predicted")


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return line_rules.clean_documents(_read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = _read(spark, sf_dir, "documents")
    index = toxicity.train_toxicity(docs, _read(spark, sf_dir, "labels"), key_remainder(5) != 0)
    scores = toxicity.score_toxicity(docs, index)
    return scores.select("doc_id", (key_remainder(5) == 0).alias("held_out"), "score", "predicted", "neighbours",
                         "toxic_neighbours", "nearest_cosine")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, tested with copies of which every second one lost its line ends."""
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.build_manifest(_read(spark, sf_dir, "documents"), {"text": received})


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return collocations.find_collocations(_read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every document in full sequences, with a checksum of its token ids.

    ``tokenizer_path`` defaults to a vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        pieces = sequences.token_pieces(_read(spark, sf_dir, "documents"), file.read())
    return sequences.pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
