"""Corpus jobs over a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import (
    byte_bpe,
    document_dedup,
    embedding_whitening,
    language_model,
    line_dedup,
    merkle_manifest,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    vector_graph,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokeniser file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one document in seven is held out from training."""
    held_out = _id_checksum() % 7 == 2
    return language_model.score_texts(_table(spark, data_dir, "documents").withColumn("held_out", held_out))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of near equal bytes."""
    return sharding.balanced_shards(_table(spark, data_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document under certified quality rules."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines_by_document(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return document_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every whole document."""
    return token_counts.count_tokens(
        _table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    return byte_bpe.encode_and_decode(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_graph.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def main_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality of every document; the labels of one in four are held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _id_checksum() % 4 == 2)
    return quality_classifier.score_quality(docs, _table(spark, data_dir, "labels"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the hash-tree manifest, after half of them lost their line breaks."""
    text = F.when(_id_checksum() % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest.verify_documents(_table(spark, data_dir, "documents"), presented=text)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its four strongest components, each with variance one."""
    return embedding_whitening.whiten(_table(spark, data_dir, "embeddings"))
