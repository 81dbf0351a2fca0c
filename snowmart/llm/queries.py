"""The corpus operators applied to a folder of tables: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.llm import (
    decontamination, exact_dedup, fill_in_middle, language, line_dedup, near_copies, packing, personal_data, piece_tokens, sharding,
    token_file, toxicity,
)
from snowmart.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def token_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length, start and checksum of every document's token ids, from a token file written first."""
    path = work_path(spark, "llm", "token-file")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_file.write_token_file(_table(spark, tables, "documents"), path, vocabulary)
    return token_file.read_token_file(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, and its spans where languages mix."""
    docs = _table(spark, tables, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its links."""
    return near_copies.near_copy_classes(_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and the words that say so."""
    docs = _table(spark, tables, "documents")
    labels = _table(spark, tables, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "hits")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    docs = _table(spark, tables, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    kinds = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.span_list(*kinds), 256).alias("base_sha256"),
        personal_data.span_list(*kinds, "number", "secret").alias("spans"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in ("number", "secret")])


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 8,192 bytes."""
    return packing.pack_documents(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of three or more lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(_table(spark, tables, "documents"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_groups(_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents holding passages of benchmark items, with the items and the places."""
    return decontamination.benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def piece_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_pieces(_table(spark, tables, "documents"), model)
    return piece_tokens.decode_pieces(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def middle_filling(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, with checksums of its output and of the text put back."""
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(_table(spark, tables, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
