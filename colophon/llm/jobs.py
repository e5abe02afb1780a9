"""Corpus jobs over a folder of tables: each applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from colophon.llm import (
    byte_bpe as bpe,
    language_id as languages,
    language_model,
    line_chunks,
    merkle,
    near_duplicates as near_duplicate_groups,
    parity_join,
    phrase_index,
    quality,
    repeated_bytes as byte_dedup,
    token_alignment,
    token_records as records,
)
from colophon.llm.frames import ascii_lower, read_table, stored
from colophon.session import scratch_location


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold phrases of benchmark items."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return phrase_index.find_contamination(documents, benchmark)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line chunks that stand elsewhere before."""
    return line_chunks.remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs."""
    return near_duplicate_groups.find_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.85)


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document as a record of token ids in order of id, and read the records back."""
    folder = scratch_location(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = records.write_records(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return records.read_records(manifest, folder)


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), ranks)


def _held_out(parts: int, part: int) -> Column:
    """Documents that models don't learn from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _held_out(3, 1)
    network = languages.train(documents.where(~held_out))
    return languages.predict(documents, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def lm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    documents, held_out = read_table(spark, tables_dir, "documents"), _held_out(7, 2)
    model, counts = language_model.train(documents.where(~held_out))
    scores = language_model.score(documents, model, counts)
    return scores.select("doc_id", held_out.alias("held_out"), *(c for c in scores.columns if c != "doc_id"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere, as counts and a digest."""
    kept = byte_dedup.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proof for every document, checked against the root; a third of the texts is offered in lower case,
    which only texts without capital letters pass."""
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.record_hash(*fields, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    offered = F.when(tampered, merkle.record_hash(*fields, ascii_lower(F.col("text")))).otherwise(leaf)
    proofs = merkle.prove(merkle.build_manifest(documents, leaf, offered=offered))
    beside = F.concat_ws("", F.transform("proof", lambda step: F.concat(step["before"], step["after"])))
    folded = merkle.fold(F.col("offered"), F.col("proof"))
    found = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word runs, with no link missed."""
    return parity_join.join_similar(read_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers on every document, and weigh each document's links by how many documents have them."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(read_table(spark, tables_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs")
    return token_alignment.with_corpus_counts(stored(aligned, "aligned"))
