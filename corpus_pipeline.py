"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, documents so far, table folder) and returns the documents it lets through,
with their columns; the last one returns token ids.  ``run`` stores every stage in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from colophon.llm import byte_bpe, language_id, line_chunks, near_duplicates, phrase_index
from colophon.llm.frames import read_table, sized, stored

#: A document goes if its most likely language is less likely than this.
LEAST_LANGUAGE_SCORE = 0.35


def _row() -> Column:
    """What stages know a row by, its id and text together: rows without an id are judged too, and rows that
    share one don't stand for each other."""
    return F.xxhash64("doc_id", "text")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("row"), "text")


def _matching(rows: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` (one column) to join documents with, and the condition; other columns may have any name."""
    rows = sized(stored(rows.toDF("matching_row").distinct(), "matching-rows"))
    return rows, _row() == rows["matching_row"]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that are not in ``rejected``."""
    return docs.join(*_matching(rejected), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn languages from the labels; texts without letters and of no clear language go, and so do null and empty texts."""
    network = language_id.train(docs)
    found = language_id.predict(_rows(docs), network, id_col="row")
    unclear = (F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    return _without(docs, found.where(unclear).select("doc_id"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that stand in an earlier document are cut out; a document of which nothing is left goes.

    ``n_chars`` follows the text where it changes.
    """
    cut = line_chunks.remove_repeated_chunks(docs, keep_columns=True)
    changed = F.col("n_removed") > 0
    own = {"text": F.col("text"), "n_chars": F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("other.n_chars"))}
    left = cut.where(~changed | F.col("text").rlike(r"[^ \t-\r]"))
    return left.select([own.get(c, F.col(f"other.`{c}`") if c != "doc_id" else F.col(c)).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates one document stays; texts without words all do.

    Of rows with the same id and text one stays, with the other columns of any of them.
    """
    found = stored(near_duplicates.find_near_duplicates(_rows(docs), id_col="row"), "near-duplicates")
    left = _without(docs, found.where("not kept").select("doc_id"))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeats, same = _matching(repeated)
    once = left.join(repeats, same, "left_semi")
    names = [f"{i}" for i in range(len(docs.columns))]
    once = once.select(_row(), *docs.columns).toDF("row", *names).dropDuplicates(["row"]).select(names).toDF(*docs.columns)
    return left.join(repeats, same, "left_anti").union(once)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a phrase of a benchmark item go, repeated rows alike; null and empty texts stay."""
    found = phrase_index.find_contamination(_rows(docs), read_table(spark, tables_dir, "benchmark"), id_col="row")
    return _without(docs, found.where("contaminated").select("doc_id"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every text, each decoded again and compared with the text.

    Every row gets one of its own, also a repeated one; a null text has no ids.  Other columns go.
    """
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
