"""Turn raw documents into a deduplicated, mixed and tokenized training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.common import stored, word_count
from loadcast.llm.language import fit_language_model, predict_languages
from loadcast.llm.near_copies import near_copies
from loadcast.llm.pieces import encode_texts
from loadcast.llm.recurring_lines import drop_recurring_lines
from loadcast.llm.source_mix import mix_sources
from loadcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the labelled ones among them teach, and tell clearly; those without letters go."""
    found = predict_languages(docs.select(F.struct("*").alias("doc"), "text"), fit_language_model(docs))
    return found.where("lang_pred != 'und' and not ambiguous").select("doc.*")


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop recurring lines; a document that had nothing else goes. ``n_chars`` follows the text."""
    left = drop_recurring_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    left = left.where((F.col("lines_dropped") == 0) | (word_count("text") > 0))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def _with_row(docs: DataFrame) -> DataFrame:
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "pipeline")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _with_row(docs)
    marks = near_copies(rows.select(F.struct("doc.doc_id", "row").alias("id"), "doc.text"), "id")
    return rows.join(marks.where("kept").select("id.row"), "row", "left_semi").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their shares; a document taken by half or more counts as taken."""
    rows = _with_row(docs)
    taken = mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), id_col="row", key_col="doc_id").rows
    copies = taken.where("size > 0").select(F.col("id").alias("row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's SentencePiece ids, with the model in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("recurring_lines", without_recurring_lines),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("pieces", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each reading what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
