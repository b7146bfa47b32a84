"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before it kept. The
first four return the columns of the table ``documents``; the last returns pieces of sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.llm.decontamination import build_index, find_passages
from pvlake.llm.language_id import UNKNOWN, detect_languages, learn_languages
from pvlake.llm.line_dedup import dedup_lines
from pvlake.llm.near_duplicates import near_duplicates
from pvlake.llm.packing import pack_documents
from pvlake.llm.queries import TOKENIZER
from pvlake.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their main language; those without letters go."""
    labelled = detect_languages(docs, learn_languages(docs))
    return (labelled.where(F.col("lang_pred") != UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand earlier in the corpus; documents of which nothing remains go."""
    # Without the outdated n_chars, both joins of dedup_lines read the same columns and share one shuffle of the documents.
    return (dedup_lines(docs.drop("n_chars")).where(F.trim("text") != "")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def _chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose hash of doc_id and text is in ``keys`` (``doc``), one for each."""
    one = Window.partitionBy("_doc").orderBy("_doc")
    return (docs.withColumn("_doc", F.xxhash64("doc_id", "text")).join(keys.select(F.col("doc").alias("_doc")).distinct(), "_doc")
            .withColumn("_copy", F.row_number().over(one)).where("_copy = 1").select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates keep the document with the smallest id."""
    return _chosen(docs, near_duplicates(docs).where("kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go; others with the same id stay."""
    row = F.xxhash64("doc_id", "text")
    found = find_passages(build_index(docs.withColumn("doc_id", row)), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.where(F.size("hit") > 0).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(hit, "_row", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of the documents, packed into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
