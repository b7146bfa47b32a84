"""The corpus operators applied to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm import (decontamination, exact_dedup, language_id, license_scan, line_dedup, lm_scoring, near_duplicates,
                        packing, quality, sharding, warc)
from pvlake.session import materialize

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
SLOP = 2                   # places that a word of a benchmark passage may be off in a near match
GOOD = 0.7                 # a document with this score or more counts as good


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id; a null id counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is marked held_out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where(_fold(4) != 2))
    return (language_id.detect_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    F.col("lang_spans").alias("spans")))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes; 16 bytes are added for each record."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    sharded = sharding.shard_records(docs, SHARDS, size, F.coalesce("text", F.lit("")), F.col("doc_id"))
    return sharded.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar word shingles and the number of links of each document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents")).drop("doc")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus, exactly or nearly."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC archives written from the pages, as read back."""
    records = warc.archive_round_trip(_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the number of words that lie in passages of the benchmark, word for word and nearly."""
    index = decontamination.build_index(_table(spark, folder, "documents"))
    found = decontamination.find_passages(index, _table(spark, folder, "benchmark"), slop=SLOP)
    hit, items = F.size("hit").cast("long"), F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
                        F.size("near_hit").cast("long").alias("n_near_hit"), F.array_sort("near_items").alias("near_items"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them; the rest is marked held_out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counts = materialize(lm_scoring.count_ngrams(docs.where(_fold(10) != 0)), "ngram-counts")
    scores = lm_scoring.score_texts(docs, counts)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones of three folds; the fourth is marked held_out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels.where(_fold(4) != 2)))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
