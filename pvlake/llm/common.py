"""Shared helpers: word rules, lower-casing, and cutting lineage."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.session import work_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)

# A word is a run of ASCII letters, digits and characters beyond ASCII; all else separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text; none for null."""
    return WORD.findall(text.translate(ASCII_LOWER)) if text else []


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so that several uses compute it once.

    Spark removes the files with the frame if spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
