"""Plain-text corpora: token frequencies and per-file character counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.session import configure, read_table


def token_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Frequency of each token split on the single space character.

    Empty tokens (leading, trailing or double spaces, empty lines) are
    dropped; tabs and carriage returns stay inside tokens; tokens compare
    exactly.  Counting is a partial-then-final aggregation, so very frequent
    words cost one partial row per task.
    """
    tokens = lines.select(F.explode(F.split(F.col(line), " ", -1))
                          .alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over all text lines."""
    configure(spark)
    return token_counts(read_table(spark, data_dir, "text_lines"))


def read_whole_files(spark: SparkSession, glob: str) -> DataFrame:
    """One row per file: its path and whole text as one record."""
    return spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("text"))


def non_space_chars(text) -> "F.Column":
    """Code points of ``text`` other than U+0020 (line breaks count)."""
    return F.length(F.translate(text, " ", "")).cast("bigint")


def file_char_counts(files: DataFrame, path_col: str = "file_path",
                     text_col: str = "text") -> DataFrame:
    """Per file, the number of non-space code points of its whole text."""
    return files.select(F.col(path_col).alias("path"),
                        non_space_chars(F.col(text_col)).alias("chars"))


# Reference SQL (DuckDB dialect) for the token counts.
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""
