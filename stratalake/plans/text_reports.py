"""Text analytics over documents and web pages: URL parts, line statistics, token and
word counts. Tokens are exploded JVM-side and counted with a partial aggregate, so a
very common token is combined on the map side before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.text import letter_words, split_tokens
from stratalake.functions.urls import url_host, url_parameter, url_path
from stratalake.sources.tables import read_table


def page_url_parts(pages: DataFrame, parameter: str = "utm_source") -> DataFrame:
    return pages.select("page_id", url_host("url").alias("url_host"),
                        url_path("url").alias("url_path"),
                        url_parameter("url", parameter).alias(parameter))


def page_url_parts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return page_url_parts(read_table(spark, folder, "pages"))


def document_line_stats(docs: DataFrame) -> DataFrame:
    """Per document: lines split at each newline (a trailing newline gives an empty last
    line), the longest line and the total length, in Unicode characters."""
    lines = F.split(F.col("text"), "\n", -1)
    return docs.select(
        "doc_id",
        F.size(lines).cast("bigint").alias("line_count"),
        F.array_max(F.transform(lines, lambda s: F.length(s))).cast("bigint").alias("max_line_chars"),
        F.length("text").cast("bigint").alias("total_chars"),
    ).withColumn("line_count", F.when(F.col("total_chars").isNotNull(), F.col("line_count")))


def document_line_stats_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return document_line_stats(read_table(spark, folder, "documents"))


def word_count_split(docs: DataFrame) -> DataFrame:
    """Token counts with tokens split at every single space (empty tokens counted)."""
    tokens = docs.where(F.col("text").isNotNull()).select(F.explode(split_tokens("text", " ")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def word_count_split_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_split(read_table(spark, folder, "documents"))


def word_count_letters(docs: DataFrame) -> DataFrame:
    """Counts of words made only of ASCII letters (case kept); the row count is the
    vocabulary size."""
    words = docs.select(F.explode(letter_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_letters_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_letters(read_table(spark, folder, "documents"))


def text_line_stats(lines: DataFrame, column: str = "value") -> DataFrame:
    """Whole-corpus line statistics for a text read one row per line: line count,
    longest line and total characters."""
    n = F.length(column)
    return lines.agg(F.count(F.lit(1)).alias("line_count"), F.max(n).alias("max_line_chars"),
                     F.sum(n).alias("total_chars"))


def document_lines(docs: DataFrame) -> DataFrame:
    """The corpus as one row per line (``value``), lines split at each newline."""
    return docs.where(F.col("text").isNotNull()).select(
        F.explode(F.split(F.col("text"), "\n", -1)).alias("value"))


def document_corpus_line_stats_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-corpus line count, longest line and total characters over all documents."""
    return text_line_stats(document_lines(read_table(spark, folder, "documents")))


# --------------------------------------------------------------- reference SQL (DuckDB)

PAGE_URL_PARTS_SQL = r"""
SELECT page_id,
  split_part(split_part(regexp_replace(url, '^(http|https|android-app)://', ''), '/', 1), '?', 1),
  regexp_extract(regexp_replace(url, '^(http|https|android-app)://', ''), '^[^/]*/([^?#]*)', 1),
  NULLIF(regexp_extract(url, '[?&]utm_source=([^&#]*)', 1), '')
FROM pages"""

DOCUMENT_LINE_STATS_SQL = r"""
SELECT doc_id, len(string_split(text, chr(10))),
  list_max(list_transform(string_split(text, chr(10)), lambda s: length(s))), length(text)
FROM documents"""

WORD_COUNT_SPLIT_SQL = r"""
SELECT tok, count(*) FROM (SELECT unnest(string_split(text, ' ')) AS tok FROM documents
WHERE text IS NOT NULL) GROUP BY tok"""

WORD_COUNT_LETTERS_SQL = r"""
SELECT w, count(*) FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS w FROM documents)
WHERE regexp_full_match(w, '[A-Za-z]+') GROUP BY w"""

DOCUMENT_CORPUS_LINE_STATS_SQL = r"""
SELECT count(*), max(length(l)), sum(length(l)) FROM (
  SELECT unnest(string_split(text, chr(10))) AS l FROM documents WHERE text IS NOT NULL)"""
