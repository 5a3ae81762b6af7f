"""Word-count jobs over text_lines messages and landed prose files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.operators import words
from topiq.operators.preview import preview_per_batch
from topiq.plans.common import output_dir, topic_payloads, write_parquet
from topiq.plans.people import landed_lines
from topiq.sources.collection import scan_collection
from topiq.streaming.sinks import RowRecorder, foreach_row

TEXT_TOPIC = "text_lines"
NOTES_PREFIX = "landing/notes/"


def text_lines(spark: SparkSession, tables_dir: str, batch_seconds: int | None = None) -> DataFrame:
    """Distinct text_lines messages as ``line`` (one payload, one line)."""
    rows = topic_payloads(spark, tables_dir, TEXT_TOPIC, batch_seconds=batch_seconds)
    return rows.withColumnRenamed("payload", "line")


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the landed prose files; a file landed twice counts once."""
    return words.word_count(landed_lines(spark, tables_dir, NOTES_PREFIX))


def word_count_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 2,
                         preview_rows: int = 10) -> DataFrame:
    """Word counts of each micro-batch on its own (counts reset every batch).

    The first ``preview_rows`` counts of every batch (by count, then word)
    are written to the job's preview table."""
    counts = words.word_count(text_lines(spark, tables_dir, seconds), by=["batch_start"])
    path = output_dir(spark, "word_count_per_batch", tables_dir)
    write_parquet(counts, f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    write_parquet(preview_per_batch(counts, "batch_start", [F.desc("count"), "word"], preview_rows),
                  f"{path}/preview")
    return counts


def word_count_update_stream(spark: SparkSession, tables_dir: str, seconds: int = 15) -> DataFrame:
    """What an update-mode running count sends per micro-batch: each word
    seen in the batch with its cumulative total so far."""
    per_batch = words.word_count(text_lines(spark, tables_dir, seconds), by=["batch_start"])
    return words.running_totals(per_batch)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words in all text_lines messages."""
    return words.distinct_words_approx(words.tokens(text_lines(spark, tables_dir)))


def frequent_words_approx(spark: SparkSession, tables_dir: str, support: float = 0.01,
                          error: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, estimated in one pass."""
    path = f"{output_dir(spark, 'frequent_words_approx', tables_dir)}/summaries"
    write_parquet(words.word_summaries(words.tokens(text_lines(spark, tables_dir)), error), path)
    return words.frequent_words(spark.read.parquet(path), support, error)


def per_row_callback_sink(spark: SparkSession, tables_dir: str,
                          callback: Callable[[object], None] | None = None) -> DataFrame:
    """Hand every row of the landed-file word count to ``callback`` on the
    executors.  Without a callback, a recorder appends each row to files
    under the job folder, and the recorded rows are returned."""
    counts = file_word_count(spark, tables_dir)
    if callback is not None:
        foreach_row(counts, callback)
        return counts
    path = f"{output_dir(spark, 'per_row_callback_sink', tables_dir)}/recorded"
    recorder = RowRecorder.fresh(path, ["word", "count"])
    foreach_row(counts, recorder)
    return recorder.read(spark, "word string, count bigint")


def collection_word_count(spark: SparkSession, lines: Sequence[str], partitions: int = 10,
                          show: Callable[[object], None] | None = print) -> DataFrame:
    """Word count of a driver-side list of lines spread over ``partitions``
    partitions; each result row is handed to ``show`` on the executors."""
    counts = words.word_count(scan_collection(spark, lines, partitions, "line"))
    if show is not None:
        foreach_row(counts, show)
    return counts


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statement over the tables registered as views under their own
# names; the tests compare the job with it.

FILE_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no)
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM landed_lines WHERE starts_with(file_name, 'landing/notes/'))
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines) GROUP BY word
"""
