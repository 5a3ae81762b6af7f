"""Text and JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``value string``."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred over all records unless given."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)
