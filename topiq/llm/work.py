"""Working tables of a job, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from topiq.session import shared_dir


def new_folder(df: DataFrame, name: str) -> str:
    """The path of a folder that no other run uses; nothing is made there yet."""
    return f"{shared_dir(df.sparkSession)}/topiq-llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet and read back.

    What follows doesn't repeat the work, and a lost executor costs only the
    tasks it was running.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
