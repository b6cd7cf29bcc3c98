"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlane.session import run_dir


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from the files: it repeats none of the work before them,
    also when executors are lost, and reads only the columns it needs.
    """
    path = run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
