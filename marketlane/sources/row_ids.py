"""Stable row ids for tables read from files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.operators.joins import sized_broadcast


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a row id that depends only on the files, not on how they are split.

    The id is the row's position in its file (``_metadata.row_index``) plus
    the number of rows in all files whose path sorts before it.  The per-file
    counts form a table of one row per file, which is numbered in one ordered
    window and joined back (as a broadcast once its size is checked).  ``df`` must be a file scan.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    bases, _ = sized_broadcast(bases)
    out = meta.join(bases, "_file").withColumn(name, (F.col("_base") + F.col("_pos")).cast("long"))
    return out.drop("_file", "_pos", "_base")
