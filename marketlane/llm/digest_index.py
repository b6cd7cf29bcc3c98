"""Exact duplicates, found with a lasting index of text digests.

The index is a table with one row per text ever seen, bucketed and sorted by digest.
A new delivery is reduced to one row per digest and joined against the index bucket by
bucket, so the index itself is never shuffled; digests that it lacks are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import saved

# Texts with at least one in so many rows are matched by a broadcast of at most that many digests.
FREQUENT_SHARE = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` (SHA-256 of the text in UTF-8) of each document, as a saved table.

    Null texts count as empty ones; other columns are left out.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")))


class DigestIndex:
    """The digests of all texts seen so far, each with the id of the row that stays.

    The files lie in ``path``.  A later session opens the same index with the same path and
    number of buckets.  Loads must run one after the other.  A load that is repeated, say
    after a failure, finds its own digests in the index, adds nothing and gets the same answers.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int) -> None:
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every text in the index, other sessions' loads included."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks.

        Of new rows with equal text the largest ``doc_id`` stays; a text that the index
        already knows keeps its row from the earlier load.
        """
        # Saved, as the optimizer would otherwise move the join before the grouping, where a
        # text with very many copies meets in one task.
        found = saved(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")))
        new = found.join(self.rows().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)

    def match(self, digests: DataFrame) -> DataFrame:
        """Tell for each row of ``digests``, all of them added before, which row with its text stays.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows of
        ``digests`` with that text), ``kept`` and ``digest``.  Rows without an id stay only if
        none of their copies has one; rows that repeat an id are marked alike.  An empty table
        gives no rows.
        """
        sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = saved(sizes.join(self.rows().hint("merge"), "digest"))
        frequent = F.col("group_size") * FREQUENT_SHARE >= digests.count()
        rows = digests.select("doc_id", "digest").join(
            F.broadcast(groups.where(frequent)), "digest", "left"  # at most FREQUENT_SHARE rows
        )
        rest = rows.where("group_size is null").select("doc_id", "digest")
        return (
            rows.where("group_size is not null")
            .unionByName(rest.join(groups.where(~frequent).hint("merge"), "digest"))
            .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")
        )
