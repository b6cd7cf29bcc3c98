"""Cleaning the raw product catalog: filters, renames, lenient casts, masks, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.columns import lenient_double, lenient_int
from marketlane.session import checkpoint

# Raw catalog column -> clean column name.
CLEAN_NAMES = {"index": "product_id", "product": "product_title", "type": "product_type"}
# The clean columns that masking may null, in mask-parameter order.
MASKABLE = ["product_title", "sub_category", "brand", "product_type"]
# Default id bounds of the clean catalog, inclusive.
DEFAULT_BOUNDS = (10000, 20042)
# Default moduli for title, sub-category, brand and type masking.
DEFAULT_MODULI = (37, 53, 71, 97)
CLEAN_COLUMNS = [
    "product_id", "product_title", "category", "sub_category", "brand",
    "sale_price", "market_price", "product_type", "rating",
]


def filter_not_null(df: DataFrame, column: str = "description") -> DataFrame:
    """Rows whose column is not null (empty or blank text is kept)."""
    return df.where(F.col(column).isNotNull())


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep exactly ``keep`` (in order; an unknown name fails) or drop ``drop`` (unknown ignored)."""
    if keep is not None:
        missing = [c for c in keep if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        return df.select(*[F.col(f"`{c}`") for c in keep])
    return df.drop(*(drop or []))


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, keeping order; entries whose source column is absent are ignored."""
    mapping = CLEAN_NAMES if mapping is None else mapping
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def lenient_cast(df: DataFrame, id_col: str = "index", to: str = "product_id") -> DataFrame:
    """Ids to INT and prices and rating to DOUBLE, giving null for text that is no number."""
    out = {to: lenient_int(id_col)}
    for c in ("sale_price", "market_price", "rating"):
        if c in df.columns:
            out[c] = lenient_double(c)
    cols = [out.get(c, F.col(c)).alias(c) if c in out else F.col(c) for c in df.columns if c != id_col]
    return df.select(out[to].alias(to), *cols)


def filter_range(df: DataFrame, lo: int, hi: int, column: str = "product_id") -> DataFrame:
    """Rows with ``lo <= column <= hi``; a null id is dropped."""
    return df.where(F.col(column).between(lo, hi))


def mask_by_modulus(df: DataFrame, moduli: dict[str, int], key: str = "product_id") -> DataFrame:
    """Null a column on rows whose key is a multiple of that column's modulus.

    A modulus of 0 masks nothing and 1 masks every row.
    """
    changes = {}
    for c, k in moduli.items():
        k = int(k)
        if k > 0:
            changes[c] = F.when(F.pmod(F.col(key), F.lit(k)) == 0, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(changes) if changes else df


def lenient_int_column(c: str):
    """The lenient INT parse of an id column (see ``functions.columns.lenient_int``)."""
    return lenient_int(c)


def any_null(columns: list[str] = MASKABLE):
    """True where at least one of the columns is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def filter_any_null(df: DataFrame, columns: list[str] = MASKABLE) -> DataFrame:
    """Rows where at least one of the columns is null (empty text is not null)."""
    return df.where(any_null(columns))


def null_audit_counts(df: DataFrame, columns: list[str] = MASKABLE) -> DataFrame:
    """One row: all rows, and rows with any of the columns null, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(any_null(columns)).alias("null_count"),
    )


def clean_catalog(
    raw: DataFrame,
    lo: int = DEFAULT_BOUNDS[0],
    hi: int = DEFAULT_BOUNDS[1],
    moduli: tuple[int, int, int, int] | None = DEFAULT_MODULI,
) -> DataFrame:
    """The clean, masked catalog (unsorted): one row per surviving raw row.

    Keeps rows with a description, parses the id leniently (dropping rows
    whose id is no number), keeps ids within ``lo..hi``, renames columns,
    casts prices and rating leniently and masks the four optional columns.
    Filters come first, so they are pushed into the scan.
    """
    parsed = lenient_cast(filter_not_null(raw, "description"))
    kept = filter_range(parsed, lo, hi)
    renamed = rename_columns(kept.drop("description"))
    clean = renamed.select(*CLEAN_COLUMNS)
    if moduli:
        clean = mask_by_modulus(clean, dict(zip(MASKABLE, moduli)))
    return clean


def sort_by_key(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows in ascending key order (a range shuffle, then per-partition sorts)."""
    return df.orderBy(F.col(key).asc())


def with_position(df: DataFrame, key: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows ``1..n`` in ascending key order without a single-task window.

    Rows are range-partitioned on the key plus a row hash (so one hot key can
    still span partitions) and sorted within partitions; the table is then
    checkpointed so that positions are computed on fixed data.  Each
    partition's row count (one number per partition) gives its first
    position, joined back as a broadcast of that small table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    ranged = (
        df.withColumn("_tie", tie)
        .repartitionByRange(n, F.col(key), F.col("_tie"))
        .sortWithinPartitions(key, "_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    rows = sorted(counts.collect())
    base, starts = 0, []
    for part, cnt, first in rows:
        starts.append((part, base, first))
        base += cnt
    offsets = spark.createDataFrame(starts, "_part int, _base long, _first long")
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, F.col("_base") + (F.col("_mono") - F.col("_first")) + 1
    )
    return out.select(pos_col, *df.columns)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None, show: bool = True) -> DataFrame:
    """Print the schema and the first ``n`` rows untruncated; return those rows.

    Without an order which rows come first is unspecified; with one, the
    first ``n`` by it (a top-n, not a full sort).
    """
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        df.printSchema()
        rows.show(n, truncate=False)
    return rows
