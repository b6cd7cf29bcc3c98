"""Catalog jobs: raw CSV catalog to a clean, masked, sorted JSON-lines catalog.

The raw catalog arrives as text in every column.  Cleaning keeps described
rows, parses ids and prices leniently (bad text becomes null instead of
failing under ANSI mode), keeps an id range, renames and masks columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.columns import lenient_double
from marketlane.operators import catalog as cat
from marketlane.operators.feed_drift import schema_drift
from marketlane.plans.common import table
from marketlane.session import run_dir
from marketlane.sources import text_files

CLEAN_SCHEMA = (
    "product_id int, product_title string, category string, sub_category string, brand string, "
    "sale_price double, market_price double, product_type string, rating double"
)

# DuckDB: integer and decimal text parsed as the lenient casts do.
_ID = r"""regexp_replace("index", '^\s+|\s+$', '', 'g')"""
_LENIENT_ID = (
    f"CASE WHEN regexp_matches({_ID}, '^([+-]?[0-9]+)(\\.[0-9]+)?$') "
    f"THEN TRY_CAST(regexp_extract({_ID}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)


def _lenient_double_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


LENIENT_CAST_SQL = f"""
SELECT {_LENIENT_ID} AS product_id,
       {_lenient_double_sql('sale_price')} AS sale_price,
       {_lenient_double_sql('market_price')} AS market_price,
       {_lenient_double_sql('rating')} AS rating,
       description
FROM catalog_raw
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM catalog_raw WHERE description IS NOT NULL"

RENAME_COLUMNS_SQL = """
SELECT "index" AS product_id, product AS product_title, category, sub_category, brand,
       sale_price, market_price, "type" AS product_type, rating, description
FROM catalog_raw
"""

FILTER_RANGE_SQL = f"""
SELECT * FROM (
  SELECT {_LENIENT_ID} AS product_id, product, category, sub_category, brand,
         sale_price, market_price, "type", rating, description
  FROM catalog_raw)
WHERE product_id BETWEEN 10000 AND 20042
"""

UNMASKED_CATALOG_SQL = f"""
SELECT product_id, product AS product_title, category, sub_category, brand,
       {_lenient_double_sql('sale_price')} AS sale_price,
       {_lenient_double_sql('market_price')} AS market_price,
       "type" AS product_type,
       {_lenient_double_sql('rating')} AS rating
FROM (SELECT {_LENIENT_ID} AS product_id, * FROM catalog_raw WHERE description IS NOT NULL)
WHERE product_id BETWEEN 10000 AND 20042
"""

CLEAN_CATALOG_SQL = f"""
SELECT product_id,
       CASE WHEN product_id % 37 = 0 THEN NULL ELSE product_title END AS product_title,
       category,
       CASE WHEN product_id % 53 = 0 THEN NULL ELSE sub_category END AS sub_category,
       CASE WHEN product_id % 71 = 0 THEN NULL ELSE brand END AS brand,
       sale_price, market_price,
       CASE WHEN product_id % 97 = 0 THEN NULL ELSE product_type END AS product_type,
       rating
FROM ({UNMASKED_CATALOG_SQL})
"""

MASK_BY_MODULUS_SQL = CLEAN_CATALOG_SQL

FILTER_ANY_NULL_SQL = f"""
SELECT * FROM ({CLEAN_CATALOG_SQL})
WHERE product_title IS NULL OR sub_category IS NULL OR brand IS NULL OR product_type IS NULL
"""

NULL_AUDIT_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_count,
       COUNT(*) FILTER (WHERE product_title IS NULL OR sub_category IS NULL
                        OR brand IS NULL OR product_type IS NULL) AS null_count
FROM ({CLEAN_CATALOG_SQL})
"""


def _raw_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "catalog_raw")


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw catalog, audit its nulls and export it as one sorted JSON-lines file.

    Prints the total and null counts.  All rows with a masked null go to a table beside
    the export, of which the first are shown.  The sorted rows are written to a new folder
    as a single file and read back from it.
    """
    clean = cat.clean_catalog(_raw_catalog(spark, tables_dir))
    audit = cat.null_audit_counts(clean).first()
    print(f"clean catalog rows: {audit['total_count']}, rows with a masked null: {audit['null_count']}")
    out = run_dir(spark, "clean_catalog")
    with_null = f"{out}_with_null"
    cat.filter_any_null(clean).write.parquet(with_null)
    spark.read.schema(clean.schema).parquet(with_null).show(truncate=False)
    text_files.jsonl_sink(cat.sort_by_key(clean), out, files=1, mode="overwrite")
    return spark.read.schema(CLEAN_SCHEMA).json(out)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the raw catalog as header CSV, then read it back line by line."""
    out = run_dir(spark, "catalog_csv")
    text_files.csv_sink(_raw_catalog(spark, tables_dir).select(*text_files.CATALOG_COLUMNS), out, mode="overwrite")
    return text_files.csv_scan(spark, out)


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog rows that have a description (empty text is kept)."""
    return cat.filter_not_null(_raw_catalog(spark, tables_dir))


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog rows whose leniently parsed id lies in 10000..20042, with that id as product_id."""
    raw = _raw_catalog(spark, tables_dir)
    with_id = raw.select(cat.lenient_int_column("index").alias("product_id"), *raw.columns)
    return cat.filter_range(with_id, *cat.DEFAULT_BOUNDS).drop("index")


def filter_any_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalog rows with a null title, sub-category, brand or type."""
    return cat.filter_any_null(cat.clean_catalog(_raw_catalog(spark, tables_dir)))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog ids, prices and rating as numbers; text that is no number becomes null."""
    return cat.lenient_cast(_raw_catalog(spark, tables_dir)).select(
        "product_id", "sale_price", "market_price", "rating", "description"
    )


def mask_by_modulus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unmasked clean catalog with each optional column nulled where the id is a multiple of its modulus."""
    unmasked = cat.clean_catalog(_raw_catalog(spark, tables_dir), moduli=None)
    return cat.mask_by_modulus(unmasked, dict(zip(cat.MASKABLE, cat.DEFAULT_MODULI)))


def null_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: clean catalog rows, and those with any maskable column null."""
    return cat.null_audit_counts(cat.clean_catalog(_raw_catalog(spark, tables_dir)))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalog with its columns renamed to the clean names, values unchanged."""
    return cat.rename_columns(_raw_catalog(spark, tables_dir))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalog with its 1-based position in product id order."""
    return cat.with_position(cat.clean_catalog(_raw_catalog(spark, tables_dir)), "product_id")


def jsonl_scan_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product feed parsed line by line with its defaults (missing prices 0.0, rating as text)."""
    return text_files.jsonl_scan_defaults(table(spark, tables_dir, "product_feed"))


def json_array_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the item list as one JSON array file, then read and coerce it."""
    out = run_dir(spark, "items_json")
    text_files.json_array_sink(table(spark, tables_dir, "pos_products"), out, mode="overwrite")
    return text_files.json_array_scan(spark, out)


def catalog_feed_price_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose raw-catalog prices differ from the product feed's.

    Repeated raw ids keep their smallest sale price, then market price;
    a null differs from any number.
    """
    raw = cat.lenient_cast(_raw_catalog(spark, tables_dir)).where(F.col("product_id").isNotNull())
    order = F.struct(
        F.col("sale_price").isNull(), F.col("sale_price"), F.col("market_price").isNull(), F.col("market_price")
    )
    raw_best = raw.groupBy("product_id").agg(
        F.min_by(F.struct("sale_price", "market_price"), order).alias("r")
    ).select("product_id", F.col("r.sale_price").alias("raw_sale"), F.col("r.market_price").alias("raw_market"))
    feed = text_files.feed_products(table(spark, tables_dir, "product_feed")).select(
        "product_id", F.col("sale_price").alias("feed_sale"), F.col("market_price").alias("feed_market")
    )
    both = raw_best.join(feed, "product_id", "inner")
    same = F.col("raw_sale").eqNullSafe(F.col("feed_sale")) & F.col("raw_market").eqNullSafe(F.col("feed_market"))
    return both.where(~same).select("product_id", "raw_sale", "raw_market", "feed_sale", "feed_market")


# Keys of a feed record and the JSON type of each.
FEED_RECORD = {
    "product_id": "number", "product_title": "string", "category": "string", "sub_category": "string", "brand": "string",
    "sale_price": "number", "market_price": "number", "product_type": "string", "rating": "number",
}
# Columns that both sources have, by their names in the result.
_TEXTS = ["product_title", "category", "sub_category", "brand", "product_type"]
_NUMBERS = ["sale_price", "market_price", "rating"]


def build_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product of the raw catalog or the feed, the feed's values first.

    Text loses spaces at its ends; empty text and absent keys count as missing.  Where a
    source has several values for a product, the smallest counts.
    """
    catalog = cat.rename_columns(cat.lenient_cast(table(spark, tables_dir, "catalog_raw")))
    lines = table(spark, tables_dir, "product_feed").where(F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$"))
    feed = text_files.parse_product_lines(lines, price_default=None).withColumn("rating", lenient_double("rating"))

    def values(rows: DataFrame, source: str) -> DataFrame:
        texts = [F.nullif(F.trim(c), F.lit("")).alias(c) for c in [*_TEXTS, "description"]]
        return rows.where("product_id is not null").select("product_id", F.lit(source).alias("source"), *texts, *_NUMBERS)

    both = values(feed.withColumn("description", F.lit(None).cast("string")), "feed").unionByName(values(catalog, "catalog"))

    def least(column: str, source: str) -> Column:
        return F.min(F.when(F.col("source") == source, F.col(column)))

    best = [F.coalesce(least(c, "feed"), least(c, "catalog")).alias(c) for c in [*_TEXTS, *_NUMBERS, "description"]]
    return both.groupBy("product_id").agg(*best).select(
        "product_id", *_TEXTS[:4], "sale_price", "market_price", "product_type", "rating", "description"
    )


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of the product feed that its known record doesn't have."""
    return schema_drift(table(spark, tables_dir, "product_feed"), FEED_RECORD)
