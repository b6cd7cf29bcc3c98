"""CSV and JSON sources and sinks for catalogs, feeds and item lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.functions.columns import price_text_to_double

# The raw catalog's columns, in file order.
CATALOG_COLUMNS = [
    "index", "product", "category", "sub_category", "brand",
    "sale_price", "market_price", "type", "rating", "description",
]


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as header CSV, quoting where needed and doubling inner quotes.

    Each part file has a header of its own.

    Values are written verbatim: Spark's CSV writer trims outer white space
    unless told not to, which would change padded text such as ``" 123 "``.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, all_text: bool = True, **options) -> DataFrame:
    """Read header CSV without multi-line records: a quoted newline ends a record.

    ``all_text`` keeps every value as text (no inference pass over the data);
    extra reader options pass through, e.g. ``multiLine=True``.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if not all_text:
        reader = reader.option("inferSchema", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def jsonl_sink(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write the rows as JSON lines (null fields left out); ``mode="overwrite"`` replaces the folder."""
    out = df.coalesce(files) if files else df
    out.write.mode(mode).json(path)


def jsonl_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a given schema."""
    return spark.read.schema(schema).json(path)


# The product feed's record, as a review builder reads it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("market_price", T.DoubleType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("rating", T.StringType()),
    ]
)
PRODUCT_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def parse_product_lines(lines: DataFrame, line_col: str = "line", price_default: float = 0.0) -> DataFrame:
    """Parse JSON-lines product records, with the feed's defaults.

    Lines that are not a JSON object with a numeric ``product_id`` are
    skipped.  A missing or null price becomes ``price_default``; other missing
    keys are null; unknown keys are ignored.  ``rating`` stays text: a JSON
    number as the JVM prints a double (``4.0``), quoted text unchanged.
    The parse is one ``from_json`` per line, inside generated code.
    """
    line = F.col(line_col)
    parsed = F.from_json(line, FEED_SCHEMA, {"mode": "PERMISSIVE"})
    rating_is_number = F.col("_line").rlike(r'"rating"\s*:\s*-?[0-9.]')
    rec = lines.select(line.alias("_line"), parsed.alias("p")).where(
        F.col("p").isNotNull() & F.col("p.product_id").isNotNull() & F.col("_line").rlike(r'"product_id"\s*:\s*-?[0-9]')
    )
    rating = F.col("p.rating")
    return rec.select(
        F.col("_line"),
        F.col("p.product_id").try_cast("int").alias("product_id"),
        "p.product_title",
        "p.category",
        "p.sub_category",
        "p.brand",
        F.coalesce("p.sale_price", F.lit(price_default)).alias("sale_price"),
        F.coalesce("p.market_price", F.lit(price_default)).alias("market_price"),
        "p.product_type",
        F.when(rating_is_number, rating.try_cast("double").cast("string"))
        .otherwise(rating)
        .alias("rating"),
    ).where(F.col("product_id").isNotNull())


def jsonl_scan_defaults(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The product feed as rows: one per parseable line, repeats kept."""
    return parse_product_lines(lines, line_col).drop("_line")


def feed_products(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One product per ``product_id`` from the feed.

    Identical lines count once; where different lines give one id, the line
    that sorts lowest wins.  The feed is a fixed-size dimension, so this
    aggregate is small whatever the size of the facts it is joined to.
    """
    parsed = parse_product_lines(lines.select(F.col(line_col).alias("line")).distinct(), "line")
    fields = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    best = parsed.groupBy("product_id").agg(F.min_by(F.struct(*fields), F.col("_line")).alias("b"))
    return best.select("product_id", *[F.col(f"b.{c}").alias(c) for c in fields])


def json_array_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as one file holding a single JSON array of objects.

    Objects are rendered on the executors; the first gets the opening ``[``,
    every other one a leading comma, and a last line closes the array.  Only
    the id of the first object (one number) reaches the driver.
    """
    body = df.select(F.to_json(F.struct(*df.columns)).alias("obj"), F.monotonically_increasing_id().alias("rn"))
    first = body.agg(F.min("rn")).first()[0]
    spark = df.sparkSession
    if first is None:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode(mode).text(path)
        return
    lines = body.select(
        F.col("rn"),
        F.when(F.col("rn") == F.lit(first), F.concat(F.lit("["), F.col("obj")))
        .otherwise(F.concat(F.lit(","), F.col("obj")))
        .alias("value"),
    )
    closing = spark.createDataFrame([(2**62, "]")], "rn long, value string")
    lines.unionByName(closing).orderBy("rn").coalesce(1).select("value").write.mode(mode).text(path)


# Line items as the point-of-sale invoices declare them.
ITEM_READ_SCHEMA = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.StringType()),
        T.StructField("ItemQty", T.StringType()),
    ]
)


def json_array_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of item objects, coercing types.

    ``ItemCode`` becomes decimal text, ``ItemPrice`` a DOUBLE from its text
    (trimmed, thousands separators removed; otherwise null), ``ItemQty`` INT.
    """
    raw = spark.read.schema(ITEM_READ_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.col("ItemCode"),
        F.col("ItemDescription"),
        price_text_to_double("ItemPrice").alias("ItemPrice"),
        F.col("ItemQty").try_cast("int").alias("ItemQty"),
    )
