"""Keys and value types of a JSON feed that its known record doesn't have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON types by the first word of the schema that Spark infers for a value.
JSON_TYPES = {
    "STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
    "OBJECT": "object", "ARRAY": "array", "VOID": "null",
}


def schema_drift(lines: DataFrame, known: dict[str, str]) -> DataFrame:
    """Count lines per top-level key and JSON type that ``known`` (key to type) doesn't allow.

    Returns ``field``, ``found`` (``string``, ``number``, ``boolean``, ``object``, ``array`` or
    ``null``) and ``lines``.  Known keys may be absent or null.  Lines that are not one whole
    JSON object, or give a key twice in the same object, count as ``invalid`` without a field.
    """
    # Spark ignores what follows the first JSON value.  Inside brackets, such text breaks the
    # array or adds to it; text that closes the brackets itself breaks the object around it.
    in_array = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"line":'), "line", F.lit("}")))
    value = F.try_variant_get(in_array, "$[0]", "variant")
    whole = F.schema_of_variant(value).startswith("OBJECT") & in_object.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    parsed = lines.select(F.when(whole, value).alias("record"))
    broken = parsed.where("record is null").select(F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("found"))
    types = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    inferred = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    each = lines.sparkSession.tvf.variant_explode(F.col("record").outer())
    entries = parsed.where("record is not null").lateralJoin(each).select(F.col("key").alias("field"), types[inferred].alias("found"))
    allowed = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("field")]
    fits = allowed.isNotNull() & F.col("found").isin("null", allowed)
    return entries.where(~fits).union(broken).groupBy("field", "found").agg(F.count("*").alias("lines"))
