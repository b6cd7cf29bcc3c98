"""Shape a table to a declared record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.avro_schema import parse_record_schema


def conform_to_schema(df: DataFrame, schema_json: str) -> DataFrame:
    """Exactly the schema's fields, in schema order, each cast to its type.

    A column the table has is kept (cast); an absent field takes its default;
    an absent field without a default fails at once, naming it; a null in a
    required field fails the job when that row is reached, naming the field.
    All checks are column expressions, so they stay inside generated code.
    """
    schema = parse_record_schema(schema_json)
    cols = []
    for f in schema.fields:
        dtype = f.spark_field().dataType
        if f.name in df.columns:
            c = F.col(f.name).cast(dtype)
            if not f.nullable:
                c = F.when(c.isNull(), F.raise_error(F.lit(f"null value in required field '{f.name}'"))).otherwise(c)
        elif f.has_default:
            c = F.lit(f.default).cast(dtype)
        else:
            raise ValueError(f"field '{f.name}' is absent and has no default")
        cols.append(c.alias(f.name))
    return df.select(*cols)
