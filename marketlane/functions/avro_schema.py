"""Avro record schemas as the payload codec and the file readers use them.

A record schema here is flat: every field is a primitive type, or a union of
``null`` with one primitive type in either branch order.  That covers every
record the review, profit and shopper topics carry.  The branch order matters
for the bytes (a union is written as its branch index), so it is kept next to
the Spark type.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Avro primitive type names and the Spark SQL type each one reads as.
SPARK_TYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "bytes": T.BinaryType(),
    "string": T.StringType(),
}

# Writer type -> reader types it may be read as (the Avro promotion rules).
PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}

_NO_DEFAULT = object()


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str
    # Position of "null" inside the union, or None for a required field.
    null_branch: int | None
    default: object = _NO_DEFAULT

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT

    @property
    def value_branch(self) -> int:
        return 0 if self.null_branch in (None, 1) else 1

    def spark_field(self) -> T.StructField:
        return T.StructField(self.name, SPARK_TYPES[self.type], self.nullable)


@dataclass(frozen=True)
class RecordSchema:
    name: str
    namespace: str | None
    fields: tuple[AvroField, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def struct_type(self, all_nullable: bool = False) -> T.StructType:
        return T.StructType(
            [
                T.StructField(f.name, SPARK_TYPES[f.type], True if all_nullable else f.nullable)
                for f in self.fields
            ]
        )

    def to_json(self) -> str:
        out = {"type": "record", "name": self.name}
        if self.namespace:
            out["namespace"] = self.namespace
        fields = []
        for f in self.fields:
            if f.null_branch is None:
                ftype: object = f.type
            elif f.null_branch == 0:
                ftype = ["null", f.type]
            else:
                ftype = [f.type, "null"]
            entry = {"name": f.name, "type": ftype}
            if f.has_default:
                entry["default"] = f.default
            fields.append(entry)
        out["fields"] = fields
        return json.dumps(out)

    def narrowed(self, names: list[str]) -> "RecordSchema":
        """The same record with only the named fields, in the given order."""
        keep = [f for n in names for f in self.fields if f.name == n]
        return RecordSchema(self.name, self.namespace, tuple(keep))


def _parse_field(entry: dict) -> AvroField:
    name = entry["name"]
    ftype = entry["type"]
    default = entry["default"] if "default" in entry else _NO_DEFAULT
    if isinstance(ftype, str):
        if ftype not in SPARK_TYPES:
            raise ValueError(f"field {name!r}: unsupported Avro type {ftype!r}")
        return AvroField(name, ftype, None, default)
    if isinstance(ftype, list):
        branches = [b if isinstance(b, str) else b.get("type") for b in ftype]
        if len(branches) == 2 and "null" in branches:
            null_branch = branches.index("null")
            value = branches[1 - null_branch]
            if value not in SPARK_TYPES:
                raise ValueError(f"field {name!r}: unsupported Avro type {value!r}")
            return AvroField(name, value, null_branch, default)
        raise ValueError(f"field {name!r}: only unions of null and one type are supported")
    if isinstance(ftype, dict) and ftype.get("type") in SPARK_TYPES and "logicalType" not in ftype:
        return AvroField(name, ftype["type"], None, default)
    raise ValueError(f"field {name!r}: unsupported Avro type {ftype!r}")


def parse_record_schema(text: str | dict) -> RecordSchema:
    """Parse Avro schema JSON text of a flat record."""
    obj = json.loads(text) if isinstance(text, str) else text
    if not isinstance(obj, dict) or obj.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = tuple(_parse_field(f) for f in obj.get("fields", []))
    return RecordSchema(obj["name"], obj.get("namespace"), fields)


_AVRO_NAMES = {type(v): k for k, v in SPARK_TYPES.items()}


def derive_record_schema(
    struct: T.StructType,
    name: str = "topLevelRecord",
    namespace: str | None = None,
    all_nullable: bool = True,
) -> RecordSchema:
    """The schema Spark derives for a table: nullable columns become ``[T, "null"]``.

    By default every column is treated as nullable, so a computed non-null
    column gives the same bytes as that column read back from a file.
    """
    fields = []
    for sf in struct.fields:
        avro_type = _AVRO_NAMES.get(type(sf.dataType))
        if avro_type is None:
            raise ValueError(f"column {sf.name!r}: no Avro primitive for {sf.dataType.simpleString()}")
        nullable = all_nullable or sf.nullable
        fields.append(AvroField(sf.name, avro_type, 1 if nullable else None))
    return RecordSchema(name, namespace, tuple(fields))


def same_schema(a: str, b: str) -> bool:
    """Whether two schema texts describe the same schema, ignoring layout."""
    return json.loads(a) == json.loads(b)


def check_resolvable(writer: RecordSchema, reader: RecordSchema) -> None:
    """Raise if data written under ``writer`` cannot be read as ``reader``.

    A reader field needs a writer field of the same name and a promotable
    type, or a default.  A nullable writer field may feed a required reader
    field; a null written there decodes to null.
    """
    for rf in reader.fields:
        wf = writer.field(rf.name)
        if wf is None:
            if not rf.has_default:
                raise ValueError(
                    f"reader field {rf.name!r} is missing from the writer schema and has no default"
                )
            continue
        if wf.type != rf.type and rf.type not in PROMOTIONS.get(wf.type, set()):
            raise ValueError(f"field {rf.name!r}: writer type {wf.type} cannot be read as {rf.type}")
