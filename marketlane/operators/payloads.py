"""Binary record payload columns: encode, decode, frame and inspect.

Each operator is a ``DataFrame -> DataFrame`` transformation that works the
same on batch and streaming DataFrames.  The byte work runs on executors in
``mapInArrow`` over whole Arrow batches (see ``functions.avro_binary``);
framing headers, keys and filters stay ordinary column expressions so that
Catalyst can push filters and prune columns *before* the Python stage.

Two payload layouts are supported:

* **raw** – one record, no header; the reader must know the writer schema;
* **framed** – byte ``0x00``, the 4-byte big-endian registry id of the writer
  schema, then one record.  Each message is decoded with the schema its own
  id names, then resolved by field name onto a reader schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.functions.avro_binary import (
    ARROW_TYPES,
    Cursor,
    decode_records,
    encode_records,
    resolve_columns,
)
from marketlane.session import ship_package
from marketlane.functions.avro_schema import (
    RecordSchema,
    check_resolvable,
    derive_record_schema,
    parse_record_schema,
)

# Column-metadata key under which encoders record the schema text they used.
SCHEMA_METADATA_KEY = "avro.schema"
# First byte of every framed message.
MAGIC = 0

# Reasons a framed message is rejected, in the order they are checked.
REJECT_REASONS = ("null_value", "bad_magic", "short", "unknown_id", "bad_body")
_OK, _NULL, _MAGIC, _SHORT, _UNKNOWN, _BODY = range(6)
_REASON_TEXT = (None,) + REJECT_REASONS
_REASON_ARRAY = pa.array(_REASON_TEXT, type=pa.string())


class MalformedMessageError(ValueError):
    """A payload that is not a well-formed record of its layout (raised on executors)."""


def frame_header(schema_id: int) -> bytes:
    """The 5-byte header of a framed message."""
    return bytes([MAGIC]) + int(schema_id).to_bytes(4, "big")


def payload_schema(df: DataFrame, column: str = "value") -> str | None:
    """The schema text recorded on a payload column by the encoders, if any."""
    return df.schema[column].metadata.get(SCHEMA_METADATA_KEY)


def _with_schema_metadata(df: DataFrame, column: str, schema_json: str) -> DataFrame:
    return df.withColumn(column, F.col(column).alias(column, metadata={SCHEMA_METADATA_KEY: schema_json}))


# ------------------------------------------------------------------ encode


def _encode_kernel(field_cols: list[str], keep: list[str], schema_json: str, value_col: str, prefix: bytes):
    def run(batches):
        schema = parse_record_schema(schema_json)
        for batch in batches:
            arrays = [batch.column(c) for c in field_cols]
            value = encode_records(arrays, schema, prefix)
            out = [batch.column(c) for c in keep] + [value]
            yield pa.RecordBatch.from_arrays(out, names=keep + [value_col])

    return run


def _encode(df: DataFrame, schema: RecordSchema, value_col: str, keep: list[str], prefix: bytes) -> DataFrame:
    names = schema.field_names
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record schema: {missing}")
    tmp = [f"__f{i}" for i in range(len(names))]
    inputs = [F.col(k) for k in keep] + [
        F.col(n).cast(f.spark_field().dataType).alias(t) for n, f, t in zip(names, schema.fields, tmp)
    ]
    staged = df.select(*inputs)
    ship_package(df.sparkSession)
    out_schema = T.StructType([df.schema[k] for k in keep] + [T.StructField(value_col, T.BinaryType(), False)])
    schema_json = schema.to_json()
    encoded = staged.mapInArrow(_encode_kernel(tmp, list(keep), schema_json, value_col, prefix), out_schema)
    return _with_schema_metadata(encoded, value_col, schema_json)


def avro_encode(
    df: DataFrame,
    schema_json: str | None = None,
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Encode each row as one raw (unframed) binary record.

    Without ``schema_json`` the schema is derived from the table: record
    ``topLevelRecord``, every column in order as a union of its type then
    null.  The schema text used is recorded in the metadata of ``value_col``
    (read it with :func:`payload_schema`).  Columns in ``keep`` are passed
    through next to the payload.
    """
    keep = list(keep)
    if schema_json is None:
        fields = [f for f in df.schema.fields if f.name not in keep]
        schema = derive_record_schema(T.StructType(fields))
    else:
        schema = parse_record_schema(schema_json)
    return _encode(df, schema, value_col, keep, b"")


def framed_encode(
    df: DataFrame,
    schema_json: str,
    schema_id: int,
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Encode each row as a framed message under a declared (registered) schema.

    Required fields are written plain and a null in one fails the job naming
    the field; optional fields are unions in the declared branch order.
    """
    schema = parse_record_schema(schema_json)
    return _encode(df, schema, value_col, list(keep), frame_header(schema_id))


# ------------------------------------------------------------------ decode


def _frame_split(cur: Cursor, known_ids: list[int]):
    """Per-row reject code and schema id of framed values (vectorised)."""
    n = cur.n
    code = np.zeros(n, np.int8)
    code[~cur.valid] = _NULL
    first = cur.data[cur.start]
    bad_magic = cur.valid & (cur.length >= 1) & (first != MAGIC)
    code[bad_magic] = _MAGIC
    short = cur.valid & ~bad_magic & (cur.length < 5)
    code[short] = _SHORT
    framed = cur.valid & ~bad_magic & ~short
    ids = np.full(n, -1, np.int64)
    has_id = cur.valid & (cur.length >= 5)
    rows = np.nonzero(has_id)[0]
    if rows.size:
        b = cur.data[cur.start[rows][:, None] + np.arange(1, 5)[None, :]].astype(np.int64)
        ids[rows] = (b[:, 0] << 24) | (b[:, 1] << 16) | (b[:, 2] << 8) | b[:, 3]
    unknown = framed & ~np.isin(ids, np.asarray(known_ids, dtype=np.int64))
    code[unknown] = _UNKNOWN
    return code, ids, framed & ~unknown, has_id


def _describe(batch: pa.RecordBatch, row: int, code: int, ids: np.ndarray) -> str:
    where = []
    for c in ("topic", "partition", "offset"):
        if c in batch.schema.names:
            where.append(f"{c}={batch.column(c)[row].as_py()}")
    detail = f" (schema id {ids[row]})" if code == _UNKNOWN else ""
    return f"malformed message: {_REASON_TEXT[code]}{detail}" + (f" at {', '.join(where)}" if where else "")


def _decode_kernel(
    value_col: str,
    keep: list[str],
    writers: dict[int, str] | str,
    reader_json: str,
    framed: bool,
    on_error: str,
    extras: bool,
    required: set[str],
):
    def run(batches):
        reader = parse_record_schema(reader_json)
        if framed:
            parsed = {int(k): parse_record_schema(v) for k, v in writers.items() if v is not None}
            unreadable = [int(k) for k, v in writers.items() if v is None]
        else:
            parsed = {-1: parse_record_schema(writers)}
            unreadable = []
        wanted = set(reader.field_names)
        for batch in batches:
            cur = Cursor(batch.column(value_col), skip=5 if framed else 0)
            n = cur.n
            if framed:
                code, ids, todo, has_id = _frame_split(cur, list(parsed) + unreadable)
                mismatched = todo & np.isin(ids, np.asarray(unreadable, dtype=np.int64))
                code[mismatched] = _BODY
                todo &= ~mismatched
            else:
                code = np.where(cur.valid, _OK, _NULL).astype(np.int8)
                ids = np.full(n, -1, np.int64)
                todo = cur.valid.copy()
                has_id = np.zeros(n, bool)
            out = [pa.nulls(n, ARROW_TYPES[f.type]) for f in reader.fields]
            for sid, writer in parsed.items():
                sel = todo & (ids == sid)
                if not sel.any():
                    continue
                # A field that the writer may leave out but the reader needs must have a value.
                needed = [f.name for f in writer.fields if f.nullable and f.name in required]
                cols, ok, bad = decode_records(cur, sel, writer, wanted.union(needed))
                for name in needed:
                    bad |= ok & cols[name].is_null().to_numpy(zero_copy_only=False)
                ok &= ~bad
                code[bad] = _BODY
                resolved = resolve_columns(cols, ok, writer, reader)
                mask = pa.array(ok)
                out = [pc.if_else(mask, r, o) for r, o in zip(resolved, out)]
            if on_error == "fail":
                rejected = np.nonzero(code >= _MAGIC)[0]
                if rejected.size:
                    row = int(rejected[0])
                    raise MalformedMessageError(_describe(batch, row, int(code[row]), ids))
            arrays = [batch.column(c) for c in keep] + out
            names = keep + reader.field_names
            if extras:
                arrays.append(pa.array(ids, type=pa.int64(), mask=~has_id))
                arrays.append(pc.take(_REASON_ARRAY, pa.array(code, type=pa.int8())))
                names += ["schema_id", "reject_reason"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def _decode(df, value_col, keep, writers, reader: RecordSchema, framed, on_error, extras, whole=None) -> DataFrame:
    keep = list(keep)
    required = {f.name for f in (whole or reader).fields if not f.nullable}
    fields = [df.schema[k] for k in keep] + [
        T.StructField(f.name, f.spark_field().dataType, True) for f in reader.fields
    ]
    if extras:
        fields += [T.StructField("schema_id", T.LongType()), T.StructField("reject_reason", T.StringType())]
    context = [c for c in ("topic", "partition", "offset") if c in df.columns and on_error == "fail"]
    staged = df.select(*[F.col(c) for c in dict.fromkeys(keep + context + [value_col])])
    ship_package(df.sparkSession)
    kernel = _decode_kernel(value_col, keep, writers, reader.to_json(), framed, on_error, extras, required)
    return staged.mapInArrow(kernel, T.StructType(fields))


def avro_decode(
    df: DataFrame,
    writer_json: str,
    reader_json: str | None = None,
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
    on_error: str = "fail",
) -> DataFrame:
    """Decode raw payloads into typed columns, given the exact writer schema.

    The record is resolved onto ``reader_json`` (default: the writer schema)
    by field name.  A null payload gives a row of nulls.  Bytes that do not
    decode exactly (too short, an unknown union branch, or bytes left over)
    fail the job with ``on_error="fail"``; with ``"flag"`` the row is null and
    a ``reject_reason`` column says why.
    """
    writer = parse_record_schema(writer_json)
    reader = parse_record_schema(reader_json) if reader_json else writer
    check_resolvable(writer, reader)
    return _decode(df, value_col, keep, writer_json, reader, False, on_error, on_error != "fail")


def framed_decode(
    df: DataFrame,
    schemas_by_id: dict[int, str],
    reader_json: str,
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
    on_error: str = "fail",
    fields: list[str] | None = None,
) -> DataFrame:
    """Decode framed payloads, each with the writer schema its id names.

    ``schemas_by_id`` is the registry's id-to-schema map, resolved once on
    the Spark driver.  Every message is resolved onto ``reader_json`` (normally the
    subject's latest version): fields match by name and a field the writer
    lacks takes the reader default.  ``fields`` narrows the reader to those
    names; whether a record is well-formed never depends on them.

    With ``on_error="fail"`` the first malformed non-null value fails the job
    with a message naming the problem; with ``"flag"`` the output gains
    ``schema_id`` and ``reject_reason`` (null for good rows, else one of
    ``null_value``, ``bad_magic``, ``short``, ``unknown_id``, ``bad_body``).
    """
    whole = reader = parse_record_schema(reader_json)
    if fields is not None:
        reader = reader.narrowed([f for f in fields if reader.field(f) is not None])
    # Ids whose schema cannot be read as the reader are known, but their
    # records are rejected as bad bodies (None marks them for the kernel).
    # An id whose schema this codec cannot parse (say, a nested record under
    # another subject) is treated the same way.
    usable: dict[int, str | None] = {}
    for sid, text in schemas_by_id.items():
        try:
            check_resolvable(parse_record_schema(text), whole)
            usable[int(sid)] = text
        except (ValueError, KeyError, TypeError):
            usable[int(sid)] = None
    return _decode(df, value_col, keep, usable, reader, True, on_error, on_error != "fail", whole)


def framed_extract_fields(
    df: DataFrame,
    schemas_by_id: dict[int, str],
    reader_json: str,
    names: list[str],
    value_col: str = "value",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Named top-level fields of framed payloads as text, decoding each message once.

    Numbers are rendered as Spark casts them to text (plain decimal integers,
    doubles as the JVM prints them).  A null field, a null payload or a name
    the reader schema lacks gives null; a malformed non-null payload fails.
    """
    reader = parse_record_schema(reader_json)
    present = [n for n in names if reader.field(n) is not None]
    decoded = framed_decode(df, schemas_by_id, reader_json, value_col, keep, "fail", fields=present)
    cols = [F.col(k) for k in keep]
    for n in names:
        cols.append((F.col(n).cast("string") if n in present else F.lit(None).cast("string")).alias(n))
    return decoded.select(*cols)


# ------------------------------------------------------------ reshaping


def pack_struct(df: DataFrame, name: str = "data", columns: list[str] | None = None) -> DataFrame:
    """Pack columns (all, in order, by default) into one struct column."""
    cols = columns or df.columns
    return df.select(F.struct(*[F.col(c) for c in cols]).alias(name))


def flatten_struct(df: DataFrame, name: str = "data") -> DataFrame:
    """Turn a struct column into top-level columns, dropping every other column."""
    return df.select(f"{name}.*")


def keyed_messages(df: DataFrame, key: str | Column | None, value: str | Column = "value") -> DataFrame:
    """Shape rows as messages: ``key`` as text (null when absent) and ``value`` bytes."""
    if key is None:
        key_col = F.lit(None).cast("string")
    else:
        key_col = (F.col(key) if isinstance(key, str) else key).cast("string")
    value_col = F.col(value) if isinstance(value, str) else value
    return df.select(key_col.alias("key"), value_col.alias("value"))
