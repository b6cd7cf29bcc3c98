"""Vectorised Avro binary record encoding and decoding over Arrow arrays.

The functions here run inside ``mapInArrow`` tasks.  They work a column at a
time across a whole Arrow batch with NumPy, never row by row:

* encoding builds, per field, a byte segment per row (union branch, varint,
  string bytes, fixed-width numbers) and scatters all segments into one output
  buffer whose offsets become a ``binary`` Arrow array;
* decoding keeps one read position per row and advances every row through the
  writer's fields together, checking bounds as it goes.  A row whose bytes run
  short, use an unknown union branch or leave bytes over is flagged, not
  guessed at.  String bytes are copied as they are, without UTF-8
  validation, as Spark's own Avro reader does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlane.functions.avro_schema import AvroField, RecordSchema

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}

_U7 = np.uint64(7)
_PAD = 16


# ---------------------------------------------------------------- encoding


def _zigzag(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).astype(np.uint64)


def _varints(z: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Varint bytes of unsigned values; rows not present get no bytes."""
    n = len(z)
    groups = np.empty((n, 10), np.uint8)
    lengths = np.ones(n, np.int64)
    rest = z.copy()
    for k in range(10):
        groups[:, k] = (rest & np.uint64(0x7F)).astype(np.uint8)
        rest >>= _U7
        more = rest != 0
        groups[more, k] |= 0x80
        lengths += more
    lengths[~present] = 0
    mask = np.arange(10)[None, :] < lengths[:, None]
    return lengths, groups[mask]


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(per-row byte lengths, concatenated bytes) of a string/binary array; nulls empty."""
    arr = pc.fill_null(arr, "" if pa.types.is_string(arr.type) or pa.types.is_large_string(arr.type) else b"")
    large = pa.types.is_large_string(arr.type) or pa.types.is_large_binary(arr.type)
    bufs = arr.buffers()
    off_dtype = np.int64 if large else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset : arr.offset + len(arr) + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return np.diff(offsets), data[offsets[0] : offsets[-1]]


def _fixed_bytes(values: np.ndarray, width: int, present: np.ndarray):
    raw = values.view(np.uint8).reshape(-1, width)[present].reshape(-1)
    lengths = np.where(present, width, 0).astype(np.int64)
    return lengths, raw


def _field_segments(field: AvroField, arr: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    n = len(arr)
    present = np.asarray(arr.is_valid(), dtype=bool) if arr.null_count else np.ones(n, bool)
    segments = []
    if field.nullable:
        branch = np.where(present, field.value_branch, field.null_branch).astype(np.uint8) * 2
        segments.append((np.ones(n, np.int64), branch))
    elif not present.all():
        raise ValueError(f"null value in required field {field.name!r}")
    t = field.type
    if t in ("int", "long"):
        vals = pc.fill_null(arr, 0).to_numpy(zero_copy_only=False)
        segments.append(_varints(_zigzag(vals), present))
    elif t == "double":
        vals = np.ascontiguousarray(pc.fill_null(arr, 0.0).to_numpy(zero_copy_only=False), dtype="<f8")
        segments.append(_fixed_bytes(vals, 8, present))
    elif t == "float":
        vals = np.ascontiguousarray(pc.fill_null(arr, 0.0).to_numpy(zero_copy_only=False), dtype="<f4")
        segments.append(_fixed_bytes(vals, 4, present))
    elif t == "boolean":
        vals = pc.fill_null(arr, False).to_numpy(zero_copy_only=False).astype(np.uint8)
        segments.append((present.astype(np.int64), vals[present]))
    elif t in ("string", "bytes"):
        lengths, data = _binary_parts(arr)
        segments.append(_varints(_zigzag(lengths), present))
        segments.append((np.where(present, lengths, 0), data))
    else:
        raise ValueError(f"field {field.name!r}: unsupported type {t}")
    return segments


def _assemble(n: int, segments: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    total = np.zeros(n, np.int64)
    for lengths, _ in segments:
        total += lengths
    row_off = np.zeros(n + 1, np.int64)
    np.cumsum(total, out=row_off[1:])
    out = np.empty(int(row_off[-1]), np.uint8)
    cursor = row_off[:-1].copy()
    for lengths, data in segments:
        if data.size:
            seg_start = np.cumsum(lengths) - lengths
            dest = np.repeat(cursor - seg_start, lengths) + np.arange(data.size, dtype=np.int64)
            out[dest] = data
        cursor += lengths
    if row_off[-1] >= 2**31:
        return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(row_off), pa.py_buffer(out)])
    return pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(row_off.astype(np.int32)), pa.py_buffer(out)]
    )


def encode_records(columns: list[pa.Array], schema: RecordSchema, prefix: bytes = b"") -> pa.Array:
    """Encode rows (one array per schema field, in field order) as binary records.

    ``prefix`` is written before every record, e.g. a registry frame header.
    A null in a required field raises ``ValueError`` naming the field.
    """
    if len(columns) != len(schema.fields):
        raise ValueError("one column per schema field is required")
    n = len(columns[0]) if columns else 0
    segments = []
    if prefix:
        p = np.frombuffer(prefix, np.uint8)
        segments.append((np.full(n, len(p), np.int64), np.tile(p, n)))
    for field, arr in zip(schema.fields, columns):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        segments.extend(_field_segments(field, arr))
    return _assemble(n, segments)


# ---------------------------------------------------------------- decoding


class Cursor:
    """Read positions for a batch of binary values sharing one data buffer."""

    def __init__(self, values: pa.Array, skip: int = 0):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        n = len(values)
        self.n = n
        self.valid = np.asarray(values.is_valid(), dtype=bool) if values.null_count else np.ones(n, bool)
        values = pc.fill_null(values, b"")
        large = pa.types.is_large_binary(values.type)
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64 if large else np.int32)
        offsets = offsets[values.offset : values.offset + n + 1].astype(np.int64)
        base = offsets[0]
        raw = np.frombuffer(bufs[2], dtype=np.uint8)[base : offsets[-1]] if bufs[2] is not None else np.zeros(0, np.uint8)
        self.data = np.concatenate([raw, np.zeros(_PAD, np.uint8)])
        self.start = offsets[:-1] - base
        self.end = offsets[1:] - base
        self.length = self.end - self.start
        self.pos = self.start + skip


def _read_varint(cur: Cursor, rows: np.ndarray, bad: np.ndarray):
    """Decode one varint at the position of each row index; returns (values, ok rows)."""
    pos = cur.pos[rows]
    end = cur.end[rows]
    val = np.zeros(len(rows), np.uint64)
    length = np.zeros(len(rows), np.int64)
    cont = np.ones(len(rows), bool)
    for k in range(10):
        if not cont.any():
            break
        p = pos + k
        inb = p < end
        bad[rows[cont & ~inb]] = True
        cont &= inb
        byte = cur.data[np.where(cont, p, 0)].astype(np.uint64)
        val |= np.where(cont, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        stop = cont & ((byte & np.uint64(0x80)) == 0)
        length[stop] = k + 1
        cont &= ~stop
    bad[rows[cont]] = True
    good = length > 0
    cur.pos[rows[good]] += length[good]
    signed = (val >> np.uint64(1)).astype(np.int64) ^ -((val & np.uint64(1)).astype(np.int64))
    return signed, good


def _decode_field(cur: Cursor, field: AvroField, active: np.ndarray, bad: np.ndarray, keep: bool = True):
    """Decode one field for the active rows; returns (Arrow array or None, present mask).

    With ``keep`` false the field is only checked and skipped: positions
    advance, but no values are gathered.
    """
    n = cur.n
    present = active.copy()
    if field.nullable:
        rows = np.nonzero(active)[0]
        inb = cur.pos[rows] < cur.end[rows]
        bad[rows[~inb]] = True
        rows = rows[inb]
        branch_byte = cur.data[cur.pos[rows]]
        known = (branch_byte == 0) | (branch_byte == 2)
        bad[rows[~known]] = True
        rows = rows[known]
        cur.pos[rows] += 1
        is_null = (branch_byte[known] >> 1) == field.null_branch
        present[:] = False
        present[rows[~is_null]] = True
    present &= ~bad
    rows = np.nonzero(present)[0]
    t = field.type
    if t in ("int", "long"):
        vals, good = _read_varint(cur, rows, bad)
        if t == "int":
            fits = (vals >= -(2**31)) & (vals < 2**31)
            bad[rows[good & ~fits]] = True
            good &= fits
        if not keep:
            return None, present
        out = np.zeros(n, np.int32 if t == "int" else np.int64)
        out[rows[good]] = vals[good]
        present[rows[~good]] = False
        return pa.array(out, type=ARROW_TYPES[t], mask=~present), present
    if t in ("double", "float", "boolean"):
        width = {"double": 8, "float": 4, "boolean": 1}[t]
        fits = cur.pos[rows] + width <= cur.end[rows]
        bad[rows[~fits]] = True
        rows = rows[fits]
        if not keep and t != "boolean":
            cur.pos[rows] += width
            return None, present
        raw = cur.data[cur.pos[rows][:, None] + np.arange(width)[None, :]]
        cur.pos[rows] += width
        present[:] = False
        present[rows] = True
        if t == "boolean":
            flag = raw[:, 0]
            ok = flag <= 1
            bad[rows[~ok]] = True
            present[rows[~ok]] = False
            out = np.zeros(n, bool)
            out[rows] = flag == 1
            return pa.array(out, type=pa.bool_(), mask=~present), present
        dtype = "<f8" if t == "double" else "<f4"
        out = np.zeros(n, dtype)
        out[rows] = np.ascontiguousarray(raw).view(dtype).reshape(-1)
        return pa.array(out, type=ARROW_TYPES[t], mask=~present), present
    if t in ("string", "bytes"):
        lens, good = _read_varint(cur, rows, bad)
        rows, lens = rows[good], lens[good]
        fits = (lens >= 0) & (cur.pos[rows] + lens <= cur.end[rows])
        bad[rows[~fits]] = True
        rows, lens = rows[fits], lens[fits]
        present[:] = False
        present[rows] = True
        starts = cur.pos[rows]
        cur.pos[rows] += lens
        if not keep:
            return None, present
        all_lens = np.zeros(n, np.int64)
        all_lens[rows] = lens
        offsets = np.zeros(n + 1, np.int64)
        np.cumsum(all_lens, out=offsets[1:])
        total = int(offsets[-1])
        if total:
            src = np.repeat(starts - offsets[rows], lens) + np.arange(total, dtype=np.int64)
            data = cur.data[src]
        else:
            data = np.zeros(0, np.uint8)
        validity = pa.py_buffer(np.packbits(present, bitorder="little"))
        atype = ARROW_TYPES[t]
        if total >= 2**31:
            atype = pa.large_string() if t == "string" else pa.large_binary()
            off_buf = pa.py_buffer(offsets)
        else:
            off_buf = pa.py_buffer(offsets.astype(np.int32))
        arr = pa.Array.from_buffers(atype, n, [validity, off_buf, pa.py_buffer(data)])
        return arr, present
    raise ValueError(f"field {field.name!r}: unsupported type {t}")


def decode_records(cur: Cursor, rows: np.ndarray, writer: RecordSchema, wanted: set[str] | None = None):
    """Decode the records of the selected rows (boolean mask) under ``writer``.

    Returns ``(columns, ok, bad)``: ``columns`` maps field name to an Arrow
    array over all rows of the cursor (null outside ``ok``); ``ok`` marks rows
    decoded exactly, using every byte; ``bad`` marks selected rows whose bytes
    did not fit the schema.
    """
    active = rows.copy()
    bad = np.zeros(cur.n, bool)
    columns = {}
    for field in writer.fields:
        keep = wanted is None or field.name in wanted
        arr, _ = _decode_field(cur, field, active & ~bad, bad, keep)
        if keep:
            columns[field.name] = arr
    leftover = active & ~bad & (cur.pos != cur.end)
    bad |= leftover
    ok = active & ~bad
    return columns, ok, bad


def resolve_columns(
    columns: dict[str, pa.Array], ok: np.ndarray, writer: RecordSchema, reader: RecordSchema
) -> list[pa.Array]:
    """Project decoded writer columns onto the reader schema (match by name, defaults, promotion)."""
    n = len(ok)
    mask = pa.array(ok)
    out = []
    for rf in reader.fields:
        target = ARROW_TYPES[rf.type]
        wf = writer.field(rf.name)
        if wf is not None:
            arr = columns[rf.name]
            if arr.type != target:
                arr = pc.cast(arr, target, safe=False)  # a long above 2**53 may lose digits as a double
        elif rf.default is None:
            arr = pa.nulls(n, target)
        else:
            arr = pa.array([rf.default] * n, type=target)
        out.append(pc.if_else(mask, arr, pa.scalar(None, target)))
    return out
