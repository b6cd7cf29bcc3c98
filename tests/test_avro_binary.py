"""Byte-level tests of the binary record codec (no Spark needed)."""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlane.functions.avro_binary import Cursor, decode_records, encode_records, resolve_columns
from marketlane.functions.avro_schema import derive_record_schema, parse_record_schema
from marketlane.operators.payloads import frame_header

PROFIT = json.dumps(
    {"type": "record", "name": "P", "fields": [{"name": "marketplace", "type": "string"}, {"name": "profit", "type": "double"}]}
)
REVIEW_FIELDS = [
    ("marketplace", "string", False), ("customer_id", "int", False), ("review_id", "int", True),
    ("product_id", "int", False), ("product_title", "string", True), ("category", "string", True),
    ("sub_category", "string", True), ("brand", "string", True), ("sale_price", "double", True),
    ("market_price", "double", True), ("product_type", "string", True), ("star_rating", "string", True),
    ("helpful_votes", "int", True), ("total_votes", "int", True), ("verified_purchase", "string", True),
    ("review_date", "string", False),
]
REVIEW = json.dumps(
    {
        "type": "record",
        "name": "Review",
        "fields": [
            {"name": n, "type": ["null", t], "default": None} if opt else {"name": n, "type": t}
            for n, t, opt in REVIEW_FIELDS
        ],
    }
)
SHOPPER = json.dumps(
    {
        "type": "record",
        "name": "Shopper",
        "fields": [
            {"name": "first_name", "type": "string"}, {"name": "last_name", "type": "string"},
            {"name": "age", "type": "int"}, {"name": "height", "type": "float"},
            {"name": "weight", "type": "float"}, {"name": "automated_email", "type": "boolean", "default": True},
        ],
    }
)
ARROW = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_()}
# A made-up review row for the byte-level vectors.
GOLDEN_REVIEW = ["US", 1, None, 2, "Tea", None, None, None, 1.5, 2.0, None, None, None, None, "true", "2021-02-31"]


def _cols(schema, rows):
    return [pa.array([r[i] for r in rows], type=ARROW[f.type]) for i, f in enumerate(schema.fields)]


def _encode_hex(schema_text, row, derived=False, prefix=b""):
    schema = parse_record_schema(schema_text)
    if derived:
        schema = derive_record_schema(schema.struct_type())
    return encode_records(_cols(schema, [row]), schema, prefix)[0].as_py().hex()


def _decode(schema, values):
    cur = Cursor(pa.array(values, type=pa.binary()))
    cols, ok, bad = decode_records(cur, cur.valid.copy(), schema)
    return cols, ok, bad


def test_golden_profit_layouts():
    assert _encode_hex(PROFIT, ["US", 1.5]) == "045553000000000000f83f"
    assert _encode_hex(PROFIT, ["US", 1.5], derived=True) == "0004555300000000000000f83f"
    assert _encode_hex(PROFIT, ["US", 1.5], prefix=frame_header(1)) == "0000000001045553000000000000f83f"


def test_golden_review_layouts():
    assert _encode_hex(REVIEW, GOLDEN_REVIEW) == (
        "045553020004020654656100000002000000000000f83f0200000000000000400000000002087472756514323032312d30322d3331"
    )
    assert _encode_hex(REVIEW, GOLDEN_REVIEW, derived=True) == (
        "000455530002020004000654656102020200000000000000f83f000000000000000040020202020008747275650014323032312d30322d3331"
    )


def test_golden_shopper_floats_and_boolean():
    assert _encode_hex(SHOPPER, ["A", "B", 30, 170.5, 60.25, True]) == "024102423c00802a430000714201"


def test_required_null_is_rejected_by_name():
    schema = parse_record_schema(PROFIT)
    try:
        encode_records([pa.array(["UK"]), pa.array([None], type=pa.float64())], schema)
    except ValueError as e:
        assert "profit" in str(e)
    else:
        raise AssertionError("a null in a required field must fail")


def test_trailing_and_missing_bytes_are_flagged():
    schema = parse_record_schema(PROFIT)
    good = bytes.fromhex("045553000000000000f83f")
    framed = frame_header(1) + good
    cols, ok, bad = _decode(schema, [good, good[:-1], good + b"\x00", framed, None, b""])
    assert ok.tolist() == [True, False, False, False, False, False]
    assert bad.tolist() == [False, True, True, True, False, True]
    assert cols["marketplace"][0].as_py() == "US" and cols["profit"][0].as_py() == 1.5


def test_unknown_union_branch_is_flagged():
    schema = parse_record_schema(REVIEW)
    raw = bytearray.fromhex(_encode_hex(REVIEW, GOLDEN_REVIEW))
    raw[4] = 0x04  # branch index 2 does not exist for review_id
    _, ok, bad = _decode(schema, [bytes(raw)])
    assert not ok[0] and bad[0]


def test_resolution_reorders_drops_and_defaults():
    writer = parse_record_schema(PROFIT)
    reader = parse_record_schema(
        json.dumps(
            {
                "type": "record",
                "name": "P",
                "fields": [
                    {"name": "note", "type": ["null", "string"], "default": None},
                    {"name": "flag", "type": "boolean", "default": True},
                    {"name": "marketplace", "type": "string"},
                ],
            }
        )
    )
    cols, ok, _ = _decode(writer, [bytes.fromhex("045553000000000000f83f")])
    out = resolve_columns(cols, ok, writer, reader)
    assert [a[0].as_py() for a in out] == [None, True, "US"]


strings = st.one_of(st.none(), st.text(max_size=20))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(strings, ints, doubles, st.one_of(st.none(), st.booleans())), min_size=0, max_size=40))
def test_roundtrip_any_rows(rows):
    schema = parse_record_schema(
        json.dumps(
            {
                "type": "record",
                "name": "R",
                "fields": [
                    {"name": "s", "type": ["string", "null"]},
                    {"name": "i", "type": ["null", "int"]},
                    {"name": "d", "type": ["double", "null"]},
                    {"name": "b", "type": ["null", "boolean"]},
                ],
            }
        )
    )
    arrays = [
        pa.array([r[0] for r in rows], pa.string()),
        pa.array([r[1] for r in rows], pa.int32()),
        pa.array([r[2] for r in rows], pa.float64()),
        pa.array([r[3] for r in rows], pa.bool_()),
    ]
    encoded = encode_records(arrays, schema)
    cur = Cursor(encoded)
    cols, ok, bad = decode_records(cur, cur.valid.copy(), schema)
    assert ok.all() and not bad.any()
    for name, arr in zip("sidb", arrays):
        back = cols[name].to_pylist()
        for x, y in zip(arr.to_pylist(), back):
            if isinstance(x, float) and math.isnan(x):
                assert math.isnan(y)
            else:
                assert x == y


def test_long_values_and_limits():
    schema = parse_record_schema(
        json.dumps({"type": "record", "name": "L", "fields": [{"name": "v", "type": "long"}]})
    )
    values = [0, -1, 1, 2**63 - 1, -(2**63), 300, -300]
    encoded = encode_records([pa.array(values, pa.int64())], schema)
    cur = Cursor(encoded)
    cols, ok, _ = decode_records(cur, cur.valid.copy(), schema)
    assert ok.all() and cols["v"].to_pylist() == values
    assert encoded[1].as_py() == b"\x01" and encoded[2].as_py() == b"\x02"


def test_large_batch_roundtrip_is_exact():
    schema = parse_record_schema(REVIEW)
    n = 5000
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        rows.append([
            "India" if i % 3 else "ü€", int(rng.integers(0, 50000)), None if i % 4 == 0 else i, i,
            "" if i % 5 == 0 else "Tea, green", None, "x" * (i % 7), None, float(rng.normal()), 2.0,
            None, "4.0", i % 50, None, "false", "2020-02-29",
        ])
    arrays = _cols(schema, rows)
    encoded = encode_records(arrays, schema)
    cur = Cursor(encoded)
    cols, ok, _ = decode_records(cur, cur.valid.copy(), schema)
    assert ok.all()
    for f, arr in zip(schema.fields, arrays):
        assert cols[f.name].equals(arr)


def test_empty_batch_and_sliced_arrays():
    schema = parse_record_schema(REVIEW)
    empty = encode_records([pa.array([], type=ARROW[f.type]) for f in schema.fields], schema)
    assert len(empty) == 0
    cur = Cursor(empty)
    cols, ok, bad = decode_records(cur, cur.valid.copy(), schema)
    assert len(ok) == 0 and all(len(c) == 0 for c in cols.values())
    rows = [GOLDEN_REVIEW, ["UK", 5, 6, 7, "x", "y", None, None, None, 1.0, None, None, 3, 4, None, "2020-01-01"]] * 3
    full = _cols(schema, rows)
    sliced = [a.slice(2, 3) for a in full]
    enc = encode_records(sliced, schema)
    enc_full = encode_records(full, schema)
    assert enc.to_pylist() == enc_full.slice(2, 3).to_pylist()
    cur = Cursor(enc_full.slice(1, 4))
    cols, ok, _ = decode_records(cur, cur.valid.copy(), schema)
    assert ok.all() and cols["marketplace"].to_pylist() == ["UK", "US", "UK", "US"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=60), min_size=1, max_size=30), st.integers(min_value=0, max_value=255))
def test_random_bytes_never_crash_and_accepted_rows_round_trip(blobs, flip):
    schema = parse_record_schema(REVIEW)
    golden = bytes.fromhex(_encode_hex(REVIEW, GOLDEN_REVIEW))
    # Made-up corrupted payloads: random bytes plus one-byte mutations of a valid record.
    mutated = [golden[:i] + bytes([flip]) + golden[i + 1 :] for i in range(0, len(golden), 7)]
    values = pa.array(blobs + mutated + [golden], type=pa.binary())
    cur = Cursor(values)
    cols, ok, bad = decode_records(cur, cur.valid.copy(), schema)
    assert not (ok & bad).any() and (ok | bad).all()
    if ok.any():
        rows = [i for i in range(len(values)) if ok[i]]
        kept = [cols[f.name].take(pa.array(rows)) for f in schema.fields]
        # Varints may be non-minimal on the wire, so compare values, not bytes.
        again = Cursor(encode_records(kept, schema))
        back, ok2, _ = decode_records(again, again.valid.copy(), schema)
        assert ok2.all()
        # Strings are compared as bytes: like Spark's own Avro reader, the decoder
        # copies string bytes without validating them as UTF-8.
        for f, arr in zip(schema.fields, kept):
            a, b = back[f.name], arr
            if f.type == "string":
                a, b = a.cast(pa.binary()), b.cast(pa.binary())
            if f.type == "double":
                assert a.is_null().to_pylist() == b.is_null().to_pylist()
                x, y = pc.fill_null(a, 0.0).to_numpy(), pc.fill_null(b, 0.0).to_numpy()
                assert np.array_equal(x, y, equal_nan=True)
                continue
            assert a.to_pylist() == b.to_pylist()
