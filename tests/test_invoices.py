"""Invoice assembly on rows built here: totals, taxes, addresses, JSON and draws."""

import datetime as dt
import json

from marketlane.operators import invoices as inv
from marketlane.operators.sampling import sample_join
from marketlane.plans import invoice_jobs

HEAD_DDL = (
    "invoice_key bigint, created_at timestamp, StoreID string, PosID string, CashierID string, CustomerType string, "
    "CustomerCardNo string, PaymentMethod string, DeliveryType string, address_key bigint"
)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def _tables(spark):
    # Made-up point-of-sale rows for the test.
    headers = spark.createDataFrame(
        [
            (1, T0, "ST-1", "P1", "C1", "MEMBER", "card", "CARD", " Home-Delivery", 10),
            (1, T0, "ST-1", "P1", "C1", "MEMBER", "card", "CARD", " Home-Delivery", 10),
            (2, T0, None, "P2", "C2", "GUEST", None, "CASH", "TAKEAWAY", 10),
            (3, T0, "ST-2", "P3", "C3", "GUEST", None, "CASH", "home-delivery", 99),
            (4, T0, "ST-2", "P3", "C3", "GUEST", None, "CASH", None, None),
        ],
        HEAD_DDL,
    )
    lines = spark.createDataFrame(
        [(1, 1, 100, 2), (1, 2, 600, 1), (1, 2, 600, 1), (2, 1, 555, 1), (3, 1, 100, None), (9, 1, 100, 1)],
        "invoice_key bigint, line_no int, ItemCode bigint, ItemQty int",
    )
    products = spark.createDataFrame(
        [(100, "Tea", " 100 ", 0), (600, "Cup", "600.00", 0), (700, "Pot", "1,299", 0), (800, "Box", "", 0)],
        "ItemCode bigint, ItemDescription string, ItemPrice string, ItemQty int",
    )
    addresses = spark.createDataFrame(
        [(10, "1 Road", "Pune", "MH", "041001", "")], "address_key bigint, AddressLine string, City string, State string, PinCode string, ContactNumber string"
    )
    return headers, lines, products, addresses


def test_totals_and_taxes_example(spark):
    headers, lines, products, addresses = _tables(spark)
    out = {r["InvoiceNumber"]: r for r in inv.build_invoices(headers, lines, products, addresses).collect()}
    assert sorted(out) == ["1", "2", "3", "4"]
    one = out["1"]
    assert (one["NumberOfItems"], one["TotalAmount"], one["CGST"], one["SGST"], one["CESS"]) == (2, 800.0, 20.0, 20.0, 1.0)
    assert [li["ItemCode"] for li in one["InvoiceLineItems"]] == ["100", "600"]
    assert one["DeliveryAddress"]["City"] == "Pune" and one["DeliveryAddress"]["ContactNumber"] == ""
    assert one["CreatedTime"] == int(T0.timestamp() * 1000)
    assert out["2"]["NumberOfItems"] == 0 and out["2"]["TotalAmount"] == 0.0 and out["2"]["InvoiceLineItems"] == []
    assert out["2"]["DeliveryAddress"] is None
    assert out["3"]["DeliveryAddress"] is None and out["3"]["TotalAmount"] == 0.0 and out["3"]["NumberOfItems"] == 1
    assert out["4"]["DeliveryAddress"] is None


def test_item_price_text(spark):
    _, _, products, _ = _tables(spark)
    got = {r["ItemCode"]: r["ItemPrice"] for r in inv.items(products).collect()}
    assert got == {"100": 100.0, "600": 600.0, "700": 1299.0, "800": None}


def test_json_payload_leaves_out_nulls_and_keeps_empties(spark):
    headers, lines, products, addresses = _tables(spark)
    msgs = {r["InvoiceNumber"]: r for r in inv.invoices_json(inv.build_invoices(headers, lines, products, addresses)).collect()}
    two = json.loads(bytes(msgs["2"]["value"]).decode("utf-8"))
    assert "StoreID" not in two and "DeliveryAddress" not in two and two["InvoiceLineItems"] == []
    assert msgs["2"]["key"] is None and bytes(msgs["1"]["key"]) == b"ST-1"
    one = json.loads(bytes(msgs["1"]["value"]).decode("utf-8"))
    assert list(one)[:3] == ["InvoiceNumber", "CreatedTime", "StoreID"]
    assert one["DeliveryAddress"]["ContactNumber"] == "" and one["TotalAmount"] == 800.0


def test_json_roundtrip_on_tables(spark, small):
    built = {r["InvoiceNumber"]: r.asDict(recursive=True) for r in invoice_jobs.build_invoices(spark, small).collect()}
    for r in invoice_jobs.json_encode(spark, small).collect():
        parsed = json.loads(bytes(r["value"]).decode("utf-8"))
        expected = {k: v for k, v in built[r["InvoiceNumber"]].items() if v is not None}
        if expected.get("DeliveryAddress"):
            expected["DeliveryAddress"] = {k: v for k, v in expected["DeliveryAddress"].items() if v is not None}
        expected["InvoiceLineItems"] = [{k: v for k, v in li.items() if v is not None} for li in expected["InvoiceLineItems"]]
        assert parsed == expected


def test_drawn_lines_are_reproducible_across_partitionings(spark, small):
    headers = spark.read.parquet(f"{small}/pos_headers.parquet")
    products = spark.read.parquet(f"{small}/pos_products.parquet")
    a = sorted(inv.draw_lines(headers.repartition(1), products, 7).collect())
    b = sorted(inv.draw_lines(headers.repartition(8), products, 7).collect())
    assert a == b
    counts = {}
    for r in a:
        counts[r["invoice_key"]] = counts.get(r["invoice_key"], 0) + 1
    assert set(counts.values()) <= {1, 2, 3, 4} and len(set(counts.values())) == 4
    assert {r["ItemQty"] for r in a} == {1, 2}


def test_sample_join_reaches_every_row(spark):
    facts = spark.range(0, 20000).withColumnRenamed("id", "k")
    dim = spark.range(1, 201).withColumnRenamed("id", "address_key")
    one = sample_join(facts.repartition(1), dim, 3, "k", ["address_key"])
    many = sample_join(facts.repartition(8), dim, 3, "k", ["address_key"])
    assert sorted(one.collect()) == sorted(many.collect())
    freq = [r[1] for r in one.groupBy("address_key").count().collect()]
    assert len(freq) == 200 and min(freq) > 50 and max(freq) < 160


def test_orphans(spark):
    headers, lines, products, _ = _tables(spark)
    got = sorted(tuple(r) for r in inv.orphan_lines_audit(headers, lines, products).collect())
    assert ("no_header", 9, 1) in got and ("unknown_item", 2, 1) in got and ("no_lines", 4, None) in got


def test_stamp_uses_run_time_for_a_missing_creation_time(spark):
    headers = spark.createDataFrame([(5, None)], "invoice_key bigint, created_at timestamp")
    before = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    row = inv.stamp_invoice(headers).first()
    after = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    assert row["InvoiceNumber"] == "5" and before - 5000 <= row["CreatedTime"] <= after + 5000
