"""Point-of-sale invoices: line values, nesting, totals, taxes, addresses, JSON.

Invoices are assembled with joins and one grouping by ``invoice_key``: line
rows meet the (broadcast, size-checked) item list, are nested per invoice, and
the nested totals are joined to the de-duplicated headers.  Both sides of that
join are already hash-partitioned by ``invoice_key``, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.functions.columns import epoch_millis, price_text_to_double, strip_text
from marketlane.functions.seeded import seeded_hash, seeded_int
from marketlane.operators.joins import dense_index, dimension_join, sized_broadcast
from marketlane.session import checkpoint

# Tax rates applied to the taxable amount: CGST, SGST and CESS.
TAX_RATES = (0.025, 0.025, 0.00125)
# The delivery type that gets an address (compared ignoring case and outer spaces).
HOME_DELIVERY = "HOME-DELIVERY"
# Delivery address fields and invoice line fields, in their declared order.
ADDRESS_FIELDS = ["AddressLine", "City", "State", "PinCode", "ContactNumber"]
LINE_FIELDS = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]
LINES_TYPE = "array<struct<ItemCode:string,ItemDescription:string,ItemPrice:double,ItemQty:int,TotalValue:double>>"
# Invoice fields in the declared (and JSON) order.
INVOICE_FIELDS = [
    "InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CashierID", "CustomerType",
    "CustomerCardNo", "TotalAmount", "NumberOfItems", "PaymentMethod", "TaxableAmount",
    "CGST", "SGST", "CESS", "DeliveryType", "DeliveryAddress", "InvoiceLineItems",
]


def items(products: DataFrame) -> DataFrame:
    """The item list with typed prices: code, code text, description, price."""
    return products.select(
        F.col("ItemCode").alias("_code"),
        F.col("ItemCode").cast("string").alias("ItemCode"),
        "ItemDescription",
        price_text_to_double("ItemPrice").alias("ItemPrice"),
    )


def line_total(price: str | Column = "ItemPrice", qty: str | Column = "ItemQty") -> Column:
    """``ItemPrice * ItemQty`` as DOUBLE; null if either is null."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(qty) if isinstance(qty, str) else qty
    return (p * q.cast("double")).alias("TotalValue")


def line_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to their item (unknown codes dropped), with price and value.

    The item list is broadcast when measured small enough; otherwise the
    join is salted, so one very popular item does not land in one task.
    """
    item_dim = items(products).select(
        F.col("_code").alias("ItemCode"), F.col("ItemCode").alias("_code_text"), "ItemDescription", "ItemPrice"
    )
    joined = dimension_join(lines, item_dim, "ItemCode", "inner")
    return joined.select(
        "invoice_key",
        "line_no",
        F.col("_code_text").alias("ItemCode"),
        "ItemDescription",
        "ItemPrice",
        "ItemQty",
        line_total("ItemPrice", "ItemQty"),
    )


def invoice_totals(values: DataFrame) -> DataFrame:
    """Lines nested under their invoice in line order, with line count and total.

    Identical line copies collapse inside the grouping (``collect_set``), so
    de-duplication costs no extra shuffle; an invoice holds a handful of lines.
    """
    line = F.struct("line_no", *LINE_FIELDS)
    grouped = values.groupBy("invoice_key").agg(F.array_sort(F.collect_set(line)).alias("_lines"))
    nested = F.transform("_lines", lambda s: F.struct(*[s[f].alias(f) for f in LINE_FIELDS]))
    total = F.aggregate("_lines", F.lit(0.0), lambda acc, s: acc + F.coalesce(s["TotalValue"], F.lit(0.0)))
    return grouped.select(
        "invoice_key",
        F.size("_lines").cast("int").alias("NumberOfItems"),
        total.alias("TotalAmount"),
        nested.alias("InvoiceLineItems"),
    )


def invoice_taxes(df: DataFrame, rates: tuple[float, float, float] = TAX_RATES, total: str = "TotalAmount") -> DataFrame:
    """Taxable amount (the total) and CGST, SGST and CESS at the given rates, unrounded."""
    t = F.col(total)
    cgst, sgst, cess = rates
    return df.withColumns(
        {"TaxableAmount": t, "CGST": t * cgst, "SGST": t * sgst, "CESS": t * cess}
    )


def is_home_delivery(c: str | Column = "DeliveryType") -> Column:
    """Whether the delivery type is home delivery, ignoring case and outer white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_text(col)) == HOME_DELIVERY


def attach_delivery_address(headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``DeliveryAddress`` for home deliveries (any case, outer spaces ignored).

    Other rows, a null type, a null key or a key without an address get null.
    The address book is broadcast when measured small enough, else joined
    with a salted shuffle join.
    """
    book = addresses.select("address_key", F.struct(*ADDRESS_FIELDS).alias("_address"))
    joined = dimension_join(headers, book, "address_key", "left")
    return joined.withColumn(
        "DeliveryAddress", F.when(is_home_delivery("DeliveryType"), F.col("_address"))
    ).drop("_address")


def stamp_invoice(headers: DataFrame) -> DataFrame:
    """``InvoiceNumber`` as decimal text and ``CreatedTime`` in epoch milliseconds."""
    return headers.withColumns(
        {
            "InvoiceNumber": F.col("invoice_key").cast("string"),
            "CreatedTime": epoch_millis("created_at"),
        }
    )


def assemble_invoices(
    headers: DataFrame, values: DataFrame | None, addresses: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Nested, taxed invoices: one per distinct header ``invoice_key``.

    ``values`` are line values (see :func:`line_values`), or ``totals`` the
    already nested lines (see :func:`invoice_totals`); lines without a header
    drop out here.  An invoice without lines has no items, a total of 0.0 and
    an empty line list.
    """
    heads = headers.dropDuplicates(["invoice_key"])
    totals = totals if totals is not None else invoice_totals(values)
    joined = heads.join(totals, "invoice_key", "left").withColumns(
        {
            "NumberOfItems": F.coalesce("NumberOfItems", F.lit(0)),
            "TotalAmount": F.coalesce("TotalAmount", F.lit(0.0)),
            "InvoiceLineItems": F.coalesce(
                "InvoiceLineItems",
                F.array().cast(LINES_TYPE),
            ),
        }
    )
    taxed = invoice_taxes(joined)
    addressed = attach_delivery_address(taxed, addresses)
    stamped = stamp_invoice(addressed)
    return stamped.select(*INVOICE_FIELDS, "invoice_key", "created_at")


def build_invoices(headers: DataFrame, lines: DataFrame, products: DataFrame, addresses: DataFrame) -> DataFrame:
    """Invoices from headers and supplied lines (unknown items and orphan lines dropped)."""
    return assemble_invoices(headers, line_values(lines, products), addresses)


def draw_lines(headers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Random lines per invoice, as the point-of-sale simulator draws them.

    Each invoice gets 1-4 lines; each line an item drawn uniformly with
    replacement from the whole item list and a quantity of 1 or 2.  Draws
    hash (seed, invoice, line), so any partitioning gives the same lines.
    """
    keys = headers.select("invoice_key").distinct()
    count = seeded_int(seed, "lines", "invoice_key", 1, 4)
    exploded = keys.select("invoice_key", F.explode(F.sequence(F.lit(1), count)).alias("line_no"))
    line_id = seeded_hash(seed, "line", F.struct("invoice_key", "line_no"))
    catalog, n = sized_broadcast(checkpoint(dense_index(items(products), ["_code"], "_idx")))
    if n == 0:
        raise ValueError("the item list is empty")
    drawn = exploded.select(
        "invoice_key",
        "line_no",
        F.pmod(line_id, F.lit(n)).alias("_idx"),
        (F.pmod(seeded_hash(seed, "qty", F.struct("invoice_key", "line_no")), F.lit(2)) + 1).cast("int").alias("ItemQty"),
    )
    joined = drawn.join(catalog, "_idx", "inner")
    return joined.select(
        "invoice_key", "line_no", "ItemCode", "ItemDescription", "ItemPrice", "ItemQty",
        line_total("ItemPrice", "ItemQty"),
    )


def invoices_json(invoices: DataFrame) -> DataFrame:
    """Invoice JSON payloads: declared field order, null fields left out at every level."""
    body = F.to_json(F.struct(*INVOICE_FIELDS), {"ignoreNullFields": "true"})
    return invoices.select("InvoiceNumber", F.col("StoreID").cast("binary").alias("key"), body.cast("binary").alias("value"))


def orphan_lines_audit(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines without a header, lines with an unknown item, and headers without lines."""
    lkeys = lines.select("invoice_key", "line_no", "ItemCode").distinct()
    hkeys = headers.select("invoice_key").distinct()
    codes = products.select(F.col("ItemCode").alias("ItemCode")).distinct()
    codes, _ = sized_broadcast(codes)
    no_header = lkeys.join(hkeys, "invoice_key", "left_anti").select(
        F.lit("no_header").alias("kind"), "invoice_key", "line_no"
    )
    unknown = lkeys.join(codes, "ItemCode", "left_anti").select(
        F.lit("unknown_item").alias("kind"), "invoice_key", "line_no"
    )
    no_lines = hkeys.join(lkeys.select("invoice_key").distinct(), "invoice_key", "left_anti").select(
        F.lit("no_lines").alias("kind"), "invoice_key", F.lit(None).cast("int").alias("line_no")
    )
    return no_header.unionByName(unknown).unionByName(no_lines).distinct()


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def revenue_by_store_day(invoices: DataFrame) -> DataFrame:
    """Invoices, revenue and tax per store and UTC day (a null store is its own group)."""
    return invoices.groupBy("StoreID", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("revenue"),
        F.sum(F.col("CGST") + F.col("SGST") + F.col("CESS")).alias("tax"),
    )


def tax_totals_by_store_month(invoices: DataFrame) -> DataFrame:
    """Taxable amount and the three taxes per store and first day of the UTC month."""
    return invoices.groupBy("StoreID", F.trunc(utc_day("created_at"), "month").alias("month")).agg(
        F.sum("TaxableAmount").alias("taxable"),
        F.sum("CGST").alias("cgst"),
        F.sum("SGST").alias("sgst"),
        F.sum("CESS").alias("cess"),
    )


def delivery_mix_by_city(invoices: DataFrame) -> DataFrame:
    """Home-delivery invoices and their total value per (State, City) of the address."""
    return (
        invoices.where(F.col("DeliveryAddress").isNotNull())
        .groupBy(F.col("DeliveryAddress.State").alias("State"), F.col("DeliveryAddress.City").alias("City"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("value"))
    )


def top_items_by_revenue(values: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest line revenue (ties: lower code), ranked 1..k."""
    per_item = values.groupBy(F.col("ItemCode").cast("long").alias("ItemCode")).agg(
        F.coalesce(F.sum("TotalValue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("ItemQty"), F.lit(0)).cast("long").alias("units"),
    )
    top = per_item.orderBy(F.col("revenue").desc(), F.col("ItemCode").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("ItemCode").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ItemCode", "revenue", "units")


def items_bought_together(lines: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Support, confidence and lift of each pair of items that some invoice holds both of.

    Only lines with a known header and item count, each item once per invoice.  An invoice
    holds at most as many items as the item list has, so its pairs are bounded too.
    """
    held = (
        lines.join(headers.select("invoice_key"), "invoice_key", "left_semi")
        .join(items.select("ItemCode"), "ItemCode", "left_semi")
        .select("invoice_key", F.col("ItemCode").cast("long").alias("item"))
        .distinct()
    )
    n = held.select(F.count_distinct("invoice_key")).first()[0]
    single = held.groupBy("item").count()
    pairs = (
        held.withColumnRenamed("item", "item_a")
        .join(held.withColumnRenamed("item", "item_b"), "invoice_key")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("invoices"))
    )
    counted = pairs.join(single.toDF("item_a", "n_a"), "item_a").join(single.toDF("item_b", "n_b"), "item_b")
    both = F.col("invoices")
    return counted.select(
        "item_a",
        "item_b",
        "invoices",
        (both / F.lit(n)).alias("support"),
        (both / F.col("n_a")).alias("confidence_ab"),
        (both / F.col("n_b")).alias("confidence_ba"),
        ((both / F.lit(n)) / ((F.col("n_a") / F.lit(n)) * (F.col("n_b") / F.lit(n)))).alias("lift"),
    )


# What a sales row takes from an invoice message, and from each of its lines.
_SALE_SCHEMA = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, CustomerType string, PaymentMethod string, "
    "DeliveryType string, DeliveryAddress struct<City: string, State: string, PinCode: string>, "
    "InvoiceLineItems array<struct<ItemCode: string, ItemDescription: string, ItemPrice: double, ItemQty: int, TotalValue: double>>"
)


def flatten_invoices(messages: DataFrame) -> DataFrame:
    """One row per sold line of the JSON invoices in ``value``; works on streams too.

    ``line_index`` counts the lines of an invoice from 1.  Keys that the JSON lacks give null.
    """
    invoice = messages.select(F.from_json(F.col("value").cast("string"), _SALE_SCHEMA).alias("i")).select("i.*")
    lines = invoice.select("*", F.posexplode("InvoiceLineItems").alias("pos", "line"))
    return lines.select(
        "InvoiceNumber", (F.col("pos") + 1).alias("line_index"), "CreatedTime", "StoreID", "PosID", "CustomerType",
        "PaymentMethod", "DeliveryType", "DeliveryAddress.*", "line.*",
    )
