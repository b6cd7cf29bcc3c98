"""Point-of-sale jobs: assemble nested, taxed invoices from headers, lines, items
and addresses; publish them as JSON messages; summarise and audit them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.operators import invoices as inv
from marketlane.operators.sampling import sample_join as draw_dimension_row
from marketlane.plans.common import DEFAULT_SEED, INVOICE_TOPIC, stored, table
from marketlane.session import run_dir
from marketlane.sources import topics

# DuckDB: the item list with prices parsed as the invoice jobs parse them.
_ITEMS_SQL = r"""
items AS (
  SELECT code, CAST(code AS VARCHAR) AS ItemCode, ItemDescription,
         CASE WHEN regexp_matches(p, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(p AS DOUBLE) END AS ItemPrice
  FROM (SELECT ItemCode AS code, ItemDescription,
               regexp_replace(replace(regexp_replace(ItemPrice, '^\s+|\s+$', '', 'g'), ',', ''),
                              '^\s+|\s+$', '', 'g') AS p
        FROM pos_products))
"""

_INVOICES_SQL = f"""
WITH {_ITEMS_SQL},
lines AS (SELECT DISTINCT * FROM pos_lines),
v AS (SELECT l.invoice_key, i.ItemPrice * l.ItemQty AS TotalValue
      FROM lines l JOIN items i ON l.ItemCode = i.code),
t AS (SELECT invoice_key, SUM(TotalValue) AS s FROM v GROUP BY invoice_key),
h AS (SELECT DISTINCT * FROM pos_headers),
inv AS (SELECT h.*, COALESCE(t.s, 0.0) AS TotalAmount FROM h LEFT JOIN t USING (invoice_key))
"""

LINE_TOTAL_SQL = f"""
WITH {_ITEMS_SQL}
SELECT l.invoice_key, l.line_no, i.ItemPrice, l.ItemQty, i.ItemPrice * l.ItemQty AS TotalValue
FROM pos_lines l JOIN items i ON l.ItemCode = i.code
"""

INVOICE_TAXES_SQL = f"""
WITH {_ITEMS_SQL},
lines AS (SELECT DISTINCT * FROM pos_lines),
v AS (SELECT l.invoice_key, i.ItemPrice * l.ItemQty AS TotalValue
      FROM lines l JOIN items i ON l.ItemCode = i.code),
t AS (SELECT invoice_key, COALESCE(SUM(TotalValue), 0.0) AS TotalAmount FROM v GROUP BY invoice_key)
SELECT invoice_key, TotalAmount, TotalAmount AS TaxableAmount, TotalAmount * 0.025 AS CGST,
       TotalAmount * 0.025 AS SGST, TotalAmount * 0.00125 AS CESS
FROM t
"""

STAMP_INVOICE_SQL = """
SELECT invoice_key, CAST(invoice_key AS VARCHAR) AS InvoiceNumber, epoch_ms(created_at) AS CreatedTime
FROM pos_headers
"""

ATTACH_DELIVERY_ADDRESS_SQL = r"""
SELECT h.invoice_key, h.DeliveryType,
       CASE WHEN upper(regexp_replace(h.DeliveryType, '^\s+|\s+$', '', 'g')) = 'HOME-DELIVERY'
                 AND a.address_key IS NOT NULL
            THEN struct_pack(AddressLine := a.AddressLine, City := a.City, State := a.State,
                             PinCode := a.PinCode, ContactNumber := a.ContactNumber) END AS DeliveryAddress
FROM pos_headers h LEFT JOIN delivery_addresses a ON h.address_key = a.address_key
"""

ORPHAN_LINES_AUDIT_SQL = """
WITH lines AS (SELECT DISTINCT invoice_key, line_no, ItemCode FROM pos_lines),
heads AS (SELECT DISTINCT invoice_key FROM pos_headers)
SELECT 'no_header' AS kind, invoice_key, line_no FROM lines
WHERE invoice_key NOT IN (SELECT invoice_key FROM heads)
UNION
SELECT 'unknown_item', invoice_key, line_no FROM lines
WHERE ItemCode NOT IN (SELECT ItemCode FROM pos_products)
UNION
SELECT 'no_lines', invoice_key, CAST(NULL AS INTEGER) FROM heads
WHERE invoice_key NOT IN (SELECT invoice_key FROM lines)
"""

INVOICE_REVENUE_BY_STORE_DAY_SQL = f"""
{_INVOICES_SQL}
SELECT StoreID, CAST(timezone('UTC', created_at) AS DATE) AS day, COUNT(*) AS invoices,
       SUM(TotalAmount) AS revenue,
       SUM(TotalAmount * 0.025 + TotalAmount * 0.025 + TotalAmount * 0.00125) AS tax
FROM inv GROUP BY 1, 2
"""

TAX_TOTALS_BY_STORE_MONTH_SQL = f"""
{_INVOICES_SQL}
SELECT StoreID, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month,
       SUM(TotalAmount) AS taxable, SUM(TotalAmount * 0.025) AS cgst,
       SUM(TotalAmount * 0.025) AS sgst, SUM(TotalAmount * 0.00125) AS cess
FROM inv GROUP BY 1, 2
"""

DELIVERY_MIX_BY_CITY_SQL = rf"""
{_INVOICES_SQL}
SELECT a.State, a.City, COUNT(*) AS invoices, SUM(TotalAmount) AS value
FROM inv JOIN delivery_addresses a ON inv.address_key = a.address_key
WHERE upper(regexp_replace(inv.DeliveryType, '^\s+|\s+$', '', 'g')) = 'HOME-DELIVERY'
GROUP BY 1, 2
"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH {_ITEMS_SQL},
v AS (SELECT l.ItemCode, l.ItemQty, i.ItemPrice * l.ItemQty AS TotalValue
      FROM (SELECT DISTINCT * FROM pos_lines) l JOIN items i ON l.ItemCode = i.code
      WHERE l.invoice_key IN (SELECT invoice_key FROM pos_headers)),
r AS (SELECT ItemCode, COALESCE(SUM(TotalValue), 0.0) AS revenue,
             CAST(COALESCE(SUM(ItemQty), 0) AS BIGINT) AS units FROM v GROUP BY ItemCode)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, ItemCode) AS INTEGER) AS rank, ItemCode, revenue, units
FROM r ORDER BY revenue DESC, ItemCode LIMIT 10
"""


def _tables(spark: SparkSession, tables_dir: str):
    return (
        table(spark, tables_dir, "pos_headers"),
        table(spark, tables_dir, "pos_lines"),
        table(spark, tables_dir, "pos_products"),
        table(spark, tables_dir, "delivery_addresses"),
    )


def _invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    headers, lines, products, addresses = _tables(spark, tables_dir)
    return inv.build_invoices(headers, lines, products, addresses)


def build_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested, taxed invoice per distinct header, with its supplied lines."""
    return _invoices(spark, tables_dir).select(*inv.INVOICE_FIELDS)


def build_invoices_drawn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose 1-4 lines are drawn from the item list with a fixed seed."""
    headers, _, products, addresses = _tables(spark, tables_dir)
    drawn = inv.draw_lines(headers, products, DEFAULT_SEED)
    return inv.assemble_invoices(headers, drawn, addresses).select(*inv.INVOICE_FIELDS)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied lines nested per invoice in line order, with line count and total."""
    _, lines, products, _ = _tables(spark, tables_dir)
    return inv.invoice_totals(inv.line_values(lines, products))


def invoice_taxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice totals with the taxable amount and the CGST, SGST and CESS taxes."""
    totals = invoice_totals(spark, tables_dir).select("invoice_key", "TotalAmount")
    return inv.invoice_taxes(totals)


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with a known item: its price, quantity and value."""
    _, lines, products, _ = _tables(spark, tables_dir)
    return inv.line_values(lines, products).select("invoice_key", "line_no", "ItemPrice", "ItemQty", "TotalValue")


def stamp_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice headers with the invoice number as text and creation time in epoch milliseconds."""
    headers = table(spark, tables_dir, "pos_headers")
    return inv.stamp_invoice(headers).select("invoice_key", "InvoiceNumber", "CreatedTime")


def attach_delivery_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice headers with the delivery address of home deliveries."""
    headers, _, _, addresses = _tables(spark, tables_dir)
    return inv.attach_delivery_address(headers, addresses).select("invoice_key", "DeliveryType", "DeliveryAddress")


def sample_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice header with one address drawn uniformly from the whole address book."""
    headers, _, _, addresses = _tables(spark, tables_dir)
    chosen = draw_dimension_row(
        headers.select("invoice_key"), addresses.select("address_key"), DEFAULT_SEED, "invoice_key", ["address_key"]
    )
    return chosen.select("invoice_key", "address_key")


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice as a UTF-8 JSON payload (declared field order, nulls left out)."""
    return inv.invoices_json(_invoices(spark, tables_dir)).select("InvoiceNumber", "value")


def invoices_to_json_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish invoices as JSON messages keyed by store, appended to the invoice topic.

    The topic is kept in the message table ``out``, by default a new one.  The invoices are
    assembled once; the topic and the result come from the stored messages.
    """
    messages = stored(inv.invoices_json(_invoices(spark, tables_dir)), "invoice_messages")
    topics.topic_sink(messages.select("key", "value"), INVOICE_TOPIC, out or run_dir(spark, "invoice_topic"))
    return messages


def orphan_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without a header or with an unknown item, and headers without lines."""
    headers, lines, products, _ = _tables(spark, tables_dir)
    return inv.orphan_lines_audit(headers, lines, products)


def invoice_revenue_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, revenue and tax per store and UTC day."""
    return inv.revenue_by_store_day(_invoices(spark, tables_dir))


def tax_totals_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxable amount and the three tax totals per store and UTC month."""
    return inv.tax_totals_by_store_month(_invoices(spark, tables_dir))


def delivery_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-delivery invoices and their value per state and city."""
    return inv.delivery_mix_by_city(_invoices(spark, tables_dir))


def top_items_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items with the highest revenue over distinct lines that have a header."""
    headers, lines, products, _ = _tables(spark, tables_dir)
    # Semi-join first: the de-duplication then reuses the join's partitioning by invoice_key.
    with_header = lines.join(headers.select("invoice_key"), "invoice_key", "left_semi").dropDuplicates(
        ["invoice_key", "line_no"]
    )
    return inv.top_items_by_revenue(inv.line_values(with_header, products), k=10)


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT invoice_key, ItemCode AS item FROM pos_lines
  WHERE invoice_key IN (SELECT invoice_key FROM pos_headers) AND ItemCode IN (SELECT ItemCode FROM pos_products)),
one AS (SELECT item, COUNT(*) AS c FROM held GROUP BY item),
n AS (SELECT COUNT(DISTINCT invoice_key) AS n FROM held),
two AS (SELECT a.item AS a, b.item AS b, COUNT(*) AS c
        FROM held a JOIN held b ON a.invoice_key = b.invoice_key AND a.item < b.item GROUP BY ALL)
SELECT a, b, two.c, two.c / n, two.c / x.c, two.c / y.c, (two.c / n) / ((x.c / n) * (y.c / n))
FROM two, n, one x, one y WHERE x.item = a AND y.item = b
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that share an invoice, and how much more often than chance."""
    return inv.items_bought_together(
        table(spark, tables_dir, "pos_lines"), table(spark, tables_dir, "pos_headers"), table(spark, tables_dir, "pos_products")
    )
