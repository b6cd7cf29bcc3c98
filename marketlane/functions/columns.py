"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they compile into whole-stage generated code; none calls Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and digits, optionally '.' and digits (the fraction is dropped).
INT_TEXT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Text without leading or trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def lenient_int(c: str | Column) -> Column:
    """Integer from text such as ``12``, `` 12 `` or ``12.7`` (fraction dropped); null otherwise.

    Text that is not a number, or a number that does not fit INT, gives null
    instead of failing, whatever the ANSI setting.
    """
    t = strip_text(c)
    whole = F.regexp_extract(t, INT_TEXT, 1)
    return F.when(t.rlike(INT_TEXT), whole.try_cast("int"))


def lenient_double(c: str | Column) -> Column:
    """DOUBLE from trimmed decimal text; ``n/a``, ``NA``, empty or other text gives null."""
    t = strip_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def price_text_to_double(c: str | Column) -> Column:
    """DOUBLE from price text after trimming and removing thousands separators (``1,299``)."""
    return lenient_double(F.regexp_replace(strip_text(c), ",", ""))


def discount_pct(market: str | Column = "market_price", sale: str | Column = "sale_price") -> Column:
    """``(market - sale) / market * 100``; null when a price is null or market is 0."""
    m, s = _col(market), _col(sale)
    return F.when(m != 0, (m - s) / m * 100.0)


def margin(market: str | Column = "market_price", sale: str | Column = "sale_price") -> Column:
    """Market price minus sale price, the per-row amount that profit sums."""
    return _col(market) - _col(sale)


def compose_date_text(y: str | Column, m: str | Column, d: str | Column) -> Column:
    """Zero-padded ``yyyy-MM-dd`` text from separate numbers, without checking the date.

    Null when any part is null (a plain format would print ``null``).
    """
    parts = [_col(y), _col(m), _col(d)]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.when(known, F.format_string("%d-%02d-%02d", *parts))


def is_calendar_date(text: str | Column) -> Column:
    """Whether text is exactly ``yyyy-MM-dd`` and names a real Gregorian date."""
    t = _col(text)
    return t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull()


def render_braces(cols: list[str | Column]) -> Column:
    """``{v1,v2,...}`` with nulls written ``null`` and no escaping.

    Values print as Spark casts them to text: integers in plain decimal and
    doubles in the JVM's shortest round-trip form (``2.0``, ``1.0E7``).
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def epoch_millis(ts: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC (floor); the run time when ``ts`` is null."""
    return F.unix_millis(F.coalesce(_col(ts).cast("timestamp"), F.current_timestamp()))
