"""Completing web-archive captures that only say "not modified".

A revisit record keeps the headers of such an answer but no body.  It is joined to the
latest earlier full response of the same page, whose body and headers it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.llm.storage import saved

# Headers that describe a stored body or one connection; a later answer never changes them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]
# Query parameters that track a visit and don't choose a page.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|sessionid|phpsessid|jsessionid)(=|$)"
# Spans of time that the captures are cut into, so that no page's captures need one task.
TIME_SLICES = 64


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a final slash go;
    the host is in lower case and the parameters are sorted.  Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    given = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    chosen = F.array_sort(F.filter(given, lambda p: (p != "") & ~F.lower(p).rlike(TRACKING_PARAMETER)))
    return F.concat(host, path, F.when(F.size(chosen) > 0, F.concat(F.lit("?"), F.array_join(chosen, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat the last one counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(pairs, lambda p: F.lower(p["key"]))
    last = F.filter(
        F.transform(pairs, lambda p, i: F.struct(F.lower(p["key"]).alias("key"), p["value"].alias("value"), i.alias("at"))),
        lambda p: ~F.array_contains(F.slice(names, p["at"] + 2, F.size(names)), p["key"]),
    )
    return F.map_from_entries(F.transform(last, lambda p: F.struct(p["key"], p["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the body and headers of the response it refers to.

    ``records`` has ``record_id`` (string, unique), ``record_type`` (``response`` or
    ``revisit``), ``url``, ``fetched_at`` (timestamp), ``status`` (int), ``headers``
    (map of strings) and ``body`` (string).  A full response is a ``response`` with
    status 200.

    Returns one row per revisit: ``record_id``, ``page`` (canonical URL), ``fetched_at``,
    ``outcome``, ``refers_to``, ``headers`` and ``body``.  The outcome is

    - ``resolved``: the ETag agrees or, if one side has none, the Last-Modified date;
      ``headers`` are the stored ones, renewed by those that the revisit may change;
    - ``changed``: those disagree, or neither can be compared; no headers or body;
    - ``missing``: the page has no full response strictly before the revisit.

    Rows that repeat an id count once.  Of responses captured at the same moment the one with the largest id counts.  Rows
    with a null id are ignored, and revisits with a null URL or time are ``missing``.
    """
    light = saved(
        records.where("record_id is not null and (record_type = 'revisit' or record_type = 'response' and status = 200)").select(
            "record_id",
            (F.col("record_type") == "response").alias("full"),
            canonical_url(F.col("url")).alias("page"),
            "fetched_at",
            F.unix_micros("fetched_at").alias("at"),
            _lower_keys(F.col("headers")).alias("headers"),
        ).dropDuplicates(["record_id"])
    )
    shares = [i / TIME_SLICES for i in range(1, TIME_SLICES)]
    bounds = light.agg(F.percentile_approx("at", shares)).first()[0] or []
    later = F.array(*[F.lit(bound) for bound in sorted(set(bounds))]).cast("array<bigint>")
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    timed = light.where("page is not null and at is not null").select(
        "record_id", "full", "page", "at", response.alias("response"), F.size(F.filter(later, lambda b: b < F.col("at"))).alias("slice")
    )
    # The last response before a slice, from one row per page and slice.
    lasts = timed.groupBy("page", "slice").agg(F.max("response").alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("page", "slice", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        timed.withColumn("own", F.max("response").over(earlier))
        .where("not full")
        .join(carried, ["page", "slice"])
        .select("record_id", F.coalesce("own", "carried")["record_id"].alias("refers_to"))
    )
    revisits = light.where("not full").join(found, "record_id", "left")
    stored = light.where("full").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"))
    checked = revisits.join(stored, "refers_to", "left").withColumn("outcome", _outcome())
    bodies = records.where("record_type = 'response' and status = 200").select(
        F.col("record_id").alias("refers_to"), "body", F.lit("resolved").alias("outcome")
    ).dropDuplicates(["refers_to"])
    return checked.join(bodies, ["refers_to", "outcome"], "left").select(
        "record_id",
        "page",
        "fetched_at",
        "outcome",
        "refers_to",
        F.when(F.col("outcome") == "resolved", _renewed()).alias("headers"),
        "body",
    )


def _outcome() -> Column:
    """Whether the validators of a revisit and of its response agree."""
    new, old = F.col("headers"), F.col("stored")
    tags = [F.regexp_replace(F.element_at(side, "etag"), "^W/", "") for side in (new, old)]
    dates = [F.element_at(side, "last-modified") for side in (new, old)]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(False))
    return F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved").otherwise("changed")


def _renewed() -> Column:
    """The stored headers with those of the revisit over them, where they may change."""
    allowed = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    untouched = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(allowed), name))
    return F.map_concat(untouched, allowed)
