"""Resolve not-modified captures of a web archive to the full response they stand for.

A crawler that is told "not modified" stores no page, only a revisit record.  Its content is that
of the latest earlier full response of the same address, if the validators agree.  The server's
newer headers replace the stored ones where HTTP permits it.

Captures: ``record_id`` bigint, ``url`` string, ``captured_at`` timestamp, ``status`` int,
``headers`` map of strings, ``body`` string or binary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Headers of a 304 response that update the stored response.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, default port, fragment, tracking parameters and closing slash, its host in lower case.

    The query's other parameters keep their order.  Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i:https?)://", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])utm_[a-z]+=[^&]*(&|$)", "")
    bare = F.regexp_replace(bare, r"[?&]+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", ""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(F.filter(headers, lambda h: h["key"] == name), 1)["value"]


def _lower_names(headers: Column) -> Column:
    """Headers as an ordered list of pairs, which unlike a map can be compared."""
    pairs = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    return F.coalesce(F.array_sort(pairs), F.array().cast("array<struct<key:string,value:string>>"))


def _strong(tag: Column) -> Column:
    return F.regexp_replace(tag, "^W/", "")


def resolve_revisits(captures: DataFrame, time_slices: int = 64) -> DataFrame:
    """One row per capture with status 304: what it refers to, and its merged headers.

    Returns record_id, url_key, captured_at, ``outcome``, ``refers_to`` and ``headers`` (ordered name-value
    pairs).  The outcome is ``resolved``; ``no_response`` without an earlier response of status 200 with a
    body; or ``changed`` if both sides have an ETag, or else both a Last-Modified, and these differ.  Only
    resolved rows refer to a record.  Of responses captured in the same moment the one with the greatest id
    counts.  Captures without address or time have no earlier response.  Repeated rows are resolved each.

    An address may hold any share of all captures.  Time is therefore cut into slices of about equally many
    captures; the search runs within an address and slice, and each slice then inherits the last response
    of those before it.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.select(
        "record_id",
        "captured_at",
        "status",
        canonical_url(F.col("url")).alias("url_key"),
        at.alias("at"),
        _lower_names(F.col("headers")).alias("headers"),
        (F.col("status").eqNullSafe(200) & F.col("body").isNotNull()).alias("full"),
    ).where("full or status = 304")
    shares = [i / time_slices for i in range(1, time_slices)]
    bounds = sorted(set(captures.agg(F.percentile_approx(at, shares)).first()[0] or []))
    limits = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    rows = rows.withColumn("slice", F.size(F.filter(limits, lambda b: b <= F.col("at"))))

    known = F.col("full") & F.col("url_key").isNotNull() & F.col("at").isNotNull()
    response = F.when(known, F.struct("at", "record_id", "headers"))
    earlier = W.partitionBy("url_key", "slice").orderBy("at").rangeBetween(W.unboundedPreceding, -1)
    within = rows.withColumn("response", F.max(response).over(earlier)).where("status = 304")

    before = W.partitionBy("url_key").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    slices = rows.groupBy("url_key", "slice").agg(F.max(response).alias("last"))
    inherited = slices.withColumn("inherited", F.max("last").over(before)).drop("last").where("inherited is not null")
    found = within.join(inherited, ["url_key", "slice"], "left").withColumn("response", F.coalesce("response", "inherited"))

    stored = F.col("response.headers")
    tags = [_strong(_header(h, "etag")) for h in (F.col("headers"), stored)]
    dates = [_header(h, "last-modified") for h in (F.col("headers"), stored)]
    outcome = (
        F.when(F.col("response").isNull() | F.col("at").isNull(), "no_response")
        .when(F.coalesce(tags[0] != tags[1], dates[0] != dates[1], F.lit(False)), "changed")
        .otherwise("resolved")
    )
    newer = F.filter("headers", lambda h: h["key"].isin(*UPDATED))
    names = F.transform(newer, lambda h: h["key"])
    merged = F.array_sort(F.concat(F.filter(stored, lambda h: ~F.array_contains(names, h["key"])), newer))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("response.record_id")).alias("refers_to"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
    )


def with_bodies(resolved: DataFrame, captures: DataFrame) -> DataFrame:
    """``resolved`` with the ``body`` of the record each row refers to, null where there is none."""
    bodies = captures.where("status = 200 and body is not null").select(F.col("record_id").alias("refers_to"), "body")
    return resolved.join(bodies, "refers_to", "left")
