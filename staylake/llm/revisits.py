"""Web captures that say "not modified", completed from the response they refer to.

A crawler that asks for a page again may get status 304 and no body; the
archive then holds a revisit record.  Each is joined, as of its time, to the
latest earlier full response of the same canonical address.  The join needs no
window over a whole address: captures are sorted within (address, hour), and
what an hour leaves to the next is looked up in a summary of one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.tables import stored

#: Headers of a 304 response that don't replace those of the stored one: they describe the missing body or the connection.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
              "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Address without scheme, credentials, default port, fragment and final slash, with a lower-case host and sorted query."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^(?i:https?:)?//(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"(:80|:443|\.)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that then are equal the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def _agree(new: Column, old: Column) -> Column:
    """Whether a validator is the same in both, as far as both have it."""
    return F.coalesce(new == old, F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete revisits: one row for each capture with ``is_revisit``.

    ``captures`` has record_id, url, captured_at (timestamp), is_revisit,
    headers (map of strings) and payload.  Returned are record_id, url,
    captured_at and

    - ``resolution``: ``resolved``; ``changed``, if the latest earlier response
      has another ETag or Last-Modified than the revisit names; or ``missing``,
      if there is no earlier response,
    - ``response_id`` (also if changed), and for resolved revisits ``headers``
      (of the response, updated by the revisit's) and ``payload``.

    Responses at the very time of the revisit count as earlier; of several at
    one time that with the largest id is taken.  Revisits without url or time
    are missing.  Repeated rows are each resolved, NULL headers count as none,
    other columns are ignored, and an empty table gives an empty result.
    """
    stamped = stored(captures.select(
        "record_id", "url", "captured_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        lower_names(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("address"),
        F.date_trunc("hour", "captured_at").alias("hour")), "captures")

    response = F.when(~F.col("is_revisit"), F.struct("captured_at", "record_id"))
    so_far = Window.partitionBy("address", "hour").orderBy("captured_at").rangeBetween(Window.unboundedPreceding, 0)
    revisits = (stamped.where("address is not null and captured_at is not null")
                .select("*", F.max(response).over(so_far).alias("within")).where("is_revisit"))
    hours = stamped.where("address is not null and captured_at is not null").groupBy("address", "hour").agg(
        F.max(response).alias("latest"))
    before = Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("address", "hour", F.max("latest").over(before).alias("before"))
    dated = revisits.join(hours, ["address", "hour"]).select(
        "record_id", "url", "captured_at", "headers", F.coalesce("within", "before")["record_id"].alias("response_id"))
    undated = stamped.where("is_revisit and (address is null or captured_at is null)").select(
        "record_id", "url", "captured_at", "headers", F.lit(None).cast(captures.schema["record_id"].dataType).alias("response_id"))

    bodies = (captures.where("not coalesce(is_revisit, false)").dropDuplicates(["record_id"])
              .select(F.col("record_id").alias("response_id"), lower_names(F.col("headers")).alias("old"), "payload"))
    new, old = F.col("headers"), F.col("old")
    etag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    same = _agree(etag(new), etag(old)) & _agree(new["last-modified"], old["last-modified"])
    permitted = F.map_filter(new, lambda k, v: ~k.isin(NOT_MERGED))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(permitted, k)), permitted)
    resolution = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    return dated.union(undated).join(bodies, "response_id", "left").withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at", "resolution", "response_id",
        F.when(F.col("resolution") == "resolved", merged).alias("headers"),
        F.when(F.col("resolution") == "resolved", F.col("payload")).alias("payload"))
