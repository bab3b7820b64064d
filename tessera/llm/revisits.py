"""Not-modified web captures resolved to the full response they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.asof import latest_before
from tessera.llm.urls import canonical_url

# Headers that describe the body or the connection of the stored response; a 304 must not replace them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that then repeat the last counts. Null becomes empty."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(
        F.map_filter(m, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def _tag(value: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(F.trim(value), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(record_id, url, fetched_at, status, response_id, headers)``: one row per revisit record.

    Takes ``records(record_id, url, fetched_at, kind, headers)`` with kind ``response`` or
    ``revisit`` and a map of headers. A revisit refers to the latest response of the same canonical
    URL fetched before it. ``status`` is ``resolved`` if their validators agree (``etag`` where the
    revisit has one, else ``last-modified``), ``changed`` if they differ, ``unverified`` if the revisit has none to compare, and ``missing``
    without an earlier response. ``headers`` are those of the response, updated with
    what a 304 may change, for resolved rows and null otherwise; ``response_id`` names the response
    found in every case but ``missing``. Of responses at one time the greatest id counts. Revisits
    with a null URL or time are ``missing``. Record ids must be unique.
    """
    rows = records.select("record_id", "url", "fetched_at", "kind", "headers",
                          canonical_url(F.col("url")).alias("k"), F.col("fetched_at").alias("t"))
    asked, full = rows.where("kind = 'revisit'"), rows.where("kind = 'response'")
    found = latest_before(asked.select("k", "t"), full.select("k", "t", F.col("record_id").alias("response_id")),
                          "response_id", strict=True)
    stored = full.select(F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("old"))
    pairs = (asked.withColumn("new", _lower_keys(F.col("headers"))).join(found, ["k", "t"], "left")
             .join(stored, "response_id", "left"))
    tag, date = _tag(F.col("new")["etag"]), F.trim(F.col("new")["last-modified"])
    same = F.when(tag.isNotNull(), F.coalesce(tag == _tag(F.col("old")["etag"]), F.lit(False))).when(
        date.isNotNull(), F.coalesce(date == F.trim(F.col("old")["last-modified"]), F.lit(False)))
    status = F.when(F.col("response_id").isNull(), "missing").when(same.isNull(), "unverified").when(
        same, "resolved").otherwise("changed")
    update = F.map_filter("new", lambda k, _: ~k.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return pairs.withColumn("status", status).select(
        "record_id", "url", "fetched_at", "status", "response_id",
        F.when(F.col("status") == "resolved", merged).alias("headers"))
