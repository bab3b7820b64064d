"""Screening of web captures against URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.asof import latest_before
from tessera.llm.urls import canonical_url, domains_of, host_of


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list_name, entry, valid_from, valid_to)`` from dated ``add`` and ``remove`` rows.

    Takes ``changes(list_name, entry, action, day date)``. An entry is valid from the start of the
    day it is added to the start of the day it is removed; ``valid_to`` is null while it stands. Of
    an add and a remove on one day the remove counts; repeated adds extend nothing. Entries are
    lower-case; rows with a null or another action are ignored.
    """
    days = (changes.where("list_name is not null and entry is not null and day is not null and action in ('add', 'remove')")
            .groupBy("list_name", F.lower(F.trim("entry")).alias("entry"), "day").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list_name", "entry").orderBy("day")  # one row per day at most
    turns = days.withColumn("before", F.lag("action").over(order)).where("action != coalesce(before, 'remove')")
    spans = turns.withColumn("valid_to", F.lead("day").over(order)).where("action = 'add'")
    return spans.select("list_name", "entry", F.col("day").cast("timestamp").alias("valid_from"),
                        F.col("valid_to").cast("timestamp").alias("valid_to"))


def screen(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``(capture_id, url, fetched_at, blocked, lists, entries)``: one row per capture.

    Takes ``captures(capture_id, url, fetched_at)``. An entry is a domain, which covers the hosts
    below it, or a whole URL. A capture is blocked if any list held a covering entry at
    ``fetched_at``; ``lists`` and ``entries`` name them in order. Captures with a null or unusable
    URL or a null time match nothing. Repeated rows are kept.
    """
    spans = validity_intervals(changes)
    listed = spans.select("entry").distinct()
    rows = captures.select("capture_id", "url", "fetched_at", F.date_trunc("second", "fetched_at").alias("t"))
    keys = F.array_union(domains_of(host_of(F.col("url"))), F.array(F.lower(canonical_url(F.col("url")))))
    wanted = rows.select("url", "t").distinct().select("url", "t", F.explode(keys).alias("entry")).join(
        listed, "entry", "left_semi")
    # one as-of key per list and entry: lists change independently
    named = wanted.join(spans.select("list_name", "entry").distinct(), "entry").withColumn(
        "k", F.struct("list_name", "entry"))
    known = spans.select(F.struct("list_name", "entry").alias("k"), F.col("valid_from").alias("t"),
                         F.struct("valid_from", F.coalesce("valid_to", F.lit("9999-01-01").cast("timestamp")).alias("valid_to")).alias("span"))
    active = latest_before(named.select("k", "t"), known, "span").where("t < span.valid_to")
    hits = named.join(active.select("k", "t"), ["k", "t"]).groupBy("url", "t").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"), F.array_sort(F.collect_set("entry")).alias("entries"))
    none = F.array().cast("array<string>")
    return rows.join(hits, ["url", "t"], "left").select(
        "capture_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", none).alias("lists"), F.coalesce("entries", none).alias("entries"))
