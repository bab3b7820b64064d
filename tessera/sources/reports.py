"""Tab-separated route reports: room name, shortest distance and arrow-joined route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "name string, shortest double, path string"

# Spaces at the ends of a name are kept, and a quote inside a quoted value is doubled.
REPORT_FORMAT = {"sep": "\t", "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False, "emptyValue": ""}

# Characters that would end a line or a field, and the two characters written for each.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def escaped(text: F.Column) -> F.Column:
    """``text`` on one line: backslash, line break, carriage return and tab as two characters."""
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: F.Column) -> F.Column:
    """The inverse of :func:`escaped`."""
    whole = F.split(text, r"\\\\", -1)  # parts between written backslashes

    def restore(part: F.Column) -> F.Column:
        for plain, written in ESCAPES.items():
            part = part if plain == "\\" else F.replace(part, F.lit(written), F.lit(plain))
        return part

    return F.array_join(F.transform(whole, restore), "\\")


def route_report_rows(routes: DataFrame, rooms: DataFrame) -> DataFrame:
    """``(origin, id, name, shortest, path)``: routes with room names and ``a->b->c`` paths.

    A room without a name reports an empty name; an exit's own route is empty.
    """
    names = rooms.select("id", "name")
    return routes.join(names, "id", "left").select(
        "origin", "id", F.coalesce("name", F.lit("")).alias("name"), F.col("dist").alias("shortest"),
        F.array_join(F.col("path").cast("array<string>"), "->").alias("path"))


def write_route_report(rows: DataFrame, path: str, by_origin: bool = False, mode: str = "errorifexists") -> None:
    """Write ``name<TAB>shortest<TAB>path`` files with a header line.

    With ``by_origin`` there is one report folder per origin (``origin=<id>``). By default
    fails if ``path`` already exists, writing nothing; ``mode="overwrite"`` replaces it.
    """
    cols = ["name", "shortest", "path"] + (["origin"] if by_origin else [])
    rows = rows.select(*cols).withColumn("name", escaped(F.col("name")))
    if by_origin:
        # Each origin's rows go to at most eight tasks (salted by row), so an origin's
        # folder holds a few files instead of one per task, and a very large origin is
        # still written in parallel.
        rows = rows.repartition("origin", F.pmod(F.xxhash64(*cols), F.lit(8)))
    writer = rows.write.mode(mode).options(**REPORT_FORMAT)
    if by_origin:
        writer = writer.partitionBy("origin")
    writer.csv(path)


def read_route_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a route report back; empty names and paths come back as empty strings."""
    df = spark.read.schema(REPORT_SCHEMA).options(**REPORT_FORMAT).csv(path)
    return df.select(unescaped(F.coalesce("name", F.lit(""))).alias("name"), "shortest", F.coalesce("path", F.lit("")).alias("path"))
