"""Property graphs as two DataFrames, and the operators of a vertex/edge graph API.

A :class:`Graph` holds ``vertices`` (``id`` plus attribute columns) and ``edges``
(``src``, ``dst`` plus attribute columns). Edges are directed; parallel edges and
self-loops are kept. Every operator is a join or an aggregate keyed by vertex id, so
Catalyst picks the physical join, partial aggregation absorbs hot vertices (a vertex
followed by a tenth of all users contributes one partial row per task), and adaptive
execution splits skewed join partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.vertices.columns if c != "id"]


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                src: str = "src", dst: str = "dst") -> Graph:
    """A graph whose vertex set is every vertex id and every edge endpoint.

    An id listed more than once takes its smallest attribute tuple (attributes compared
    in column order, nulls first); endpoints missing from ``vertices`` get null attributes.
    One aggregation by id builds the set: vertex rows carry their attributes, endpoint
    rows carry none.
    """
    attrs = [c for c in vertices.columns if c != id_col]
    ends = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    rows = vertices.select(F.col(id_col).alias("id"), F.struct(*attrs).alias("a")).unionByName(
        ends.withColumn("a", F.lit(None).cast(vertices.select(F.struct(*attrs)).schema[0].dataType))
    )
    resolved = rows.groupBy("id").agg(F.min("a").alias("a")).select("id", *[F.col(f"a.{c}").alias(c) for c in attrs])
    e = edges.withColumnsRenamed({src: "src", dst: "dst"})
    return Graph(resolved, e)


def filter_vertices(g: Graph, cond: Column) -> DataFrame:
    return g.vertices.where(cond)


def triplets(g: Graph, src_attrs: list[str] | None = None, dst_attrs: list[str] | None = None) -> DataFrame:
    """Every edge with its endpoints' attributes as ``src_<attr>`` and ``dst_<attr>`` columns.

    Endpoints always exist in a built graph, so left joins keep every edge even when a
    vertex table was filtered; a side without requested attributes is not joined.
    """
    src_attrs = g.attributes if src_attrs is None else src_attrs
    dst_attrs = g.attributes if dst_attrs is None else dst_attrs
    t = g.edges
    if src_attrs:
        t = t.join(g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in src_attrs]),
                   "src", "left")
    if dst_attrs:
        t = t.join(g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in dst_attrs]),
                   "dst", "left")
    return t


def filter_triplets(g: Graph, cond: Column) -> DataFrame:
    return triplets(g).where(cond)


def map_vertices(g: Graph, **cols: Column) -> Graph:
    return Graph(g.vertices.withColumns(cols), g.edges)


def map_triplets(g: Graph, **cols: Column) -> Graph:
    """Recompute edge attributes from the triplet (``src_*``/``dst_*`` columns are visible)."""
    t = triplets(g).withColumns(cols)
    return Graph(g.vertices, t.select(*g.edges.columns, *[c for c in cols if c not in g.edges.columns]))


def join_vertices(g: Graph, df: DataFrame, defaults: dict | None = None) -> Graph:
    """Add the columns of a table keyed by ``id`` to the vertices, with defaults for misses."""
    joined = g.vertices.join(df, "id", "left")
    if defaults:
        joined = joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return Graph(joined, g.edges)


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for vertices with at least one outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every endpoint, in one aggregation."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                          F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("long").alias("in_degree"), F.sum("e.o").cast("long").alias("out_degree")
    )


def degree_profile(g: Graph) -> DataFrame:
    """Every vertex with its attributes and zero-filled ``in_degree`` and ``out_degree``."""
    return join_vertices(g, degrees(g.edges), {"in_degree": 0, "out_degree": 0}).vertices


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (isolated vertices included)."""
    return degree_profile(g).where(F.col("in_degree") == F.col("out_degree"))


def aggregate_messages(g: Graph, message: Column, agg, where: Column | None = None,
                       src_attrs: list[str] | None = None, dst_attrs: list[str] | None = None) -> DataFrame:
    """Send ``message`` along each (qualifying) edge and merge at the destination.

    ``message`` and ``where`` may use the edge columns and ``src_*``/``dst_*`` attributes;
    ``agg`` maps the message column to an aggregate. Returns ``(id, value)`` for vertices
    that received at least one message.
    """
    t = triplets(g, src_attrs, dst_attrs)
    if where is not None:
        t = t.where(where)
    return t.groupBy(F.col("dst").alias("id")).agg(agg(message).alias("value"))


def oldest_follower(g: Graph, age: str = "age", name: str = "name") -> DataFrame:
    """``(id, follower_id, follower_name, follower_age)``: each vertex's oldest in-neighbour.

    Followers with unknown age are ignored; equal ages go to the smaller follower id.
    """
    best = aggregate_messages(
        g,
        F.struct(F.col(f"src_{age}").alias("age"), (-F.col("src")).alias("neg_id"),
                 F.col("src").alias("id"), F.col(f"src_{name}").alias("name")),
        F.max,
        where=F.col(f"src_{age}").isNotNull(),
        src_attrs=[age, name], dst_attrs=[],
    )
    return best.select("id", F.col("value.id").alias("follower_id"), F.col("value.name").alias("follower_name"),
                       F.col("value.age").alias("follower_age"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def follower_report(g: Graph, name: str = "name") -> DataFrame:
    """One sentence per vertex naming its oldest follower, or saying it has none."""
    best = oldest_follower(g)
    rows = g.vertices.select("id", name).join(best, "id", "left")
    message = F.when(
        F.col("follower_id").isNotNull(),
        F.concat(_text(F.col("follower_name")), F.lit(" is the oldest follower of "), _text(F.col(name)), F.lit(".")),
    ).otherwise(F.concat(_text(F.col(name)), F.lit(" does not have any followers.")))
    return rows.select("id", name, F.col("follower_name").alias("follower"), message.alias("message"))


def graph_counts(g: Graph, where: Column | None = None) -> DataFrame:
    """One row: ``n_vertices``, ``n_edges`` and ``n_matching`` (edges meeting ``where``).

    Vertex and edge rows are tagged and counted in a single aggregation.
    """
    match = F.lit(0) if where is None else F.when(where, 1).otherwise(0)
    tagged = g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"), F.lit(0).alias("m")).unionByName(
        g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"), match.alias("m"))
    )
    return tagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n)
                        for c, n in (("v", "n_vertices"), ("e", "n_edges"), ("m", "n_matching"))])


def remove_vertices(g: Graph, blocked: DataFrame) -> Graph:
    """Drop the ``blocked`` ids and every edge touching them."""
    ids = blocked.select("id").distinct()
    v = g.vertices.join(ids, "id", "left_anti")
    e = (g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    return Graph(v, e.select(*g.edges.columns))


def min_vertex(g: Graph, by: str, where: Column | None = None) -> DataFrame:
    """The vertex with the least ``by`` (ties to the smallest id); no row if none qualifies."""
    v = g.vertices if where is None else g.vertices.where(where)
    return v.orderBy(F.col(by).asc(), F.col("id").asc()).limit(1)
