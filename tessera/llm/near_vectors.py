"""Near-duplicate vectors by random-hyperplane signs, with exact cosine checks.

Vectors are compared within one label and length. Each of several tables places a vector by the
signs of its products with random directions; vectors that share a place in any table are compared
in double precision. Definitions for odd input: a null label, and a vector that is null, empty, zero
or has null or non-finite components, link with nothing; equal vectors are handled once and linked.
Rows with a null id are left out; rows that repeat an id count as one vector. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.session import cut_lineage

COSINE = 0.93
MISSED = 1e-5  # chance that a pair at exactly COSINE shares no place in any table
PLACE_ROWS = 500  # vectors a place holds on average, and the block size for fuller places


def _plan(n: int) -> tuple[int, int]:
    """Signs per table for places of bounded size, and tables for the same recall at every size."""
    bits = max(4, math.ceil(math.log2(max(1, n) / PLACE_ROWS + 1)))
    agree = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _with_places(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    def place(batches):
        known = {}
        for batch in batches:
            rows = batch.column(1).to_pylist()
            out = []
            for v in rows:
                if len(v) not in known:
                    known[len(v)] = np.random.RandomState(len(v)).standard_normal((len(v), tables * bits))
                signs = (np.array(v) @ known[len(v)] > 0).reshape(tables, bits)
                out.append(signs @ (1 << np.arange(bits)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                             names=["vec_id", "embedding", "label", "copies", "places"])

    return vectors.mapInArrow(place, "vec_id long, embedding array<float>, label int, copies long, places array<long>")


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the vectors of one place: per vector the number, and a neighbour to connect to."""
    block = block.sort_values("vec_id")
    first, low, high = int(block.table.iloc[0]), block.low.iloc[0], block.high.iloc[0]
    m = np.stack(block.embedding.to_list()).astype(np.float64)
    m /= np.sqrt((m * m).sum(axis=1))[:, None]
    places, own = np.stack(block.places.to_list())[:, :first], block.own.to_numpy()
    ids, copies = block.vec_id.to_numpy(), block.copies.to_numpy()
    i, j = np.nonzero(m @ m.T >= COSINE)
    keep = (i != j) & ((own[i] != own[j]) if low != high else True)
    i, j = i[keep], j[keep]
    if first:  # a pair counts in the first table that brings it together
        new = ~(places[i] == places[j]).any(axis=1)
        i, j = i[new], j[new]
    links = np.bincount(i, copies[j], minlength=len(ids)).astype(np.int64)
    near = np.arange(len(ids))
    np.minimum.at(near, i, j)
    on = links > 0
    # every vector names its smallest neighbour; pairs of neighbours that this leaves apart are added
    root, extra = near.copy(), []
    while (root[root] != root).any():
        root = root[root]
    for a, b in zip(*(x[root[i] != root[j]] for x in (i, j))):
        if root[a] != root[b]:
            extra.append((ids[a], ids[b], 0))
            root[root == root[b]] = root[a]
    return pd.concat([pd.DataFrame({"a": ids[on], "b": ids[near[on]], "links": links[on]}),
                      pd.DataFrame(extra, columns=["a", "b", "links"])]).astype("int64")


def near_vector_classes(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per vector.

    ``n_links`` counts the other vectors at a cosine of at least 0.93, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector with that id. Places with many
    vectors are compared in pairs of blocks; only counts and connecting links leave a block.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    sound = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf') and not isnan(x)) and exists(embedding, x -> x != 0)"
    usable = rows.where(sound)
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = cut_lineage(classes.select("vec_id", "embedding", "label", "copies"))
    bits, tables = _plan(classes.count())
    placed = cut_lineage(_with_places(classes, bits, tables))
    key = ["label", "length", "table", "place"]
    spread = placed.withColumn("length", F.size("embedding"))
    slim = spread.select("vec_id", "label", "length", F.posexplode("places").alias("table", "place"))
    sizes = slim.groupBy(*key).agg(F.ceil(F.count("*") / PLACE_ROWS).cast("int").alias("blocks"), F.count("*").alias("n"))
    dealt = (slim.join(sizes.where("n > 1"), key)
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .join(placed.select("vec_id", "embedding", "copies", "places"), "vec_id"))
    links = cut_lineage(dealt.groupBy(*key, "low", "high").applyInPandas(_compare, "a long, b long, links long"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    joined = components(links.select("a", "b"))
    by_class = (classes.join(counts, classes.vec_id == counts.a, "left").join(joined, classes.vec_id == joined.id, "left")
                .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    linked = usable.join(by_class, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
