"""Social-graph queries over ``people`` (users) and ``likes`` (directed edges with a ``times`` count)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.operators import influence
from tessera.session import work_dir
from tessera.sources.tables import read_table


def social_graph(spark: SparkSession, data_dir: str) -> ops.Graph:
    """Users plus every like endpoint as vertices; every like as an edge."""
    return ops.build_graph(read_table(spark, data_dir, "people"), read_table(spark, data_dir, "likes"))


def build_social_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex set ``(id, name, age)`` with duplicate users resolved and missing endpoints added."""
    return social_graph(spark, data_dir).vertices


def adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users older than 29."""
    return ops.filter_vertices(social_graph(spark, data_dir), F.col("age") > 29)


def like_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every like with both endpoints' names and ages."""
    t = ops.triplets(social_graph(spark, data_dir), ["name", "age"], ["name", "age"])
    return t.select("src", "src_name", "src_age", "dst", "dst_name", "dst_age", "times")


def strong_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes given more than five times, with both names."""
    g = social_graph(spark, data_dir)
    t = ops.triplets(g, ["name"], ["name"]).where(F.col("times") > 5)
    return t.select("src", "src_name", "dst", "dst_name", "times")


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming likes per user with at least one."""
    return ops.in_degrees(read_table(spark, data_dir, "likes"))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing likes per user with at least one."""
    return ops.out_degrees(read_table(spark, data_dir, "likes"))


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with zero-filled in- and out-degree."""
    return ops.degree_profile(social_graph(spark, data_dir)).select("id", "name", "age", "in_degree", "out_degree")


def balanced_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users liked by as many likes as they give."""
    b = ops.balanced_vertices(social_graph(spark, data_dir))
    return b.select("id", "name", F.col("in_degree").alias("degree"))


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's oldest follower (ties to the smaller id)."""
    return ops.oldest_follower(social_graph(spark, data_dir))


def follower_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per user about their oldest follower."""
    return ops.follower_report(social_graph(spark, data_dir))


def likes_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per liked user: distinct likers and the summed ``times``."""
    likes = read_table(spark, data_dir, "likes")
    return likes.groupBy(F.col("dst").alias("id")).agg(
        F.count_distinct("src").alias("likers"),
        F.coalesce(F.sum("times"), F.lit(0)).cast("long").alias("total"),
    )


def like_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence: high when liked often by users of high influence. Scores add up to 1."""
    likes = read_table(spark, data_dir, "likes")
    ids = read_table(spark, data_dir, "people").select("id").union(likes.select("src")).union(likes.select("dst")).distinct()
    given = likes.where("times > 0 and src != dst").select("src", "dst", F.col("times").alias("weight"))
    return influence.scores(spark, ids, given, work_dir(spark, "like-ranks"))


def like_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten users per user whom they do not like yet but whom those they like do."""
    return influence.suggestions(read_table(spark, data_dir, "likes"))


def social_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, likes, and likes given more than five times."""
    counts = ops.graph_counts(social_graph(spark, data_dir), where=F.col("times") > 5)
    return counts.select("n_vertices", "n_edges", F.col("n_matching").alias("n_strong"))


def social_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed report: users over 29 (1), balanced users (5), oldest followers (6)."""
    g = social_graph(spark, data_dir)
    name = F.coalesce(F.col("name"), F.lit("null"))
    q1 = ops.filter_vertices(g, F.col("age") > 29).select(
        F.lit(1).alias("question"), "id", F.concat(name, F.lit(" is "), F.col("age").cast("string")).alias("line"))
    q5 = ops.balanced_vertices(g).select(
        F.lit(5).alias("question"), "id",
        F.concat(name, F.lit(" likes and is liked by "), F.col("in_degree").cast("string"), F.lit(" people.")).alias("line"))
    q6 = ops.follower_report(g).select(F.lit(6).alias("question"), "id", F.col("message").alias("line"))
    return q1.unionByName(q5).unionByName(q6)


VERTICES_CTE = """
ids AS (SELECT id FROM people UNION SELECT src FROM likes UNION SELECT dst FROM likes),
pp AS (SELECT id, first(name ORDER BY name NULLS FIRST, age NULLS FIRST) AS name,
              first(age ORDER BY name NULLS FIRST, age NULLS FIRST) AS age
       FROM people GROUP BY id),
v AS (SELECT ids.id, pp.name, pp.age FROM ids LEFT JOIN pp USING (id)),
deg AS (SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
          SELECT dst AS id, 1 AS i, 0 AS o FROM likes UNION ALL SELECT src, 0, 1 FROM likes) GROUP BY id),
prof AS (SELECT v.id, v.name, v.age, coalesce(in_degree, 0)::BIGINT AS in_degree,
                coalesce(out_degree, 0)::BIGINT AS out_degree FROM v LEFT JOIN deg USING (id)),
f AS (SELECT l.dst AS id, s.id AS follower_id, s.name AS follower_name, s.age AS follower_age,
             row_number() OVER (PARTITION BY l.dst ORDER BY s.age DESC, s.id) AS rn
      FROM likes l JOIN v s ON s.id = l.src WHERE s.age IS NOT NULL),
of AS (SELECT id, follower_id, follower_name, follower_age FROM f WHERE rn = 1),
rep AS (SELECT v.id, v.name, of.follower_name AS follower,
               CASE WHEN of.follower_id IS NOT NULL
                    THEN coalesce(of.follower_name, 'null') || ' is the oldest follower of ' || coalesce(v.name, 'null') || '.'
                    ELSE coalesce(v.name, 'null') || ' does not have any followers.' END AS message
        FROM v LEFT JOIN of USING (id))"""

BUILD_SOCIAL_GRAPH_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age FROM v"

ADULTS_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age FROM v WHERE age > 29"

LIKE_TRIPLETS_SQL = f"""WITH {VERTICES_CTE}
SELECT l.src, s.name AS src_name, s.age AS src_age, l.dst, d.name AS dst_name, d.age AS dst_age, l.times
FROM likes l JOIN v s ON s.id = l.src JOIN v d ON d.id = l.dst"""

STRONG_LIKES_SQL = f"""WITH {VERTICES_CTE}
SELECT l.src, s.name AS src_name, l.dst, d.name AS dst_name, l.times
FROM likes l JOIN v s ON s.id = l.src JOIN v d ON d.id = l.dst WHERE l.times > 5"""

IN_DEGREES_SQL = "SELECT dst AS id, count(*)::BIGINT AS in_degree FROM likes GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS id, count(*)::BIGINT AS out_degree FROM likes GROUP BY src"

DEGREE_PROFILE_SQL = f"WITH {VERTICES_CTE} SELECT id, name, age, in_degree, out_degree FROM prof"

BALANCED_PEOPLE_SQL = f"WITH {VERTICES_CTE} SELECT id, name, in_degree AS degree FROM prof WHERE in_degree = out_degree"

OLDEST_FOLLOWER_SQL = f"WITH {VERTICES_CTE} SELECT id, follower_id, follower_name, follower_age FROM of"

FOLLOWER_REPORT_SQL = f"WITH {VERTICES_CTE} SELECT id, name, follower, message FROM rep"

LIKES_RECEIVED_SQL = """
SELECT dst AS id, count(DISTINCT src)::BIGINT AS likers, coalesce(sum(times), 0)::BIGINT AS total
FROM likes GROUP BY dst"""

SOCIAL_GRAPH_COUNTS_SQL = f"""WITH {VERTICES_CTE}
SELECT (SELECT count(*) FROM v)::BIGINT AS n_vertices, (SELECT count(*) FROM likes)::BIGINT AS n_edges,
       (SELECT count(*) FROM likes WHERE times > 5)::BIGINT AS n_strong"""

SOCIAL_REPORT_SQL = f"""WITH {VERTICES_CTE}
SELECT 1 AS question, id, coalesce(name, 'null') || ' is ' || age AS line FROM v WHERE age > 29
UNION ALL
SELECT 5, id, coalesce(name, 'null') || ' likes and is liked by ' || in_degree || ' people.'
FROM prof WHERE in_degree = out_degree
UNION ALL
SELECT 6, id, message FROM rep"""

LIKE_SUGGESTIONS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM likes WHERE src != dst),
c AS (SELECT a.src AS id, b.dst AS suggested_id, count(*) AS via FROM p a JOIN p b ON a.dst = b.src
      WHERE a.src != b.dst AND NOT EXISTS (FROM p WHERE p.src = a.src AND p.dst = b.dst) GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY via DESC, suggested_id))::INTEGER AS rank, suggested_id, via
FROM c QUALIFY rank <= 10"""
