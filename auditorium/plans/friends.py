"""Friend lists and the friendship graph of the two compared groups' overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import audience as aud
from ..operators import graph, neighbours
from ..session import run_dir
from ..sources import friends as src
from ..sources.csv_files import read_edges_csv, write_csv
from ..tables import read_table, splits, spread
from .audience import GROUP_A, GROUP_B, MEMBER_ATTRIBUTES_SQL, MEMBERS_SQL, load_members, member_attributes

# Stored lists are compact: the links of one split of the table fill many tasks.
PARTS_PER_SPLIT = 16


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "friend_responses"))


def cohort_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that are members of both compared groups."""
    both = aud.audience_intersection(load_members(spark, tables_dir), GROUP_A, GROUP_B)
    return both.select("id")


def readable_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.latest_lists(responses(spark, tables_dir)).select("user_id")


def friend_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.friend_scan(responses(spark, tables_dir))


def friend_responses_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: write the links table and the per-user status table, and
    return the status table. Both are overwritten, so a re-run on the same
    input leaves them unchanged."""
    out_dir = out_dir or run_dir(spark, "friend_responses_ingest", tables_dir)
    raw = responses(spark, tables_dir)
    src.friend_links(src.latest_lists(raw)).select("user_id", "friend_id") \
        .write.mode("overwrite").parquet(f"{out_dir}/links")
    src.lookup_status(raw).write.mode("overwrite").parquet(f"{out_dir}/status")
    return spark.read.parquet(f"{out_dir}/status")


class CohortGraph:
    """The overlap cohort, its readable members and its links, as lazy plans.

    Only the cohort's own friend lists are exploded. Nothing is written; Spark
    reuses the shuffles that the parts of one report share.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.cohort = cohort_ids(spark, tables_dir)
        lists = src.latest_lists(responses(spark, tables_dir)).join(
            self.cohort.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
        self.readable = lists.select("user_id")
        self.links = graph.cohort_links(src.friend_links(lists).select("user_id", "friend_id"), self.cohort)

    def edges(self) -> DataFrame:
        return graph.undirected_edges(self.links)

    def nodes(self) -> DataFrame:
        return graph.graph_nodes(self.cohort, self.links, self.readable)

    def adjacency(self) -> DataFrame:
        return graph.graph_adjacency(self.nodes(), self.edges())


def cohort_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CohortGraph(spark, tables_dir).links


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CohortGraph(spark, tables_dir).edges()


def isolated_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = CohortGraph(spark, tables_dir)
    return graph.isolated_members(g.cohort, g.edges(), g.readable)


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CohortGraph(spark, tables_dir).nodes()


def graph_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CohortGraph(spark, tables_dir).adjacency()


def node_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.node_labels(CohortGraph(spark, tables_dir).adjacency())


EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
                            T.StructField("mutual", T.BooleanType())])


def build_friendship_graph(spark: SparkSession, tables_dir: str, out_dir: str,
                           reuse_edges: bool = False) -> DataFrame:
    """Write the cohort's edge table (unless reusing a saved one) and its node
    table with degree, neighbours and label; return the node table."""
    edges_path = f"{out_dir}/edges"
    g = CohortGraph(spark, tables_dir)
    if not reuse_edges:
        g.edges().write.mode("overwrite").parquet(edges_path)
    edges = spark.read.schema(EDGE_SCHEMA).parquet(edges_path)
    links = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
    nodes = graph.graph_nodes(g.cohort, links, g.readable)
    adj = graph.graph_adjacency(nodes, edges)
    table = (adj.join(graph.node_labels(adj).select("id", "label"), "id")
             .join(nodes.select("id", "readable"), "id")
             .select("id", "degree", "neighbours", "label", "readable"))
    table.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return spark.read.parquet(f"{out_dir}/nodes")


def friendship_graph_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return build_friendship_graph(spark, tables_dir, out_dir or run_dir(spark, "friendship_graph", tables_dir))


EDGE_CSV_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                                T.StructField("friend_id", T.LongType())])


def net_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the cohort's undirected edges as CSV (header user_id,friend_id, no
    index column) and return the file read back with a declared schema."""
    path = f"{out_dir or run_dir(spark, 'net_csv', tables_dir)}/net_csv"
    edges = undirected_edges(spark, tables_dir).select(
        F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
    write_csv(edges, path)
    return read_edges_csv(spark, path)


def friend_link_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.link_reciprocity(friend_scan(spark, tables_dir), readable_users(spark, tables_dir))


def top_degree_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.listed_by_top(friend_scan(spark, tables_dir), 20)


def friend_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which people are connected over any number of friends, with the size of each such group."""
    links = friend_scan(spark, tables_dir)
    nodes = links.select(F.explode(F.array("user_id", "friend_id")).alias("id")).distinct()
    return graph.connected_components(nodes, links.toDF("src", "dst"))


def all_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from every item of each user's latest readable list, however long."""
    return src.friend_links(src.latest_lists(responses(spark, tables_dir)), src.WHOLE_LIST).select("user_id", "friend_id")


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten people for each member of the cohort's graph to get to know, by friends in common."""
    return neighbours.friend_suggestions(undirected_edges(spark, tables_dir).select("src", "dst"))


def member_city_guess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely city of every member who gives none, from the cities of their friends."""
    members = member_attributes(spark, tables_dir).select("id", "city")
    return neighbours.city_guesses(members, all_links(spark, tables_dir))


def group_invite_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred outsiders of each group with the most friends in it, without deleted accounts."""
    members = load_members(spark, tables_dir)
    deleted = src.lookup_status(responses(spark, tables_dir)).filter("status = 'deleted'").select(F.col("user_id").alias("id"))
    gone = members.filter("deactivated").select("id").union(deleted)
    parts = PARTS_PER_SPLIT * splits(read_table(spark, tables_dir, "friend_responses"))
    return neighbours.invite_candidates(members.select("group_id", "id"), all_links(spark, tables_dir), gone, parts=parts)


def private_profile_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, members by friend-lookup status ('not_looked_up' without any response)."""
    members = load_members(spark, tables_dir).select("group_id", "id")
    status = src.lookup_status(responses(spark, tables_dir)).select(
        F.col("user_id").alias("id"), "status")
    rows = (members.join(status, "id", "left")
            .withColumn("status", F.coalesce("status", F.lit("not_looked_up"))))
    counts = rows.groupBy("group_id", "status").agg(F.count(F.lit(1)).alias("members"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return counts.join(sizes, "group_id").select(
        "group_id", "status", F.col("members").cast("bigint"),
        (F.col("members") / F.col("size")).alias("share"))


# DuckDB statements over the stored tables that state what the friend-list
# and cohort-graph queries return.

RESPONSES_SQL = r"""
SELECT *, error IS NULL AND coalesce(json_type(vbody) = 'OBJECT' AND json_type(vbody, '$.items') = 'ARRAY', false)
          AS readable
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vbody FROM friend_responses)
"""

# Each user's latest readable list.
FRIEND_LISTS_SQL = f"""
SELECT user_id, fetched_at, request_id, CAST(json_extract(vbody, '$.items') AS BIGINT[]) AS items,
       CAST(json_extract(vbody, '$.count') AS BIGINT) AS declared
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, request_id DESC) AS rn
      FROM ({RESPONSES_SQL}) WHERE readable)
WHERE rn = 1
"""

FRIEND_SCAN_SQL = f"""
SELECT DISTINCT user_id, friend_id
FROM (SELECT user_id, unnest(items[1:10000]) AS friend_id FROM ({FRIEND_LISTS_SQL}))
WHERE friend_id IS NOT NULL
"""

FRIEND_RESPONSES_INGEST_SQL = f"""
WITH r AS ({RESPONSES_SQL}),
per_user AS (SELECT user_id, count(*) AS responses, bool_or(readable) AS any_readable,
                    bool_or(TRY_CAST(json_extract(CASE WHEN json_valid(error) THEN error END, '$.error_code')
                                     AS INTEGER) = 30) AS any_private,
                    bool_or(TRY_CAST(json_extract(CASE WHEN json_valid(error) THEN error END, '$.error_code')
                                     AS INTEGER) = 18) AS any_deleted
             FROM r GROUP BY user_id),
lists AS ({FRIEND_LISTS_SQL})
SELECT p.user_id,
       CASE WHEN p.any_readable THEN 'readable' WHEN coalesce(p.any_private, false) THEN 'private'
            WHEN coalesce(p.any_deleted, false) THEN 'deleted' ELSE 'failed' END AS status,
       CASE WHEN p.any_readable THEN CAST(len(list_distinct(list_filter(l.items, lambda x: x <> p.user_id))) AS BIGINT)
            END AS friends,
       CASE WHEN p.any_readable THEN l.declared END AS declared,
       CASE WHEN p.any_readable THEN l.declared > len(l.items) END AS truncated,
       p.responses
FROM per_user p LEFT JOIN lists l USING (user_id)
"""

COHORT_IDS_SQL = f"""
SELECT id FROM ({MEMBERS_SQL}) m
WHERE group_id = 'kinoman_daily'
  AND id IN (SELECT id FROM ({MEMBERS_SQL}) WHERE group_id = 'severny_kinoklub')
"""

COHORT_LINKS_SQL = f"""
WITH cohort AS ({COHORT_IDS_SQL})
SELECT user_id, friend_id FROM ({FRIEND_SCAN_SQL})
WHERE user_id IN (SELECT id FROM cohort) AND friend_id IN (SELECT id FROM cohort)
"""

UNDIRECTED_EDGES_SQL = f"""
SELECT src, dst, n >= 2 OR src = dst AS mutual
FROM (SELECT least(user_id, friend_id) AS src, greatest(user_id, friend_id) AS dst, count(*) AS n
      FROM ({COHORT_LINKS_SQL}) GROUP BY ALL)
"""

ISOLATED_MEMBERS_SQL = f"""
WITH cohort AS ({COHORT_IDS_SQL}), edges AS ({UNDIRECTED_EDGES_SQL})
SELECT id, id IN (SELECT user_id FROM ({FRIEND_LISTS_SQL})) AS readable
FROM cohort
WHERE id NOT IN (SELECT src FROM edges WHERE src <> dst) AND id NOT IN (SELECT dst FROM edges WHERE src <> dst)
"""

GRAPH_NODES_SQL = f"""
WITH cohort AS ({COHORT_IDS_SQL}), links AS ({COHORT_LINKS_SQL}),
readable AS (SELECT user_id AS id FROM ({FRIEND_LISTS_SQL}) WHERE user_id IN (SELECT id FROM cohort)),
named AS (SELECT user_id AS id FROM links UNION SELECT friend_id FROM links)
SELECT id, id IN (SELECT id FROM readable) AS readable, id IN (SELECT id FROM named) AS named
FROM (SELECT id FROM readable UNION SELECT id FROM named)
"""

GRAPH_ADJACENCY_SQL = f"""
WITH nodes AS ({GRAPH_NODES_SQL}), edges AS ({UNDIRECTED_EDGES_SQL}),
ends AS (SELECT src AS id, dst AS other FROM edges UNION SELECT dst, src FROM edges),
adj AS (SELECT id, list_sort(list_distinct(list(other))) AS neighbours FROM ends GROUP BY id)
SELECT n.id, coalesce(a.neighbours, []::BIGINT[]) AS neighbours,
       CAST(len(coalesce(a.neighbours, []::BIGINT[])) AS INTEGER) AS degree
FROM nodes n LEFT JOIN adj a USING (id)
"""

NODE_LABELS_SQL = f"""
SELECT id, CAST(id AS VARCHAR) || ' Neighbors:<br>' || array_to_string(neighbours, '<br>') AS label,
       degree AS value
FROM ({GRAPH_ADJACENCY_SQL})
"""

FRIEND_LINK_RECIPROCITY_SQL = f"""
WITH links AS (SELECT * FROM ({FRIEND_SCAN_SQL}) WHERE user_id <> friend_id),
readable AS (SELECT user_id FROM ({FRIEND_LISTS_SQL})),
pairs AS (SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, count(*) AS n,
                 min(user_id) AS lister FROM links GROUP BY ALL)
SELECT CASE WHEN n >= 2 THEN 'mutual'
            WHEN (CASE WHEN lister = a THEN b ELSE a END) IN (SELECT user_id FROM readable) THEN 'one_way_readable'
            ELSE 'one_way_unreadable' END AS kind,
       count(*) AS pairs
FROM pairs GROUP BY ALL
"""

TOP_DEGREE_MEMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listed_by DESC, id) AS INTEGER) AS rank, id, listed_by
FROM (SELECT friend_id AS id, count(*) AS listed_by FROM ({FRIEND_SCAN_SQL})
      WHERE user_id <> friend_id GROUP BY friend_id)
ORDER BY listed_by DESC, id LIMIT 20
"""

PRIVATE_PROFILE_SHARE_SQL = f"""
WITH members AS ({MEMBERS_SQL}), status AS ({FRIEND_RESPONSES_INGEST_SQL}),
rows AS (SELECT m.group_id, coalesce(s.status, 'not_looked_up') AS status
         FROM members m LEFT JOIN status s ON s.user_id = m.id)
SELECT group_id, status, members, members / sum(members) OVER (PARTITION BY group_id) AS share
FROM (SELECT group_id, status, count(*) AS members FROM rows GROUP BY group_id, status)
"""

FRIENDSHIP_GRAPH_SQL = f"""
SELECT a.id, a.degree, a.neighbours, l.label, n.readable
FROM ({GRAPH_ADJACENCY_SQL}) a JOIN ({NODE_LABELS_SQL}) l USING (id) JOIN ({GRAPH_NODES_SQL}) n USING (id)
"""

NET_CSV_SQL = f"SELECT src AS user_id, dst AS friend_id FROM ({UNDIRECTED_EDGES_SQL})"

FRIEND_LINKS_MERGE_SQL = f"""
SELECT DISTINCT user_id, friend_id, fetched_at AS list_fetched_at
FROM (SELECT user_id, fetched_at, unnest(items[1:10000]) AS friend_id FROM ({FRIEND_LISTS_SQL}))
WHERE friend_id IS NOT NULL
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH edges AS (SELECT src, dst FROM ({UNDIRECTED_EDGES_SQL}) WHERE src <> dst),
ends AS (SELECT src AS id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
shared AS (SELECT x.id, y.id AS suggested_id, count(*) AS common
           FROM ends x JOIN ends y ON x.other = y.other AND x.id <> y.id
           WHERE (x.id, y.id) NOT IN (SELECT (id, other) FROM ends) GROUP BY ALL)
SELECT id, CAST(rank AS INTEGER) AS rank, suggested_id, common
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested_id) AS rank FROM shared)
WHERE rank <= 10
"""

# Every two people of whom one lists the other, from both ends.
_FRIENDS_SQL = f"""
WITH listed AS (SELECT user_id AS id, unnest(items) AS friend_id FROM ({FRIEND_LISTS_SQL}))
SELECT id, friend_id FROM listed WHERE id <> friend_id UNION SELECT friend_id, id FROM listed WHERE id <> friend_id
"""

MEMBER_CITY_GUESS_SQL = f"""
WITH members AS ({MEMBER_ATTRIBUTES_SQL}),
votes AS (SELECT f.id, m.city, count(*) AS votes FROM ({_FRIENDS_SQL}) f JOIN members m ON m.id = f.friend_id
          WHERE m.city IS NOT NULL GROUP BY ALL),
best AS (SELECT *, sum(votes) OVER (PARTITION BY id) AS known,
                row_number() OVER (PARTITION BY id ORDER BY votes DESC, city) AS place FROM votes)
SELECT m.id, b.city AS city_guess, coalesce(b.votes, 0) AS votes, CAST(coalesce(b.known, 0) AS BIGINT) AS friends_with_city,
       b.votes / b.known AS share
FROM members m LEFT JOIN best b ON b.id = m.id AND b.place = 1 WHERE m.city IS NULL
"""

GROUP_INVITE_CANDIDATES_SQL = f"""
WITH members AS ({MEMBERS_SQL}),
gone AS (SELECT id FROM members WHERE deactivated
         UNION SELECT user_id FROM ({FRIEND_RESPONSES_INGEST_SQL}) WHERE status = 'deleted'),
counted AS (SELECT m.group_id, f.friend_id AS id, count(*) AS friends
            FROM members m JOIN ({_FRIENDS_SQL}) f ON f.id = m.id GROUP BY ALL),
outsiders AS (SELECT c.*, row_number() OVER (PARTITION BY c.group_id ORDER BY c.friends DESC, c.id) AS rank
              FROM counted c ANTI JOIN members m ON m.group_id = c.group_id AND m.id = c.id
              WHERE c.id NOT IN (SELECT id FROM gone))
SELECT o.group_id, CAST(o.rank AS INTEGER) AS rank, o.id, o.friends,
       (SELECT count(*) FROM members m WHERE m.id = o.id) AS other_groups
FROM outsiders o WHERE o.rank <= 100
"""
