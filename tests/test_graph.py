import datetime as dt
import json

from pyspark.sql import functions as F

from auditorium.operators import graph
from auditorium.plans import friends
from auditorium.sources import friends as src

T0 = dt.datetime(2022, 10, 1)
T1 = dt.datetime(2022, 10, 2)


def responses_frame(spark):
    # Invented friend-list responses for the test.
    def ok(items, count=None):
        return json.dumps({"count": count if count is not None else len(items), "items": items})
    err30 = json.dumps({"error_code": 30, "error_msg": "private"})
    err18 = json.dumps({"error_code": 18, "error_msg": "deleted"})
    err6 = json.dumps({"error_code": 6, "error_msg": "rate"})
    rows = [
        (1, 6, T0, ok([5, 4, 99]), None),
        (2, 6, T1, ok([5, 4, 99, 6, 6], 12), None),          # later list, own id and a repeat
        (3, 5, T0, ok([6]), None),
        (4, 4, T0, None, err30),
        (5, 3, T0, ok([]), None),
        (6, 2, T0, ok([6]), None),
        (7, 8, T0, None, err18),
        (8, 9, T0, None, err6),
        (9, 9, T1, '{"count": 2, "items": [1', None),        # cut off, no error
    ]
    return spark.createDataFrame(rows, "request_id long, user_id long, fetched_at timestamp_ntz, "
                                       "body string, error string")


def test_scan_and_status(spark):
    resp = responses_frame(spark)
    links = sorted(tuple(r) for r in src.friend_scan(resp).collect())
    assert links == [(2, 6), (5, 6), (6, 4), (6, 5), (6, 6), (6, 99)]
    status = {r["user_id"]: (r["status"], r["friends"], r["declared"], r["truncated"], r["responses"])
              for r in src.lookup_status(resp).collect()}
    assert status == {6: ("readable", 3, 12, True, 2), 5: ("readable", 1, 1, False, 1),
                      4: ("private", None, None, None, 1), 3: ("readable", 0, 0, False, 1),
                      2: ("readable", 1, 1, False, 1), 8: ("deleted", None, None, None, 1),
                      9: ("failed", None, None, None, 2)}
    capped = sorted(tuple(r) for r in src.friend_scan(resp, limit=1).collect())
    assert capped == [(2, 6), (5, 6), (6, 5)]


def test_cohort_graph(spark):
    resp = responses_frame(spark)
    cohort = spark.createDataFrame([(3,), (4,), (5,), (6,)], "id long")
    links = graph.cohort_links(src.friend_scan(resp), cohort)
    edges = {(r["src"], r["dst"]): r["mutual"] for r in graph.undirected_edges(links).collect()}
    assert edges == {(4, 6): False, (5, 6): True, (6, 6): True}
    readable = src.latest_lists(resp).select("user_id")
    isolated = {(r["id"], r["readable"]) for r in
                graph.isolated_members(cohort, graph.undirected_edges(links), readable).collect()}
    assert isolated == {(3, True)}
    nodes = graph.graph_nodes(cohort, links, readable)
    adj = {r["id"]: (r["neighbours"], r["degree"]) for r in
           graph.graph_adjacency(nodes, graph.undirected_edges(links)).collect()}
    assert adj == {3: ([], 0), 4: ([6], 1), 5: ([6], 1), 6: ([4, 5, 6], 3)}
    labels = {r["id"]: r["label"] for r in graph.node_labels(graph.graph_adjacency(
        nodes, graph.undirected_edges(links))).collect()}
    assert labels[6] == "6 Neighbors:<br>4<br>5<br>6" and labels[3] == "3 Neighbors:<br>"


def test_reciprocity(spark):
    resp = responses_frame(spark)
    kinds = {r["kind"]: r["pairs"] for r in
             graph.link_reciprocity(src.friend_scan(resp), src.latest_lists(resp).select("user_id")).collect()}
    assert kinds == {"mutual": 1, "one_way_readable": 1, "one_way_unreadable": 2}


def test_components_match_union_find(spark, tables_dir):
    got = {r["id"]: (r["component_id"], r["size"]) for r in
           friends.friend_graph_components(spark, tables_dir).collect()}
    links = [(r["user_id"], r["friend_id"]) for r in friends.friend_scan(spark, tables_dir).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        for node in members:
            want[node] = (min(members), len(members))
    assert got == want


def test_graph_build_reuses_saved_edges(spark, tables_dir, scratch_dir):
    def rows(df):
        return sorted((r["id"], r["degree"], tuple(r["neighbours"]), r["label"], r["readable"])
                      for r in df.collect())
    fresh = rows(friends.build_friendship_graph(spark, tables_dir, scratch_dir))
    reused = rows(friends.build_friendship_graph(spark, tables_dir, scratch_dir, reuse_edges=True))
    assert fresh == reused and fresh
    back = friends.net_csv_export(spark, tables_dir, scratch_dir)
    edges = friends.undirected_edges(spark, tables_dir).select(
        F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
    assert back.exceptAll(edges).count() == 0 and edges.exceptAll(back).count() == 0


def test_edge_csv_with_index_and_placeholders(spark, scratch_dir):
    path = f"{scratch_dir}/net.csv"
    with open(path, "w") as fh:
        fh.write(",user_id,friend_id\n0,1,2\n1,-1,-1\n2,3,4\n")
    from auditorium.sources.csv_files import read_edges_csv
    assert sorted(tuple(r) for r in read_edges_csv(spark, path).collect()) == [(1, 2), (3, 4)]


def test_friend_list_merge_ignores_replays_and_errors(spark):
    from auditorium.plans.history import merge_friend_lists
    resp = responses_frame(spark)
    lists = src.latest_lists(resp)
    state_lists, state_links = merge_friend_lists(None, None, lists)
    again_lists, again_links = merge_friend_lists(state_lists, state_links, lists)
    assert sorted(map(tuple, again_links.collect())) == sorted(map(tuple, state_links.collect()))
    older = src.latest_lists(resp.filter("request_id = 1"))
    kept_lists, kept_links = merge_friend_lists(state_lists, state_links, older)
    assert sorted(map(tuple, kept_links.collect())) == sorted(map(tuple, state_links.collect()))
    errors_only = src.latest_lists(resp.filter("error IS NOT NULL"))
    _, same_links = merge_friend_lists(state_lists, state_links, errors_only)
    assert sorted(map(tuple, same_links.collect())) == sorted(map(tuple, state_links.collect()))


def test_components_on_a_long_path_and_separate_pieces(spark, scratch_dir):
    # a 60-node chain numbered from the far end, a triangle and a lone self-link
    chain = [(100 - i, 100 - i - 1) for i in range(59)]
    edges = spark.createDataFrame(chain + [(1, 2), (2, 3), (3, 1)], "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in range(41, 101)] + [(1,), (2,), (3,), (7,)], "id long")
    got = {r["id"]: (r["component_id"], r["size"]) for r in
           graph.connected_components(nodes, edges).collect()}
    assert {got[n] for n in range(41, 101)} == {(41, 60)}
    assert got[1] == got[2] == got[3] == (1, 3)
    assert got[7] == (7, 1)


def test_components_of_chains_stars_and_lone_nodes(spark):
    n = 3000
    chain = [(i, i + 1) for i in range(0, n, 1)]
    star = [(10_000 + i, 10_000) for i in range(1, n)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (20_000, 20_000), (30_001, 30_000), (30_000, 30_001)], "src long, dst long")
    nodes = edges.selectExpr("explode(array(src, dst)) as id").distinct()
    found = {r.id: (r.component_id, r.size) for r in graph.connected_components(nodes, edges).collect()}
    want = {i: (0, n + 1) for i in range(n + 1)} | {10_000 + i: (10_000, n) for i in range(n)}
    assert found == want | {20_000: (20_000, 1), 30_000: (30_000, 2), 30_001: (30_000, 2)}
    assert graph.connected_components(nodes.limit(0), edges.limit(0)).collect() == []
