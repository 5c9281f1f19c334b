import os
import random

from kestrel.jobs import shortest_path_job
from kestrel.operators.graph import expand, kept_by_source
from kestrel.operators.lineage import materialize
from kestrel.operators.page_rank import _passed_on
from kestrel.operators.parse import parse_adjacency, parse_adjacency_rejects
from kestrel.plans import graph
from tests.conftest import lines_df, rows

import pytest

SMALL = ["1: 3 5", "2: 4", "3: 2 5", "4: 3", "5:"]


def adjacency(spark, lines, keep=()):
    return parse_adjacency(lines_df(spark, lines), keep=keep)


def brute_bfs(lines, source, max_hops=6):
    """Plain in-memory BFS with the smallest-predecessor rule."""
    adj = {}
    for line in lines:
        f = line.split()
        adj.setdefault(int(f[0].replace(":", "")), []).extend(int(x) for x in f[1:])
    dist, pred = {source: 0}, {source: None}
    frontier = [source]
    for d in range(1, max_hops + 1):
        cands = {}
        for u in frontier:
            for v in adj.get(u, []):
                if v not in dist:
                    cands[v] = min(cands.get(v, u), u)
        for v, u in cands.items():
            dist[v], pred[v] = d, u
        frontier = list(cands)
    return {v: (pred[v], dist[v]) for v in dist}


def brute_path(lines, source, dest, max_hops=6):
    state = brute_bfs(lines, source, max_hops)
    if dest not in state:
        return []
    path = [dest]
    while path[-1] != source:
        path.append(state[path[-1]][0])
    return list(reversed(path))


@pytest.mark.parametrize(
    "source,dest,expected",
    [(1, 5, [1, 5]), (1, 4, [1, 3, 2, 4]), (1, 1, [1]), (5, 1, [])],
)
def test_paths_on_the_small_graph(spark, source, dest, expected):
    got = rows(graph.shortest_path(adjacency(spark, SMALL), source, dest))
    assert sorted(got) == [(i, n) for i, n in enumerate(expected)]


def test_destination_without_its_own_line(spark):
    lines = ["1: 3 5", "2: 4", "3: 2 5", "4: 3"]
    assert sorted(rows(graph.shortest_path(adjacency(spark, lines), 4, 5))) == [(0, 4), (1, 3), (2, 5)]


def test_hop_limit_on_a_chain(spark):
    chain = [f"{i}: {i + 1}" for i in range(1, 9)]
    adj = adjacency(spark, chain)
    assert len(rows(graph.shortest_path(adj, 1, 7))) == 7
    assert rows(graph.shortest_path(adj, 1, 8)) == []


def test_diamond_takes_the_smaller_middle_node(spark):
    lines = ["1: 9 4", "9: 7", "4: 7", "7:"]
    assert sorted(rows(graph.shortest_path(adjacency(spark, lines), 1, 7))) == [(0, 1), (1, 4), (2, 7)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_distances_match_brute_force_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    n = 120
    lines = []
    for u in range(1, n + 1):
        if rnd.random() < 0.9:
            nbrs = [rnd.randint(1, n + 10) for _ in range(rnd.randint(0, 4))] + ([u] if rnd.random() < 0.1 else [])
            lines.append(f"{u}: " + " ".join(map(str, nbrs)))
    adj = adjacency(spark, lines)
    got = {r[0]: (r[1], r[2]) for r in rows(graph.bfs_distances(adj, 1))}
    assert got == brute_bfs(lines, 1)
    dests = list(range(1, 41))
    paths = rows(graph.multi_target_paths(adj, 1, dests))
    for d in dests:
        want = brute_path(lines, 1, d)
        assert [n for _, s, n in sorted((r for r in paths if r[0] == d), key=lambda r: r[1])] == want
    by_dist = dict(rows(graph.reachable_by_distance(adj, 1)))
    counts = {}
    for _, dist in brute_bfs(lines, 1).values():
        counts[dist] = counts.get(dist, 0) + 1
    assert by_dist == counts


def test_only_the_frontier_moves_to_the_edges(spark):
    edges = spark.createDataFrame([(i % 50, i) for i in range(500)], "src long, dst long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with kept_by_source(edges) as kept:
            frontier = spark.createDataFrame([(3,)], "node long")
            plan = expand(frontier, kept, 1)._jdf.queryExecution().executedPlan().toString()
            shown = plan.split("InMemoryRelation")[0]
            assert "SortMergeJoin" in shown and shown.count("Exchange") == 1 and shown.count("Sort [") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _solved_ranks(lines, damping=0.85):
    links, nodes = set(), set()
    for line in lines:
        u, *vs = [int(x.replace(":", "")) for x in line.split()]
        nodes |= {u, *vs}
        links |= {(u, v) for v in vs if v != u}
    out = {u: sum(a == u for a, _ in links) for u in nodes}
    rank = {u: 1 / len(nodes) for u in nodes}
    for _ in range(400):
        free = (1 - damping + damping * sum(r for u, r in rank.items() if not out[u])) / len(nodes)
        new = dict.fromkeys(nodes, free)
        for u, v in links:
            new[v] += damping * rank[u] / out[u]
        rank = new
    return rank


def test_page_ranks_are_within_the_stated_error(spark):
    rnd = random.Random(4)
    # A chain into a circle mixes slowly; 99 has only a link to itself, 98 none.
    lines = [f"{i}: {i + 1} {i + 1}" for i in range(1, 12)] + ["12: 10", "99: 99", "98:"]
    lines += [f"{u}: " + " ".join(str(rnd.randint(1, 60)) for _ in range(4)) for u in range(20, 50)]
    titles = spark.createDataFrame([(1, "One"), (77, "Nowhere")], "node long, title string")
    got = {r.node: r for r in graph.page_rank(adjacency(spark, lines), titles).collect()}
    want = _solved_ranks(lines)
    assert set(got) == set(want) and got[1].title == "One" and got[2].title is None
    assert all(abs(got[u]["rank"] / r - 1) < 1e-3 for u, r in want.items())
    assert abs(sum(r["rank"] for r in got.values()) - 1) < 1e-3
    assert rows(graph.page_rank(adjacency(spark, []), titles)) == []


def test_only_changes_that_matter_are_passed_on(spark):
    links = spark.createDataFrame([(1, 3), (1, 4), (2, 3)], "src long, dst long")
    state = spark.createDataFrame([(1, 2, 0.5, -0.25), (2, 1, 0.25, 0.001), (3, 0, 0.25, 0.0), (4, 0, 0.0, 0.0)], "node long, out long, rank float, rest float")
    got = {n: (out, rank, round(rest, 6)) for n, out, rank, rest in rows(_passed_on(state, links, 0.5, 0.01, 0.0))}
    assert got == {1: (2, 0.25, 0.0), 2: (1, 0.25, 0.001), 3: (0, 0.25, -0.0625), 4: (0, 0.0, -0.0625)}


def test_title_path_takes_the_smallest_node_of_a_title(spark):
    titles = spark.createDataFrame([(1, "A"), (4, "D"), (5, "D"), (3, "C")], "node long, title string")
    adj = adjacency(spark, SMALL)
    assert sorted(rows(graph.title_path(adj, titles, "A", "D"))) == [(0, 1, "A"), (1, 3, "C"), (2, 2, None), (3, 4, "D")]
    assert rows(graph.title_path(adj, titles, "A", "A")) == [(0, 1, "A")]
    assert rows(graph.title_path(adj, titles, "A", "d")) == []


def test_pairs_within_hops_match_brute_force(spark):
    rnd = random.Random(8)
    lines = [f"{u}: " + " ".join(str(rnd.randint(1, 150)) for _ in range(rnd.randint(0, 4))) for u in range(1, 130)]
    nodes = {int(x.replace(":", "")) for line in lines for x in line.split()}
    got = rows(graph.degrees_of_separation(adjacency(spark, lines)))
    assert [h for h, _ in got] == list(range(7)) and got == sorted(got, key=lambda r: r[1])
    reached = [brute_bfs(lines, u) for u in nodes]
    for hops, pairs in got:
        want = sum(d <= hops for state in reached for _, d in state.values())
        assert abs(pairs / want - 1) < 0.1


def test_degrees_of_separation_by_classes_keep_no_sketches(spark, monkeypatch):
    rnd = random.Random(9)
    lines = [f"{u}: " + " ".join(str(rnd.randint(1, 90)) for _ in range(3)) for u in range(1, 80)]
    nodes = {int(x.replace(":", "")) for line in lines for x in line.split()}
    monkeypatch.setattr(graph, "SKETCH_BYTES", 1)
    kept = []
    monkeypatch.setattr(graph, "materialize", lambda df, name: kept.append((name, materialize(df, name))) or kept[-1][1])
    got = rows(graph.degrees_of_separation(adjacency(spark, lines), max_hops=3, sketch_bits=10))
    reached = [brute_bfs(lines, u) for u in nodes]
    for hops, pairs in got:
        assert abs(pairs / sum(d <= hops for state in reached for _, d in state.values()) - 1) < 0.1
    folders = [df.materialized_at.removeprefix("file:") for name, df in kept if name == "reached"]
    assert len(folders) == 4 * 4 and not any(os.path.exists(f) for f in folders)


def test_snapshots_per_round(spark):
    snaps = rows(graph.bfs_snapshots(adjacency(spark, SMALL), 1, 4))
    assert {r[0] for r in snaps} == {0, 1, 2}
    first = {r[1]: (r[2], r[3]) for r in snaps if r[0] == 0}
    assert first == {1: (None, 0), 2: (None, None), 3: (1, 1), 4: (None, None), 5: (1, 1)}
    last = {r[1]: (r[2], r[3]) for r in snaps if r[0] == 2}
    assert last == {1: (None, 0), 2: (3, 2), 3: (1, 1), 4: (2, 3), 5: (1, 1)}


def test_dangling_targets(spark):
    lines = ["1: 7 7 2", "2: 7 8", "3: 1"]
    got = sorted(rows(graph.dangling_link_targets(adjacency(spark, lines, keep=("line_id",)))))
    assert got == [(7, 3, 2), (8, 1, 1)]


def test_adjacency_parsing_and_rejects(spark):
    lines = ["5:", "6: ", "7: 1 1 7", " 8 : 2", "x: 1", "9: 1 y", "", "10: 99999999999999999999"]
    df = lines_df(spark, lines)
    assert [r[0] for r in rows(parse_adjacency_rejects(df))] == [3, 4, 5, 6, 7]
    kept = rows(parse_adjacency(df, on_bad="drop"))
    assert kept == [(5, []), (6, []), (7, [1, 1, 7])]
    with pytest.raises(Exception, match="bad adjacency line"):
        rows(parse_adjacency(df, on_bad="fail"))


def test_path_job_writes_snapshots_and_path(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "links-simple-sorted.txt"), "w") as f:
        f.write("\n".join(SMALL) + "\n")
    out = os.path.join(workdir, "out")
    shortest_path_job(spark, src, out, 1, 4)
    assert sorted(d for d in os.listdir(out) if d.startswith("iter-")) == ["iter-0", "iter-1", "iter-2"]
    path_lines = [r.value for r in spark.read.text(os.path.join(out, "path")).collect()]
    assert path_lines == ["1", "3", "2", "4"]
    snap = spark.read.csv(os.path.join(out, "iter-0"), schema="node long, predecessor long, distance int")
    assert sorted(rows(snap)) == sorted([(1, None, 0), (2, None, None), (3, 1, 1), (4, None, None), (5, 1, 1)])
