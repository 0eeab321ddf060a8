"""Adjacency parsing, breadth-first distances, traces and paths."""

from collections import deque

import numpy as np

from tessera.operators import graph as graph_operators
from tessera.operators.graph import bfs, line_nodes, nearest_sources, page_rank, parse_adjacency, path_to, with_unreached
from tessera.operators.ranks import send_shares
from tessera.plans import graph
from tessera.sources.tables import read_table

GRAPH = ["1: 2 3", "2: 4", "3: 4", "4: 1 4 5", "5:", "6: 1"]


def lines(spark, values=GRAPH):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_parse_keeps_repeats_and_empty_lists(spark):
    got = sorted(map(tuple, parse_adjacency(lines(spark, ["7: 8 8 7", "9: ", "10:"])).collect()), key=str)
    assert got == sorted([(7, 8), (7, 8), (7, 7), (9, None), (10, None)], key=str)


def test_distances_and_smallest_parent(spark):
    reached, _ = bfs(spark, parse_adjacency(lines(spark)), 1, 5)
    got = {r.node: (r.parent, r.distance) for r in reached.collect()}
    assert got == {1: (None, 0), 2: (1, 1), 3: (1, 1), 4: (2, 2), 5: (4, 3)}


def test_paths(spark):
    edges = parse_adjacency(lines(spark))
    reached, _ = bfs(spark, edges, 1, 5)
    assert [r.node for r in path_to(spark, reached, 1, 5).orderBy("step").collect()] == [1, 2, 4, 5]
    assert path_to(spark, reached, 1, 6).count() == 0
    assert [tuple(r) for r in path_to(spark, reached, 1, 1).collect()] == [(0, 1)]
    short, _ = bfs(spark, edges, 1, 2)
    assert path_to(spark, short, 1, 5).count() == 0


def test_trace_keeps_duplicates(spark):
    _, trace = bfs(spark, parse_adjacency(lines(spark)), 1, 5, trace=True)
    first = sorted((r.node, r.parent) for r in trace.where("iteration = 1").collect())
    assert first == [(4, 2), (4, 3)]
    second = sorted((r.node, r.parent, r.distance) for r in trace.where("iteration = 2").collect())
    assert second == [(1, 4, 3), (4, 4, 3), (5, 4, 3)]
    assert sorted(r.iteration for r in trace.select("iteration").distinct().collect()) == [0, 1, 2]


def test_unreached_nodes_with_lines(spark):
    ls = lines(spark)
    reached, _ = bfs(spark, parse_adjacency(ls), 1, 10)
    got = {r.node: r.distance for r in with_unreached(reached, line_nodes(ls)).collect()}
    assert got[6] is None and got[5] == 3 and len(got) == 6


def test_source_without_line_is_distance_zero(spark):
    reached, _ = bfs(spark, parse_adjacency(lines(spark)), 99, 5)
    assert [tuple(r) for r in reached.collect()] == [(99, None, 0)]


def test_large_frontier_uses_shuffle_join_with_same_result(spark):
    edges = parse_adjacency(lines(spark))
    a = sorted(map(tuple, bfs(spark, edges, 1, 5)[0].collect()), key=str)
    b = sorted(map(tuple, bfs(spark, edges, 1, 5, broadcast_limit=0)[0].collect()), key=str)
    assert a == b


def test_against_brute_force_on_the_small_graph(spark, data_root):
    ls = read_table(spark, f"{data_root}/sf0.001", "link_lines")
    edges = [(r.src, r.dst) for r in parse_adjacency(ls).collect() if r.dst is not None]
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist, q = {1: 0}, deque([1])
    while q:
        u = q.popleft()
        if dist[u] >= 5:
            continue
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    parent = {v: min(u for u, w in edges if w == v and dist.get(u) == dist[v] - 1) for v in dist if v != 1}
    reached, _ = bfs(spark, parse_adjacency(ls), 1, 5)
    got = {r.node: (r.parent, r.distance) for r in reached.collect()}
    assert got == {v: (parent.get(v), d) for v, d in dist.items()}


def _brute(edges, source, max_hops):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    emitted, frontier, trace, dist = {source}, [source], [], {source: 0}
    for i in range(max_hops):
        if not frontier:
            break
        rows = [(i, n, f, i + 1) for f in frontier for n in adj.get(f, [])]
        trace += rows
        nxt = sorted({n for _, n, _, _ in rows} - emitted)
        for n in nxt:
            dist[n] = i + 1
        emitted |= set(nxt)
        frontier = nxt
    return trace, dist


def test_trace_unreached_and_path_against_brute_force(spark, data_root):
    from tessera.plans.graph import bfs_distances_with_unreached, bfs_trace
    tables = f"{data_root}/sf0.001"
    ls = read_table(spark, tables, "link_lines")
    edges = [(r.src, r.dst) for r in parse_adjacency(ls).collect() if r.dst is not None]
    trace, _ = _brute(edges, 1, 5)
    got = sorted(tuple(r) for r in bfs_trace(spark, tables).collect())
    assert got == sorted(trace)
    _, dist10 = _brute(edges, 1, 10)
    listed = {r.node for r in line_nodes(ls).collect()}
    rows = {r.node: r.distance for r in bfs_distances_with_unreached(spark, tables).collect()}
    assert rows == {**{n: None for n in listed}, **dist10}
    reached, _ = bfs(spark, parse_adjacency(ls), 1, 5)
    edge_set = set(edges)
    far = max((r for r in reached.collect()), key=lambda r: (r.distance, r.node))
    path = [r.node for r in path_to(spark, reached, 1, far.node).orderBy("step").collect()]
    assert len(path) == far.distance + 1 and path[0] == 1 and path[-1] == far.node
    assert all((a, b) in edge_set for a, b in zip(path, path[1:]))


def test_nearest_source_is_the_smallest_at_the_least_distance(spark):
    edges = parse_adjacency(lines(spark))
    got = {tuple(r) for r in nearest_sources(spark, edges, [3, 2, 2, 77], 5).collect()}
    assert got == {(2, 2, 0), (3, 3, 0), (77, 77, 0), (4, 2, 1), (1, 2, 2), (5, 2, 2)}
    assert {tuple(r) for r in nearest_sources(spark, edges, [1], 1).collect()} == {(1, 1, 0), (2, 1, 1), (3, 1, 1)}


def test_nearest_distance_is_the_least_over_all_searches(spark, data_root):
    tables = f"{data_root}/odd"
    least = {}
    for source in (1, 3, 64):
        for r in graph.bfs_distances(spark, tables, source).collect():
            least[r.node] = min(least.get(r.node, (99, 0)), (r.distance, source))
    assert {r.node: (r.distance, r.source) for r in graph.nearest_source(spark, tables).collect()} == least


def test_ranks_solve_their_equation(spark):
    edges = parse_adjacency(lines(spark, ["1: 2 3 3", "2: 3", "3: 3 1", "4: 9", "5:"]))
    links = {1: {2, 3}, 2: {3}, 3: {3, 1}, 4: {9}, 5: set(), 9: set()}
    want = dict.fromkeys(links, 1.0)
    for _ in range(300):
        loose = sum(want[u] for u in links if not links[u])
        want = {v: 0.15 + 0.85 * (sum(want[u] / len(links[u]) for u in links if v in links[u]) + loose / 6) for v in links}
    got = {r.node: r.rank for r in page_rank(edges).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) < 0.002 * want[v] for v in want)
    assert page_rank(edges.limit(0)).count() == 0


def test_ranks_of_many_blocks_are_stored_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pairs = {(int(a), int(b)) for a, b in zip(rng.integers(0, 300, 900), rng.integers(0, 400, 900), strict=True)} | {(500, 500), (501, 502), (502, 501)}
    edges = spark.createDataFrame([*pairs, *pairs, (600, None), (None, 601), (3, None), (None, 3), (None, None)], "src bigint, dst bigint")
    nodes = sorted({n for pair in pairs for n in pair} | {600, 601})
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for src, dst in pairs:
        moves[at[dst], at[src]] = 1
    links = moves.sum(0)
    moves = np.where(links, moves / np.maximum(links, 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15))
    made, fresh_dir = [], graph_operators.fresh_dir
    monkeypatch.setattr(graph_operators, "fresh_dir", lambda session, name: made.append(name) or fresh_dir(session, name))
    got = {r.node: r.rank for r in page_rank(edges).collect()}
    assert sorted(got) == nodes and all(abs(got[n] / want[at[n]] - 1) < 0.001 for n in nodes)
    assert made == ["links", "ranks"]


def test_a_round_sends_four_bytes_for_each_page_linked_to():
    # Pages 0 and 1 link to two pages of block 0, and page 0 to one of block 1.
    at, slots = np.array([0, 1, 1, 0]), np.array([0, 0, 1, 2])
    block = (0, ("block", np.arange(3), np.array([2, 2]), at, slots, [(0, 0, 2), (1, 2, 3)], {}))
    sent = {to: shares for to, (_, _, shares) in send_shares([block, (0, ("ranks", np.ones(3), np.array([1.0, 0.5, 9.0])))])}
    assert {to: shares.tolist() for to, shares in sent.items()} == {0: [0.75, 0.25], 1: [0.5]}
    assert sum(shares.nbytes for shares in sent.values()) == 4 * 3
