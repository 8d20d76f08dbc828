from collections import defaultdict

import pytest

from carelens.operators import flows as fl
from carelens.plans import flows
from tests.oracle import assert_same, duck

CASES = [
    (flows.flow_edges_clean, flows.FLOW_EDGES_CLEAN_SQL),
    (flows.flow_node_table, flows.FLOW_NODE_TABLE_SQL),
    (flows.flow_imbalance, flows.FLOW_IMBALANCE_SQL),
    (flows.flow_self_loops, flows.FLOW_SELF_LOOPS_SQL),
    (flows.flow_undirected_pairs, flows.FLOW_UNDIRECTED_PAIRS_SQL),
    (flows.flow_adjacency, flows.FLOW_ADJACENCY_SQL),
    (flows.flow_link_offsets, flows.FLOW_LINK_OFFSETS_SQL),
    (flows.flow_bipartite, flows.FLOW_BIPARTITE_SQL),
    (flows.stage_flow_edges, flows.STAGE_FLOW_EDGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def _edges(spark, rows):
    return spark.createDataFrame(rows, "graph_id long, source string, target string, value double")


def test_layers_example_and_cycles(spark):
    rows = [(1, "a", "b", 1.0), (1, "a", "c", 1.0), (1, "b", "d", 2.0), (1, "b", "e", 3.0),
            (2, "x", "y", 1.0), (2, "y", "x", 1.0), (3, "p", "p", 1.0), (4, "m", "n", None)]
    got = {(r.graph_id, r.node): (r.layer, r.status) for r in fl.node_layers(_edges(spark, rows)).collect()}
    assert got[(1, "a")] == (0, "ok") and got[(1, "b")] == (1, "ok")
    assert {got[(1, n)] for n in "cde"} == {(2, "ok")}
    assert got[(2, "x")] == (None, "cycle") and got[(3, "p")] == (None, "cycle")
    assert got[(4, "m")] == (0, "ok") and got[(4, "n")] == (1, "ok")


def _brute_layers(edges):
    by_graph = defaultdict(list)
    for g, s, t, _ in edges:
        by_graph[g].append((s, t))
    out = {}
    for g, es in by_graph.items():
        nodes = {n for e in es for n in e}
        preds = defaultdict(set)
        succ = defaultdict(set)
        for s, t in es:
            preds[t].add(s)
            succ[s].add(t)
        depth, changed = {}, True
        while changed:
            changed = False
            for n in nodes:
                if n not in depth and all(p in depth for p in preds[n]):
                    depth[n] = max((depth[p] + 1 for p in preds[n]), default=0)
                    changed = True
        if len(depth) < len(nodes):
            out.update({(g, n): (None, "cycle") for n in nodes})
        else:
            top = max(depth.values())
            out.update({(g, n): (top if not succ[n] else depth[n], "ok") for n in nodes})
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_layers_match_brute_force(spark, request, folder):
    edges = flows.clean(spark, request.getfixturevalue(folder))
    want = _brute_layers([tuple(r) for r in edges.collect()])
    got = {(r.graph_id, r.node): (r.layer, r.status) for r in fl.node_layers(edges).collect()}
    assert got == want


def test_rollup_example(spark):
    rows = [(1, "a", "b", None), (1, "a", "c", 1.0), (1, "b", "d", 2.0), (1, "b", "e", 3.0),
            (2, "a", "b", 1.0), (2, "c", "b", 1.0), (3, "x", "x", 1.0)]
    got = {(r.graph_id, r.source, r.target): r.rolled_value for r in fl.roll_up_weights(_edges(spark, rows)).collect()}
    assert got == {(1, "a", "b"): 5.0, (1, "a", "c"): 1.0, (1, "b", "d"): 2.0, (1, "b", "e"): 3.0}


def test_rollup_flows_balance(spark, sf01):
    edges = flows.clean(spark, sf01)
    rolled = fl.roll_up_weights(edges)
    into = {(r.graph_id, r.target): r.rolled_value for r in rolled.collect()}
    out_sum = defaultdict(float)
    for r in rolled.collect():
        out_sum[(r.graph_id, r.source)] += r.rolled_value
    for key, total in out_sum.items():
        if key in into:
            assert into[key] == pytest.approx(total)


def test_node_link_and_matrix_readers(spark, tmp_path):
    docs = tmp_path / "docs.json"
    docs.write_text('{"graph_id": 7, "nodes": [{"name": "a"}, {"name": "b.c"}], '
                    '"links": [{"source": 0, "target": 1, "value": null}, {"source": 1, "target": 0, "value": 2.5}]}\n')
    got = sorted(tuple(r) for r in flows.node_link_edges(spark, str(docs)).collect())
    assert got == [(7, "a", "b.c", None), (7, "b.c", "a", 2.5)]
    wide = spark.createDataFrame([(7, "x", "1,200", "-"), (7, "y", "0", " 3 ")], "graph_id long, target string, `a.b` string, c string")
    got = sorted(tuple(r) for r in flows.matrix_edges(wide).collect())
    assert got == [(7, "a b", "x", 1200.0), (7, "c", "y", 3.0)]


def test_chain_of_ten_thousand_nodes(spark):
    n = 10_000
    rows = [(1, f"n{i}", f"n{i + 1}", 2.0) for i in range(n)] + [(1, "n0", "leaf", 3.0), (2, "a", "b", 1.0), (2, "b", "c", 1.0), (2, "c", "b", 1.0), (2, "c", "d", 1.0)]
    edges = _edges(spark, rows)
    layers = {(r.graph_id, r.node): r.layer for r in fl.node_layers(edges).collect()}
    assert layers == {(1, f"n{i}"): i for i in range(n + 1)} | {(1, "leaf"): n} | {(2, x): None for x in "abcd"}
    rolled = {(r.source, r.target): r.rolled_value for r in fl.roll_up_weights(edges).collect()}
    assert rolled == {(f"n{i}", f"n{i + 1}"): 2.0 for i in range(n)} | {("n0", "leaf"): 3.0}


@pytest.mark.parametrize("layered", [fl.node_layers, fl.roll_up_weights])
def test_rounds_follow_the_largest_graph_not_their_number(spark, monkeypatch, layered):
    """Circles never end, so they take every round that is allowed."""
    made, checkpointed = [], fl._checkpointed
    monkeypatch.setattr(fl, "_checkpointed", lambda df: made.append(df) or checkpointed(df))
    counts = []
    for n in (1, 300):
        made.clear()
        layered(_edges(spark, [(g, *link, 1.0) for g in range(n) for link in ("ab", "ba")])).collect()
        counts.append(len(made))
    assert counts[0] == counts[1]
