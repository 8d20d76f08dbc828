import pytest
from pyspark.sql import functions as F

from carelens.operators.trees import score_from_nodes
from carelens.plans import billing_models

NODES = "tree int, node int, feature string, threshold double, left_levels array<string>, left_node int, right_node int, probability double"


def leaf(tree, node, value):
    return tree, node, None, None, None, None, None, value


def test_walks_by_threshold_and_levels(spark):
    nodes = spark.createDataFrame([
        (0, 0, "days", 30.0, None, 1, 2, None), leaf(0, 1, 0.25), (0, 2, "kind", None, ["RES", "EMP"], 3, 4, None), leaf(0, 3, 0.75), leaf(0, 4, 0.5),
        leaf(7, 0, 1.0)], NODES)
    rows = [(1, 30.0, "RES", "x"), (2, 30.5, "RES", "x"), (3, 31.0, "RES ", "x"), (4, None, "EMP", "x"), (5, float("nan"), None, "x")]
    frame = spark.createDataFrame(rows, "id long, days double, kind string, score string")
    assert {r.id: r.score for r in score_from_nodes(frame, nodes, ["id"]).collect()} == {1: 0.625, 2: 0.875, 3: 0.75, 4: 0.875, 5: 0.75}
    assert score_from_nodes(frame.limit(0), nodes, ["id"]).collect() == []


def test_very_deep_tree(spark):
    depth = 3000
    rows = [(0, 2 * i, "x", float(i), None, 2 * i + 1, 2 * i + 2, None) for i in range(depth)]
    rows += [leaf(0, 2 * i + 1, i / depth) for i in range(depth)] + [leaf(0, 2 * depth, 1.0)]
    frame = spark.range(0, depth + 10, 100).withColumn("x", F.col("id").cast("double"))
    assert all(r.score == min(r.id / depth, 1.0) for r in score_from_nodes(frame, spark.createDataFrame(rows, NODES), ["id"]).collect())


@pytest.mark.parametrize("rows", [[], [(0, 0, "none", 1.0, None, 1, 2, None), leaf(0, 1, 0.1), leaf(0, 2, 0.2)], [(0, 0, "id", 1.0, None, 1, 2, None), leaf(0, 1, 0.1)],
                                  [leaf(0, 0, 0.1), leaf(0, 0, 0.1)], [leaf(0, 1, 0.1)]])
def test_broken_tables_are_errors(spark, rows):
    with pytest.raises(ValueError):
        score_from_nodes(spark.range(2), spark.createDataFrame(rows, NODES), ["id"])


def test_forest_export(spark, sf001):
    nodes = billing_models.billing_forest_export_tables(spark, sf001).collect()
    by_key = {(r.tree, r.node): r for r in nodes}
    assert len(by_key) == len(nodes) and len({r.tree for r in nodes}) == 40
    children = [(r.tree, c) for r in nodes if r.feature for c in (r.left_node, r.right_node)]
    assert sorted(children) == sorted(k for k in by_key if k[1] != 0)
    for r in nodes:
        assert (r.probability is None) == (r.feature is not None)
        assert r.feature is None or (r.threshold is None) != (r.left_levels is None)
    depth = lambda t, n: 0 if by_key[t, n].feature is None else 1 + max(depth(t, by_key[t, n].left_node), depth(t, by_key[t, n].right_node))
    assert max(depth(t, 0) for t in range(40)) <= 8


def test_perceptron_metrics(spark, sf001):
    r = billing_models.billing_perceptron_metrics(spark, sf001).first()
    assert r.n_rows == r.tp + r.fp + r.tn + r.fn > 0
    assert r.accuracy == r.weighted_recall == pytest.approx((r.tp + r.tn) / r.n_rows)
    assert 0.5 < r.weighted_precision <= 1
