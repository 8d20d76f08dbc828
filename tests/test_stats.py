import pytest
from pyspark.sql import functions as F

from carelens.operators import stats
from carelens.sources.text_files import read_file_lines, run_sql


def test_describe_modes_and_correlations(spark):
    df = spark.createDataFrame([(1, 2.0, "a"), (2, 4.0, "b"), (3, 6.0, "b"), (3, None, None)], "x int, y double, s string")
    d = {r.column_name: r for r in stats.describe_columns(df, ["x", "y"]).collect()}
    assert d["x"].n == 4 and d["y"].n == 3 and d["y"].mean == pytest.approx(4.0)
    modes = {r.column_name: (r.mode, r.n) for r in stats.column_modes(df, ["x", "s"]).collect()}
    assert modes == {"x": ("3", 2), "s": ("b", 2)}
    r = stats.correlation_matrix(df.na.drop(), ["x", "y"]).first()
    assert r.r == pytest.approx(1.0)


def test_reshape_and_order(spark):
    df = spark.createDataFrame([("g1", "a", 1.0), ("g1", "b", 3.0), ("g2", "a", 5.0), ("g2", "a", 7.0)], "g string, k string, v double")
    wide = {r.g: (r.a, r.b) for r in stats.pivot_mean(df, ["g"], "k", "v", ["a", "b"]).collect()}
    assert wide == {"g1": (1.0, 3.0), "g2": (6.0, None)}
    assert stats.melt(spark.createDataFrame([(1, 2.0, 3.0)], "id int, p double, q double"), ["id"]).count() == 2
    top = stats.top_k(df, [F.desc("v")], 1, per=["g"]).collect()
    assert sorted((r.g, r.v) for r in top) == [("g1", 3.0), ("g2", 7.0)]
    assert stats.union_all(df, df.drop("v")).count() == 8


def test_sources(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n")
    got = read_file_lines(spark, str(tmp_path / "a.txt")).collect()
    assert [r.line for r in got] == ["x", "y"] and got[0].file_path.endswith("a.txt")
    df = spark.createDataFrame([(1,), (2,)], "n int")
    assert run_sql(spark, "SELECT sum(n) AS s FROM nums", nums=df).first().s == 3


def test_ranges_and_preceding_sums(spark):
    from pyspark.sql import functions as F
    from carelens.operators.flows import link_offsets
    from carelens.operators.ranking import ordered_prefix
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = ordered_prefix(df, ["k"], sums={"s": F.col("k")}, rows_per_range=20).collect()
    assert all(r["rank"] == r.k + 1 and r.s == r.k * (r.k + 1) // 2 for r in got) and len(got) == 1000
    edges = spark.createDataFrame([(1, "a", "x", 1.0), (1, "a", "y", 1e17), (1, "a", "z", 1.0)],
                                  "graph_id long, source string, target string, value double")
    assert {r.target: r.source_offset for r in link_offsets(edges).collect()} == {"x": 0.0, "y": 1.0, "z": 1e17}


def test_one_slot_less_than_levels(spark):
    from pyspark.ml import Pipeline
    from carelens.operators.features import FrequentLevelIndexer, one_hot
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "x")], "c string, d string")
    model = Pipeline(stages=[FrequentLevelIndexer(["c", "d"]), one_hot(["c_idx", "d_idx"])]).fit(rows)
    new = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "x"), ("unseen", "x")], "c string, d string")
    assert [r.d_idx_vec.toArray().tolist() for r in model.transform(new).collect()] == [[1], [0], [1], [1]]
    assert [r.c_idx_vec.toArray().tolist() for r in model.transform(new).collect()] == [[1, 0], [0, 1], [0, 0], [0, 0]]
