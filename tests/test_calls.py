import pytest
from carelens.plans import calls
from tests.oracle import assert_same, duck

CASES = [
    (calls.call_records_parsed, calls.CALL_RECORDS_PARSED_SQL),
    (calls.call_node_flags, calls.CALL_NODE_FLAGS_SQL),
    (calls.calls_merged, calls.CALLS_MERGED_SQL),
    (calls.call_archive_features, calls.CALL_ARCHIVE_FEATURES_SQL),
    (calls.call_toggle_dummies, calls.CALL_TOGGLE_DUMMIES_SQL),
    (calls.call_toggle_modes, calls.CALL_TOGGLE_MODES_SQL),
    (calls.hidden_unit_bounds, calls.HIDDEN_UNIT_BOUNDS_SQL),
    (calls.sparse_indicator_prune, calls.SPARSE_INDICATOR_PRUNE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def test_stream_merge_equals_batch_out_of_order(spark, sf01, tmp_path):
    import glob
    import shutil
    from carelens.streaming.call_stream import run_merge
    members = calls.members(spark, sf01)
    # Later archives land first, and some members land twice.
    late = members.where("archive >= '/share/txl/20260401'")
    early = members.where("archive < '/share/txl/20260401'")
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(df, name):
        df.coalesce(1).write.parquet(str(tmp_path / "stage" / name))
        shutil.copy(glob.glob(str(tmp_path / "stage" / name / "part-*.parquet"))[0], str(landing / f"{name}.parquet"))

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(late, "a")
    run_merge(spark, str(landing), calls.node_codes(spark, sf01), out, ckpt, file_glob="*.parquet")
    land(early, "b")
    land(late.limit(30), "c")
    got = run_merge(spark, str(landing), calls.node_codes(spark, sf01), out, ckpt, file_glob="*.parquet",
                    max_files_per_trigger=1)
    assert_same(got, calls.calls_merged(spark, sf01).toPandas())


def test_levels_that_differ_in_case_keep_their_own_columns(spark):
    rows = [("c1", 1, 0, {"k": "ON"}), ("c2", 0, 0, {"k": "On"}), ("c3", 0, 1, {})]
    features = spark.createDataFrame(rows, "call_id string, tier1 int, sales_flag int, toggles map<string,string>")
    table = calls.feature_table(features)
    assert table.columns == ["tier1", "sales_flag", "k_ON", "k_On_2"]
    assert sorted(map(tuple, table.collect())) == [(0, 0, 0, 1), (0, 1, 0, 0), (1, 0, 1, 0)]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("call_archive_members", "node_codes"):
        calls.read_table(spark, sf001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(calls.call_archive_stream_merge(spark, str(tmp_path)), calls.calls_merged(spark, sf001).toPandas())


def test_toggle_optimizer_enumerates_or_searches(spark, sf001):
    from carelens.plans.call_models import call_toggle_optimizer
    every = call_toggle_optimizer(spark, sf001).collect()
    some = call_toggle_optimizer(spark, sf001, max_enumerated=0, population=20, generations=2).collect()
    modes = {r.toggle_key: r.mode_value for r in calls.call_toggle_modes(spark, sf001).collect()}
    for rows in (every, some):
        assert {r.toggle_key: r.modal_value for r in rows} == modes
        assert all(1 >= r.best_probability >= r.modal_probability >= 0 for r in rows)
    assert every[0].best_probability >= some[0].best_probability - 1e-9
