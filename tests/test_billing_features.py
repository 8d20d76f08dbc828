import numpy as np
import pyarrow.parquet as pq
import pytest

from carelens.plans import billing_features as bf
from tests.oracle import assert_same, duck

CASES = [
    (bf.category_index_map, bf.CATEGORY_INDEX_MAP_SQL),
    (bf.balance_day_buckets, bf.BALANCE_DAY_BUCKETS_SQL),
    (bf.standardized_numerics, bf.STANDARDIZED_NUMERICS_SQL),
    (bf.feature_domain_flags, bf.FEATURE_DOMAIN_FLAGS_SQL),
    (bf.call_numeric_summary, bf.CALL_NUMERIC_SUMMARY_SQL),
    (bf.numeric_correlations, bf.NUMERIC_CORRELATIONS_SQL),
    (bf.balanced_class_weights, bf.BALANCED_CLASS_WEIGHTS_SQL),
    (bf.call_train_test_split, bf.CALL_TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def test_score_from_table(spark, sf01):
    coefs = spark.createDataFrame([("intercept", -1.5), ("delinq_days", 0.04), ("p_billing", 0.6),
                                   ("currentbalance", 0.004)], "feature string, coefficient double")
    assert_same(bf.score_from_table(bf.calls(spark, sf01), coefs), duck(sf01, bf.SCORE_FROM_COEFFICIENTS_SQL))
    bad = spark.createDataFrame([("no_such_column", 1.0)], "feature string, coefficient double")
    with pytest.raises(ValueError):
        bf.score_from_table(bf.calls(spark, sf01), bad)


def test_bucket_examples(spark):
    from pyspark.sql import functions as F
    from carelens.operators.features import MONEY_SPLITS
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (250.0,)], "v double")
    got = [r[0] for r in df.select(bf.bucket_of(F.col("v"), MONEY_SPLITS)).collect()]
    assert got == [0, 1, 2, 7]


def test_components_match_numpy(spark, sf01):
    got = bf.demographic_components(spark, sf01).toPandas()
    t = pq.read_table(f"{sf01}/zip_demographics.parquet").to_pandas().dropna(subset=bf.DEMOGRAPHIC_COLUMNS)
    t = t.drop_duplicates()
    x = t[bf.DEMOGRAPHIC_COLUMNS].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    assert len(got) == len(t)
    for j, col in enumerate(order):
        v = vecs[:, col]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        want = np.sort(z @ v)
        np.testing.assert_allclose(np.sort(got[f"pc{j + 1}"].to_numpy()), want, atol=1e-8)
    assert abs(got["pc1"].mean()) < 1e-9 and got["pc1"].var() >= got["pc2"].var() >= got["pc3"].var()


def test_split_share_and_stability(spark, sf01):
    a = {r.call_id: r.part for r in bf.call_train_test_split(spark, sf01).collect()}
    b = {r.call_id: r.part for r in bf.call_train_test_split(spark, sf01).repartition(7).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "train" for v in a.values()) / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5 + 1 / n
