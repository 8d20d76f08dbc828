"""Feature and statistics jobs over billing calls: category indexes, buckets,
scaling, principal components of demographics, feature domains, summaries,
correlations, class weights, splits and scoring from a coefficient table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import logistic, parse_decimal
from carelens.operators.features import DAY_SPLITS, MONEY_SPLITS, feature_domains
from carelens.operators.prep import split_rows
from carelens.operators.trees import score_from_nodes
from carelens.plans.billing_frame import (CALL_FEATURES_SQL, CATEGORY_COLUMNS, DAY_COLUMNS,
                                          DEMOGRAPHIC_COLUMNS, MONEY_COLUMNS, billing_model_frame, call_features,
                                          distinct_calls)
from carelens.sources.tables import read_table

SUMMARY_COLUMNS = ["currentbalance", "previousdueamount", "previouspaymentamount", "delinq_days",
                   "past_due_diff", "nonpaydiscoii", "billing"]
CORRELATION_COLUMNS = ["currentbalance", "previousdueamount", "previouspaymentamount", "delinq_days",
                       "past_due_diff", "nonpaydiscoii", "p_billing", "billing"]
DOMAIN_COLUMNS = ["currentbalance", "previousdueamount", "previouspaymentamount", "nonpaydiscoii", "delinq_days"]


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filled row per distinct call (the frame without demographics)."""
    return call_features(read_table(spark, data_dir, "ivr_calls"))


def _long(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value",
          keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value))
                                                for c in cols])).alias("_kv")).select(*keep, "_kv.*")


def category_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each category column ordered by call count (desc), ties by value; 0-based index."""
    counts = (_long(calls(spark, data_dir), CATEGORY_COLUMNS, value="level")
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")))
    idx = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), "level")) - 1
    return counts.select("column_name", "level", idx.cast("int").alias("idx"), "n")


def bucket_of(c: Column, splits: Sequence[float]) -> Column:
    """0-based left-closed bucket of ``splits`` (infinite ends included)."""
    b = F.lit(0)
    for s in splits[1:-1]:
        b = b + F.when(c >= F.lit(s), 1).otherwise(0)
    return b.cast("int")


def balance_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    df = calls(spark, data_dir)
    return df.select("call_id", *[bucket_of(F.col(c), MONEY_SPLITS).alias(f"{c}_bucket") for c in MONEY_COLUMNS],
                     *[bucket_of(F.col(c), DAY_SPLITS).alias(f"{c}_bucket") for c in DAY_COLUMNS])


def standardized_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each money and day column divided by its sample standard deviation, not centred."""
    df = calls(spark, data_dir)
    cols = MONEY_COLUMNS + DAY_COLUMNS
    sd = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    out = []
    for c in cols:
        s = sd[c]
        out.append((F.col(c) / F.lit(s) if s else F.lit(0.0)).cast("double").alias(f"{c}_scaled"))
    return df.select("call_id", *out)


def demographic_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """First k principal components of the standardised zip demographics.

    The 10 x 10 covariance comes from one distributed aggregate of sums and
    cross products; its eigenvectors are found on the driver and applied to
    every row as column expressions.
    """
    measures = DEMOGRAPHIC_COLUMNS
    demo = read_table(spark, data_dir, "zip_demographics").select(
        "zip_code", *[F.col(c).cast("double").alias(c) for c in measures]).na.drop(subset=measures).distinct()
    stats = demo.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in measures],
                     *[F.stddev_samp(c).alias(f"s_{c}") for c in measures]).first()
    z = demo.select("zip_code", *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(c)
                                  for c in measures])
    p = len(measures)
    cross = z.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(measures)
                    for j, b in enumerate(measures) if j >= i]).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = cross[f"{i}_{j}"] / (stats["n"] - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for j in order:
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    pcs = []
    for j, v in enumerate(comps):
        expr = F.lit(0.0)
        for c, w in zip(measures, v):
            expr = expr + F.col(c) * F.lit(float(w))
        pcs.append(expr.alias(f"pc{j + 1}"))
    return z.select("zip_code", *pcs)


def feature_domain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges learned on training calls (call_id mod 5 != 0), statuses for every call and feature."""
    raw = distinct_calls(read_table(spark, data_dir, "ivr_calls"))
    df = raw.select("call_id", *[F.col(c).cast("double").alias(c) for c in DOMAIN_COLUMNS[:4]],
                    parse_decimal("delinq_days").alias("delinq_days"))
    return feature_domains(df.where(F.col("call_id") % 5 != 0), df, "call_id", DOMAIN_COLUMNS)


def call_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _long(calls(spark, data_dir), SUMMARY_COLUMNS).withColumn("value", F.col("value").cast("double"))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair, NULL when a column is constant; one pass."""
    df = calls(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in CORRELATION_COLUMNS])
    pairs = [(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:]]
    agg = df.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}`").alias("r"))
                               for a, b in pairs])).alias("p")
    out = agg.select(rows).select("p.*")
    return out.select("a", "b", F.when(~F.isnan("r"), F.col("r")).alias("r"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_calls(read_table(spark, data_dir, "ivr_calls"))
    counts = df.groupBy("billing").agg(F.count(F.lit(1)).alias("n_class"))
    w = Window.partitionBy()
    return counts.select("billing", "n_class", (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"))


def call_train_test_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    df = distinct_calls(read_table(spark, data_dir, "ivr_calls")).select("call_id")
    return split_rows(df, list(weights), "call_id", seed, ["train", "test"])


def score_calls_from_nodes(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    """Scores each billing call from a table of tree nodes; a call with two demographic rows gets their mean score."""
    return score_from_nodes(billing_model_frame(spark, data_dir), nodes, ["call_id"]).groupBy("call_id").agg(F.avg("score").alias("score"))


def score_from_table(frame: DataFrame, coefficients: DataFrame, key: str = "call_id") -> DataFrame:
    """Logistic score from a (feature, coefficient) table; 'intercept' is the constant term.

    A feature missing from the frame is an error. The others are at most as
    many as the frame's columns and are applied as literals, so scoring is one
    projection; repeated features add up.
    """
    unknown = coefficients.where(~F.col("feature").isin("intercept", *frame.columns)).first()
    if unknown:
        raise ValueError(f"feature {unknown['feature']!r} is not a column of the frame")
    terms = coefficients.groupBy("feature").agg(F.sum("coefficient").alias("coefficient")).orderBy("feature").collect()
    margin = F.lit(0.0)
    for t in terms:
        if t["feature"] == "intercept":
            margin = margin + F.lit(float(t["coefficient"]))
        else:
            margin = margin + F.lit(float(t["coefficient"])) * F.col(t["feature"])
    return frame.select(key, logistic(margin).alias("score"))


# Reference SQL (DuckDB over the raw tables).
_CATS = ", ".join(CATEGORY_COLUMNS)
CATEGORY_INDEX_MAP_SQL = f"""
WITH l AS (UNPIVOT (SELECT {_CATS} FROM {CALL_FEATURES_SQL}) ON {_CATS} INTO NAME column_name VALUE level),
n AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS INTEGER) AS idx, n
FROM n"""


def _bucket_sql(c: str, splits) -> str:
    return "CAST(" + " + ".join(f"CASE WHEN {c} >= {s} THEN 1 ELSE 0 END" for s in splits[1:-1]) + f" AS INTEGER) AS {c}_bucket"


BALANCE_DAY_BUCKETS_SQL = ("SELECT call_id, " + ", ".join(_bucket_sql(c, MONEY_SPLITS) for c in MONEY_COLUMNS) + ", "
                           + ", ".join(_bucket_sql(c, DAY_SPLITS) for c in DAY_COLUMNS) + f" FROM {CALL_FEATURES_SQL}")

STANDARDIZED_NUMERICS_SQL = (
    f"WITH c AS {CALL_FEATURES_SQL}, s AS (SELECT "
    + ", ".join(f"stddev_samp({x}) AS {x}" for x in MONEY_COLUMNS + DAY_COLUMNS) + " FROM c) SELECT call_id, "
    + ", ".join(f"CASE WHEN s.{x} IS NULL OR s.{x} = 0 THEN 0.0 ELSE c.{x} / s.{x} END AS {x}_scaled"
                for x in MONEY_COLUMNS + DAY_COLUMNS) + " FROM c, s")

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
FEATURE_DOMAIN_FLAGS_SQL = f"""
WITH r AS (SELECT call_id, CAST(currentbalance AS DOUBLE) AS currentbalance, CAST(previousdueamount AS DOUBLE) AS previousdueamount,
                  CAST(previouspaymentamount AS DOUBLE) AS previouspaymentamount, CAST(nonpaydiscoii AS DOUBLE) AS nonpaydiscoii,
                  CASE WHEN regexp_matches(trim(delinq_days), {_NUM}) THEN TRY_CAST(trim(delinq_days) AS DOUBLE) END AS delinq_days
           FROM ivr_calls QUALIFY row_number() OVER (PARTITION BY call_id) = 1),
l AS (SELECT call_id, 'currentbalance' AS feature, currentbalance AS v FROM r
      UNION ALL SELECT call_id, 'previousdueamount', previousdueamount FROM r
      UNION ALL SELECT call_id, 'previouspaymentamount', previouspaymentamount FROM r
      UNION ALL SELECT call_id, 'nonpaydiscoii', nonpaydiscoii FROM r
      UNION ALL SELECT call_id, 'delinq_days', delinq_days FROM r),
d AS (SELECT feature, min(v) FILTER (WHERE NOT isnan(v)) AS lo, max(v) FILTER (WHERE NOT isnan(v)) AS hi
      FROM l WHERE call_id % 5 <> 0 GROUP BY feature)
SELECT call_id, l.feature, CASE WHEN v IS NULL OR isnan(v) THEN 'missing' WHEN v < lo THEN 'below'
                                WHEN v > hi THEN 'above' ELSE 'ok' END AS status
FROM l JOIN d USING (feature)"""

CALL_NUMERIC_SUMMARY_SQL = f"""
WITH l AS (UNPIVOT (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in SUMMARY_COLUMNS)} FROM {CALL_FEATURES_SQL})
           ON {", ".join(SUMMARY_COLUMNS)} INTO NAME column_name VALUE v)
SELECT column_name, count(*) AS n, avg(v) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, max(v) AS max FROM l GROUP BY column_name"""

NUMERIC_CORRELATIONS_SQL = f"WITH c AS {CALL_FEATURES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL "
    f"ELSE corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM c"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])

BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT billing FROM ivr_calls QUALIFY row_number() OVER (PARTITION BY call_id) = 1),
k AS (SELECT billing, count(*) AS n_class FROM c GROUP BY billing)
SELECT billing, n_class, (SELECT count(*) FROM c) / ((SELECT count(*) FROM k) * n_class) AS weight FROM k"""

CALL_TRAIN_TEST_SPLIT_SQL = """
WITH c AS (SELECT DISTINCT call_id FROM ivr_calls)
SELECT call_id, CASE WHEN ('0x' || substr(md5('split42:' || CAST(call_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
                     THEN 'train' ELSE 'test' END AS part FROM c"""

SCORE_FROM_COEFFICIENTS_SQL = ("SELECT call_id, 1 / (1 + exp(-(-1.5 + 0.04 * delinq_days + 0.6 * p_billing"
                               f" + 0.004 * currentbalance))) AS score FROM {CALL_FEATURES_SQL}")
