"""Evaluation jobs over a fixed formula score for billing calls.

The score is a known logistic formula of three call columns, so every
evaluation measure has an exact expected value. These jobs exercise the
evaluation operators (gains, confusion, ratios, ROC, AUC, overfit gap) on the
full call table without any model fitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import logistic
from carelens.operators import evaluation as ev
from carelens.plans.billing_frame import CALL_FEATURES_SQL, call_features
from carelens.sources.tables import read_table

# Coefficients of the fixed score: intercept, then one weight per call column.
FIXED_INTERCEPT = -1.5
FIXED_WEIGHTS = {"delinq_days": 0.04, "p_billing": 0.6, "currentbalance": 0.004}


def fixed_score() -> Column:
    margin = F.lit(FIXED_INTERCEPT)
    for c, w in FIXED_WEIGHTS.items():
        margin = margin + F.lit(w) * F.col(c)
    return logistic(margin)


def scored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct call: call_id, billing, accounttype and the fixed score s."""
    calls = call_features(read_table(spark, data_dir, "ivr_calls"))
    return calls.select("call_id", "billing", "accounttype", fixed_score().alias("s"))


def fixed_score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.gains_table(scored_calls(spark, data_dir), "s", "billing", "call_id", 20)


def fixed_score_binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.binary_metrics(scored_calls(spark, data_dir), "billing", "s", threshold)


def training_mean_threshold(scored: DataFrame) -> float:
    """The alternative threshold: mean label over training calls (call_id mod 5 != 0)."""
    return scored.where(F.col("call_id") % 5 != 0).agg(F.avg("billing")).first()[0]


def fixed_score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_calls(spark, data_dir).withColumn("pred", ev.classify_at("s", 0.5))
    return ev.confusion_matrix(scored, "billing", "pred")


def fixed_score_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_calls(spark, data_dir).withColumn("pred", ev.classify_at("s", 0.5))
    return ev.class_metrics(scored, "billing", "pred")


def fixed_score_overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_calls(spark, data_dir).select(
        "billing", ev.classify_at("s", 0.5).alias("pred"),
        F.when(F.col("call_id") % 5 != 0, "train").otherwise("valid").alias("split"))
    return ev.overfit_gap(scored, "split", "billing", "pred")


def fixed_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_calls(spark, data_dir)
    overall = ev.roc_auc(scored, "billing", "s").select(
        F.lit(None).cast("string").alias("accounttype"), "n_pos", "n_neg", "auc")
    per_type = ev.roc_auc(scored, "billing", "s", by=["accounttype"])
    return overall.unionByName(per_type)


def fixed_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(scored_calls(spark, data_dir), "billing", "s", 100)


# Reference SQL (DuckDB over the raw tables).
_SCORED = ("(SELECT call_id, billing, accounttype, 1 / (1 + exp(-(-1.5 + 0.04 * delinq_days"
           " + 0.6 * p_billing + 0.004 * currentbalance))) AS s FROM " + CALL_FEATURES_SQL + ")")

FIXED_SCORE_GAINS_SQL = f"""
WITH r AS (SELECT s, billing, ntile(20) OVER (ORDER BY s, call_id) AS decile FROM {_SCORED})
SELECT CAST(decile AS INTEGER) AS decile, CAST(sum(billing) AS BIGINT) AS n_act,
       count(*) AS n_records, min(s) AS "minProb" FROM r GROUP BY decile
"""

FIXED_SCORE_BINARY_METRICS_SQL = f"""
WITH c AS (
  SELECT count_if(billing = 1 AND s > 0.5) AS tp, count_if(billing = 0 AND s > 0.5) AS fp,
         count_if(billing = 0 AND NOT s > 0.5) AS tn, count_if(billing = 1 AND NOT s > 0.5) AS fn,
         sum((s - billing) * (s - billing)) AS sse, count(*) AS n FROM {_SCORED}),
m AS (SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec,
             CASE WHEN n > 0 THEN (tp + tn) / n END AS acc FROM c)
SELECT 0.5::DOUBLE AS threshold, tp, fp, tn, fn, sqrt(sse) AS root_sse, sqrt(sse / n) AS rmse,
       recall, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity, prec AS "precision",
       acc AS accuracy, 1 - acc AS error_rate,
       CASE WHEN prec + recall > 0 THEN 2 * prec * recall / (prec + recall) END AS f_score FROM m
"""

FIXED_SCORE_CONFUSION_SQL = f"""
WITH p AS (SELECT billing AS actual, CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS predicted FROM {_SCORED}),
g AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)),
c AS (SELECT g.actual, g.predicted, count(p.actual) AS n FROM g LEFT JOIN p
      ON g.actual = p.actual AND g.predicted = p.predicted GROUP BY g.actual, g.predicted)
SELECT CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, n,
       n / NULLIF(sum(n) OVER (PARTITION BY actual), 0) AS share FROM c
"""

FIXED_SCORE_CLASS_METRICS_SQL = f"""
WITH p AS (SELECT billing AS a, CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS p FROM {_SCORED}),
k AS (SELECT a AS c FROM p UNION SELECT p FROM p),
per AS (SELECT c, (SELECT count(*) FROM p WHERE a = c) AS support,
               (SELECT count(*) FROM p WHERE p.p = c) AS npred,
               (SELECT count(*) FROM p WHERE a = c AND p.p = c) AS tp FROM k),
r AS (SELECT support, tp, CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS pr,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc FROM per)
SELECT sum(tp) / sum(support) AS accuracy, sum(pr * support) / sum(support) AS weighted_precision,
       sum(rc * support) / sum(support) AS weighted_recall,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * support) / sum(support) AS weighted_f1
FROM r
"""

FIXED_SCORE_OVERFIT_GAP_SQL = f"""
WITH p AS (SELECT CASE WHEN call_id % 5 <> 0 THEN 'train' ELSE 'valid' END AS split,
                  CASE WHEN (CASE WHEN s > 0.5 THEN 1 ELSE 0 END) = billing THEN 1.0 ELSE 0.0 END AS hit
           FROM {_SCORED}),
a AS (SELECT avg(hit) FILTER (WHERE split = 'train') AS train_accuracy,
             avg(hit) FILTER (WHERE split = 'valid') AS valid_accuracy FROM p)
SELECT train_accuracy, valid_accuracy, abs(train_accuracy - valid_accuracy) AS gap FROM a
"""

FIXED_SCORE_ROC_AUC_SQL = f"""
WITH sc AS (SELECT accounttype, s, billing FROM {_SCORED}),
grp AS (SELECT NULL::VARCHAR AS accounttype, s, billing FROM sc UNION ALL SELECT accounttype, s, billing FROM sc),
per AS (SELECT accounttype, s, count_if(billing = 1) AS pos, count_if(billing = 0) AS neg
        FROM grp GROUP BY ALL),
run AS (SELECT *, sum(neg) OVER (PARTITION BY accounttype ORDER BY s
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg FROM per),
agg AS (SELECT accounttype, sum(pos) AS n_pos, sum(neg) AS n_neg,
               sum(pos * (cneg - neg + 0.5 * neg)) AS c FROM run GROUP BY ALL)
SELECT accounttype, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN c / (n_pos * n_neg) END AS auc FROM agg
"""

FIXED_SCORE_ROC_CURVE_SQL = f"""
WITH t AS (SELECT b / 100.0 AS threshold FROM range(100) r(b)),
sc AS (SELECT s, billing FROM {_SCORED}),
tot AS (SELECT count_if(billing = 1) AS p, count_if(billing = 0) AS n FROM sc)
SELECT t.threshold,
       CASE WHEN tot.n > 0 THEN (SELECT count_if(billing = 0 AND s >= t.threshold) FROM sc) / tot.n END AS fpr,
       CASE WHEN tot.p > 0 THEN (SELECT count_if(billing = 1 AND s >= t.threshold) FROM sc) / tot.p END AS tpr
FROM t, tot
"""
