"""Tier-one resolution models for IVR calls: the model table, a lasso hinge
classifier, a tanh network, a calibrated polynomial-kernel SVM and the search
for the toggle settings a fitted model scores highest."""

from __future__ import annotations

import itertools
import math
import operator

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import calls as cl
from carelens.operators import evaluation as ev
from carelens.operators.genetic import Gene, evolve
from carelens.operators.kernels import fit_l1_hinge, fit_linear_svm, fit_nystroem, margin, platt_probability, platt_scaling
from carelens.operators.network import fit_tanh_network, network_output
from carelens.operators.models import sized
from carelens.operators.prep import split_rows
from carelens.plans.calls import call_features, calls_merged

# Polynomial kernel settings of the calibrated tier-one classifier.
POLY_C = 10 ** 1.21
POLY_GAMMA = 10 ** -1.71


def model_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Calls with label tier1 and a feature vector: sales_flag then one 0/1 slot per toggle level.

    The vectors are sparse, so their size follows a call's own toggles.
    Returns the table and the level list (key, value) in slot order.
    """
    calls = call_features(spark, data_dir)
    levels = sorted((r.key, r.value) for r in cl.toggle_levels(calls).collect())
    name = F.transform(F.map_entries("toggles"), lambda t: F.concat_ws("\x00", t["key"], t["value"]))
    table = calls.select("call_id", "tier1", F.col("tier1").cast("double").alias("label"), "sales_flag", name.alias("names"))
    parts = ["sales_flag"]
    if levels:
        flags = CountVectorizerModel.from_vocabulary(["\x00".join(level) for level in levels], "names", "flags", binary=True)
        table, parts = flags.transform(table), ["sales_flag", "flags"]
    table = VectorAssembler(inputCols=parts, outputCol="features").transform(table)
    return sized(table.select("call_id", "tier1", "label", "features")), levels


def _split(df: DataFrame, weights, seed: int, names=("train", "test")):
    parts = split_rows(df, list(weights), "call_id", seed, list(names))
    return [parts.where(F.col("part") == n).drop("part") for n in names]


def _dot(weights: np.ndarray) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(F.col("features"))
    terms = [F.get(arr, i) * F.lit(float(w)) for i, w in enumerate(weights) if w != 0.0]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def call_tier1_linear_svm(spark: SparkSession, data_dir: str, reg: float = 1e-4, iterations: int = 100,
                          seed: int = 42) -> DataFrame:
    """Lasso-penalised hinge classifier without intercept on a 2/3 : 1/3 split; held-out error rate."""
    table, _ = model_table(spark, data_dir)
    train, test = _split(table, [2.0, 1.0], seed)
    w = fit_l1_hinge(train, "features", "tier1", reg, iterations)
    pred = test.select("tier1", F.when(_dot(w) > 0, 1).otherwise(0).alias("pred"))
    n_train = train.count()
    agg = pred.agg(F.count(F.lit(1)).alias("n"), ev.error_rate(pred, "tier1", "pred").alias("e")).first()
    return spark.createDataFrame([(n_train, agg.n, agg.e)], "n_train bigint, n_test bigint, error_rate double")


def call_tier1_tanh_network(spark: SparkSession, data_dir: str, hidden: int = 5, epochs: int = 1000,
                            rate: float = 0.5, momentum: float = 0.1, seed: int = 42) -> DataFrame:
    """One-hidden-layer tanh network on an 80/20 split; held-out confusion counts and error measures."""
    table, _ = model_table(spark, data_dir)
    train, test = _split(table, [0.8, 0.2], seed)
    weights, _ = fit_tanh_network(train, "features", "tier1", (hidden,), epochs, rate, momentum, seed)
    out = network_output(test, "features", weights)
    m = ev.binary_metrics(out, "tier1", "output", 0.5, include_threshold=False)
    return m.select("tp", "fp", "tn", "fn", "root_sse", "rmse", "recall", "specificity", "precision", "accuracy",
                    "f_score")


def fit_calibrated_poly_svm(table: DataFrame, seed: int = 42, landmarks: int = 500):
    """Polynomial-kernel SVM on 80% of the rows; Platt scaling on the margins of the other 20%."""
    fit_rows, calib_rows = _split(table, [0.8, 0.2], seed + 1, ("fit", "calib"))
    fit_rows = fit_rows.persist()
    ny = fit_nystroem(fit_rows, "features", "poly", POLY_GAMMA, degree=2, coef0=0.0, landmarks=landmarks, seed=seed)
    kfit = ny.transform(fit_rows).persist()
    svm = fit_linear_svm(kfit, "kfeatures", "label", POLY_C)
    calib = margin(svm, ny.transform(calib_rows))
    platt = platt_scaling(calib, "margin", "tier1")
    kfit.unpersist()
    fit_rows.unpersist()
    return ny, svm, platt


def call_tier1_kernel_svm_calibrated(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out calls scored by the calibrated polynomial-kernel SVM: margin and probability."""
    table, _ = model_table(spark, data_dir)
    train, test = _split(table, [0.8, 0.2], seed)
    ny, svm, platt = fit_calibrated_poly_svm(train, seed)
    scored = margin(svm, ny.transform(test))
    return scored.select("call_id", "tier1", "margin", platt_probability(platt, "margin").alias("probability"))


def call_toggle_optimizer(spark: SparkSession, data_dir: str, seed: int = 42, max_enumerated: int = 2 ** 20,
                          population: int = 1000, generations: int = 150) -> DataFrame:
    """The toggle settings with the highest predicted tier-one probability, against the modal settings.

    Every candidate gives each toggle key one of its seen values (sales_flag
    0) and is scored by the calibrated model fitted on all calls. Up to
    ``max_enumerated`` candidates are all scored, as a distributed range;
    beyond that a genetic search scores a population per generation.
    """
    table, levels = model_table(spark, data_dir)
    ny, svm, platt = fit_calibrated_poly_svm(table, seed)
    values: dict[str, list[str]] = {}
    for k, v in levels:
        values.setdefault(k, []).append(v)
    sizes = [len(v) for v in values.values()]
    modes = {r.toggle_key: r.mode_value for r in cl.toggle_modes(calls_merged(spark, data_dir)).collect()}
    modal = tuple(v.index(modes[k]) for k, v in values.items())

    def probabilities(candidates: DataFrame) -> DataFrame:
        """Adds ``p`` to rows of ``picks``: the index of the value of each key."""
        slots = [(F.col("picks")[i] == n).cast("double") for i, size in enumerate(sizes) for n in range(size)]
        rows = candidates.select("id", "picks", array_to_vector(F.array(F.lit(0.0), *slots)).alias("features"))
        return margin(svm, ny.transform(rows)).select("id", "picks", platt_probability(platt, "margin").alias("p"))

    def score(batch: list[tuple]) -> list[tuple]:
        rows = [(i, [int(g) for g in genes]) for i, genes in enumerate(batch)]
        scored = probabilities(spark.createDataFrame(rows, "id long, picks array<int>")).select("id", "p").collect()
        return [(r.p,) for r in sorted(scored, key=lambda r: r.id)]

    modal_p = score([modal])[0][0]
    if math.prod(sizes) <= max_enumerated:
        place = itertools.accumulate([1, *sizes[:-1]], operator.mul)
        picks = F.array(*[(F.floor(F.col("id") / p) % n).cast("int") for p, n in zip(place, sizes)]).cast("array<int>")
        top = probabilities(spark.range(math.prod(sizes)).select("id", picks.alias("picks"))).orderBy(F.desc("p"), "id").first()
        best, best_p = top.picks, top.p
    else:
        space = [Gene(k, 0, n - 1, True) for k, n in zip(values, sizes)]
        best, (best_p,) = evolve(space, score, population, generations, seed=seed)[2]
        if modal_p > best_p:
            best, best_p = modal, modal_p
    rows = [(k, v[int(i)], modes[k], float(best_p), float(modal_p)) for (k, v), i in zip(values.items(), best)]
    return spark.createDataFrame(rows, "toggle_key string, best_value string, modal_value string, "
                                       "best_probability double, modal_probability double")
