"""Propensity models for billing calls: fit, tune, score, export and report.

Every job starts from the billing model frame, splits calls with a keyed
random number (all rows of a call on one side, reproducible however the data
is partitioned), fits ``pyspark.ml`` pipelines on the training side only and
evaluates with the distributed evaluation operators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import class_probability
from carelens.operators import evaluation as ev
from carelens.operators.features import indexed_stages, propensity_stages
from carelens.operators.models import cached_blocks, feature_slot_names, save_and_reload, sized, spread
from carelens.operators.prep import random_folds, split_rows
from carelens.operators.trees import forest_nodes, score_from_nodes
from carelens.plans.billing_frame import (CATEGORY_COLUMNS, DAY_COLUMNS, DEMOGRAPHIC_COLUMNS,
                                          FLAG_COLUMNS, MONEY_COLUMNS, TIME_COLUMNS,
                                          billing_model_frame)
from carelens.session import scratch_path
from carelens.sources.tables import read_table, write_lines, write_parquet

LABEL = "billing"
# Numeric inputs kept as they are (money and day counts are bucketed instead).
PLAIN_NUMERICS = FLAG_COLUMNS + DEMOGRAPHIC_COLUMNS + TIME_COLUMNS


def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model frame with a double label, in partitions sized for iterative fits.

    The size comes from the raw call table's row count, which Parquet answers
    from file footers, so the frame itself is not computed an extra time.
    """
    calls = read_table(spark, data_dir, "ivr_calls").count()
    frame = billing_model_frame(spark, data_dir).withColumn("label", F.col(LABEL).cast("double"))
    return sized(frame, calls)


def propensity_pipeline(reg: float = 0.01, l1_ratio: float = 1.0, max_iter: int = 100) -> Pipeline:
    """Feature stages of the propensity model followed by lasso logistic regression."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=l1_ratio, maxIter=max_iter, fitIntercept=True)
    return Pipeline(stages=propensity_stages(CATEGORY_COLUMNS, MONEY_COLUMNS, DAY_COLUMNS,
                                             PLAIN_NUMERICS) + [lr])


def train_test(frame: DataFrame, train_share: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    parts = split_rows(frame, [train_share, 1 - train_share], "call_id", seed, ["train", "test"])
    return parts.where(F.col("part") == "train").drop("part"), parts.where(F.col("part") == "test").drop("part")


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(df).select(*keep, class_probability("probability", 1).alias("score"))


def billing_propensity_gains(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             seed: int = 42) -> DataFrame:
    """Lasso logistic propensity model; 20-bucket gains table of the held-out calls.

    Feature stages and model are fitted on the training calls only. The scored
    held-out rows are written as Parquet (call_id, billing, score).
    """
    frame = labelled_frame(spark, data_dir)
    train, test = train_test(frame, 0.8, seed)
    train = train.persist()
    model = propensity_pipeline().fit(train)
    train.unpersist()
    scored = score(model, test, ["call_id", LABEL])
    out_dir = out_dir or scratch_path(spark, "billing-scored")
    write_parquet(scored, out_dir, mode="overwrite")
    written = spark.read.parquet(out_dir)
    return ev.gains_table(written, "score", LABEL, "call_id", 20)


def term_names(slots: list[str]) -> list[str]:
    """Model term names: '<column>=<level>' for category slots, '<column>_bucket=<i>' for bucket slots,
    the column name for plain numerics."""
    names, seen = [], {}
    for s in slots:
        for c in CATEGORY_COLUMNS:
            if s.startswith(f"{c}_idx_vec_"):
                names.append(f"{c}={s[len(c) + 9:]}")
                break
        else:
            for c in MONEY_COLUMNS + DAY_COLUMNS:
                if s.startswith(f"{c}_bucket_vec_"):
                    i = seen.get(c, 0)
                    seen[c] = i + 1
                    names.append(f"{c}_bucket={i}")
                    break
            else:
                names.append(s)
    return names


def billing_batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the propensity pipeline on all calls, saves and reloads it, scores every call.

    The reloaded pipeline's scores are written as 'call_id,probability' lines
    and returned.
    """
    frame = labelled_frame(spark, data_dir).persist()
    base = out_dir or scratch_path(spark, "billing-batch")
    fitted = propensity_pipeline().fit(frame)
    reloaded = save_and_reload(fitted, f"{base}/model")
    scored = score(reloaded, frame.drop("label", LABEL), ["call_id"]).withColumnRenamed("score", "probability")
    write_lines(scored, f"{base}/scores", ["call_id", "probability"], mode="overwrite")
    frame.unpersist()
    # Doubles are written in their shortest exact text form, so reading back is lossless.
    return spark.read.schema("call_id bigint, probability double").csv(f"{base}/scores")


def export_tables(spark: SparkSession, model: PipelineModel, frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(terms, levels): term, coefficient, scale for every model slot plus the intercept,
    and the category levels that have a slot as (column, level, index)."""
    indexer = model.stages[0]
    scaler = model.stages[-2]
    lr = model.stages[-1]
    slots = feature_slot_names(model.transform(frame.limit(1)), "raw_features")
    names = term_names(slots)
    std = scaler.std.toArray()
    coef = lr.coefficients.toArray()
    rows = [("intercept", float(lr.intercept), 1.0)]
    for name, w, s in zip(names, coef, std):
        rows.append((name, float(w) if s > 0 else 0.0, float(s) if s > 0 else 1.0))
    terms = spark.createDataFrame(rows, "term string, coefficient double, scale double")
    levels = spark.createDataFrame(
        [(c, lab, i) for c, one in zip(CATEGORY_COLUMNS, indexer.stages) for i, lab in enumerate(one.labelsArray[0])],
        "column string, level string, index int")
    return terms, levels


def billing_model_export_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    frame = labelled_frame(spark, data_dir).persist()
    model = propensity_pipeline().fit(frame)
    terms, levels = export_tables(spark, model, frame)
    base = out_dir or scratch_path(spark, "billing-export")
    write_parquet(terms, f"{base}/terms", mode="overwrite")
    write_parquet(levels, f"{base}/levels", mode="overwrite")
    frame.unpersist()
    return spark.read.parquet(f"{base}/terms")


def billing_cross_val_auc(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """AUC of the propensity model on each fold, fitted on the other folds."""
    frame = random_folds(labelled_frame(spark, data_dir), folds, "call_id", seed).persist()
    results = []
    for f in range(1, folds + 1):
        model = propensity_pipeline().fit(frame.where(F.col("fold") != f))
        held = score(model, frame.where(F.col("fold") == f), ["call_id", LABEL])
        r = ev.roc_auc(held, LABEL, "score").first()
        results.append((f, int(r.n_pos + r.n_neg), r.auc))
    frame.unpersist()
    return spark.createDataFrame(results, "fold int, n bigint, auc double")


def billing_boosted_trees_auc(spark: SparkSession, data_dir: str, iterations: int = 500, depth: int = 5,
                              bins: int = 32, seed: int = 42) -> DataFrame:
    """Gradient-boosted trees on a 70/30 split; held-out AUC from predicted probabilities."""
    frame = labelled_frame(spark, data_dir)
    train, test = train_test(frame, 0.7, seed)
    # Boosting fits one tree at a time, so per-pass job cost dominates small inputs: keep rows compact.
    train = sized(train).persist()
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=iterations, maxDepth=depth,
                        maxBins=bins, seed=seed, cacheNodeIds=True, checkpointInterval=10)
    stages = propensity_stages(CATEGORY_COLUMNS, MONEY_COLUMNS, DAY_COLUMNS, PLAIN_NUMERICS)
    model = Pipeline(stages=stages + [gbt]).fit(train)
    held = score(model, test, ["call_id", LABEL])
    auc = ev.roc_auc(held, LABEL, "score").first()
    n_train = train.count()
    train.unpersist()
    return spark.createDataFrame([(n_train, int(auc.n_pos + auc.n_neg), auc.auc)],
                                 "n_train bigint, n_test bigint, auc double")


TREE_NUMERICS = MONEY_COLUMNS + DAY_COLUMNS + FLAG_COLUMNS + DEMOGRAPHIC_COLUMNS + TIME_COLUMNS


def forest_pipeline(seed: int = 42) -> Pipeline:
    """Random forest on indexed categories and numerics."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, maxBins=32,
                                impurity="entropy", featureSubsetStrategy="onethird", seed=seed)
    return Pipeline(stages=indexed_stages(CATEGORY_COLUMNS, TREE_NUMERICS) + [rf])


def billing_forest_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Importances of a random forest, summed per source column."""
    frame = labelled_frame(spark, data_dir)
    train, _ = train_test(frame, 0.8, seed)
    train = spread(train).persist()
    model = forest_pipeline(seed).fit(train)
    slots = feature_slot_names(model.transform(train.limit(1)), "features")
    source = [s[:-4] if s.endswith("_idx") else s for s in slots]
    totals: dict[str, float] = {}
    for name, imp in zip(source, model.stages[-1].featureImportances.toArray()):
        totals[name] = totals.get(name, 0.0) + float(imp)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def billing_forest_export_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Fits the forest on all calls and saves it as a table of tree nodes.

    Every call is then scored from the saved nodes alone. If any score differs
    from the fitted forest's probability, the export fails.
    """
    frame = spread(labelled_frame(spark, data_dir)).persist()
    model = forest_pipeline(seed).fit(frame)
    base = out_dir or scratch_path(spark, "billing-forest")
    forest = model.stages[-1]
    forest.write().overwrite().save(f"{base}/model")
    slots = feature_slot_names(model.transform(frame.limit(1)), "features")
    levels = dict(zip(CATEGORY_COLUMNS, model.stages[0].labelsArray))
    nodes = forest_nodes(spark, f"{base}/model", [s.removesuffix("_idx") for s in slots], levels)
    nodes = spark.read.schema(nodes.schema).parquet(write_parquet(nodes, f"{base}/nodes", mode="overwrite"))

    fitted = model.transform(frame).withColumn("fitted", class_probability("probability", 1))
    worst = score_from_nodes(fitted, nodes, ["fitted"]).agg(F.max(F.abs(F.col("score") - F.col("fitted")))).first()[0]
    frame.unpersist()
    if worst is not None and worst > 1e-9:
        raise ValueError(f"scores from the node table differ from the forest's by up to {worst}")
    return nodes


def billing_perceptron_metrics(spark: SparkSession, data_dir: str, hidden: int = 53, seed: int = 1234) -> DataFrame:
    """Multilayer perceptron on the propensity features; confusion counts and weighted measures of held-out calls.

    The feature stages are fitted first, on the training calls, and their
    result sets the width of the input layer.
    """
    train, test = train_test(labelled_frame(spark, data_dir))
    train = train.persist()
    features = Pipeline(stages=propensity_stages(CATEGORY_COLUMNS, MONEY_COLUMNS, DAY_COLUMNS, PLAIN_NUMERICS)).fit(train)
    prepared = features.transform(train).select("features", "label").persist()
    width = len(feature_slot_names(prepared, "features"))
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[width, hidden, 2], maxIter=500, tol=1e-5,
                                         blockSize=128, seed=seed)
    predicted = mlp.fit(prepared).transform(features.transform(test)).select(LABEL, F.col("prediction").cast("int").alias("predicted"))
    result = ev.weighted_confusion(predicted, LABEL, "predicted").persist()
    result.count()
    prepared.unpersist()
    train.unpersist()
    return result


def dummy_standard_features(train: DataFrame, rows: list[DataFrame], out: str = "features") -> list[DataFrame]:
    """Every category level as a 0/1 slot plus numerics centred and divided by their
    population deviation, all fitted on ``train`` and applied to each of ``rows``."""
    from pyspark.ml.feature import VectorAssembler
    from carelens.operators.features import index_strings, one_hot
    numerics = NUMERIC_FEATURES_ALL
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numerics],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in numerics]).first()
    cats = Pipeline(stages=[index_strings(CATEGORY_COLUMNS),
                            one_hot([c + "_idx" for c in CATEGORY_COLUMNS])]).fit(train)
    assembler = VectorAssembler(inputCols=[c + "_idx_vec" for c in CATEGORY_COLUMNS] + [f"z_{c}" for c in numerics],
                                outputCol=out, handleInvalid="keep")
    result = []
    for df in rows:
        z = df.select("*", *[((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"]) if stats[f"s_{c}"]
                              else F.lit(0.0)).alias(f"z_{c}") for c in numerics])
        result.append(assembler.transform(cats.transform(z)))
    return result


NUMERIC_FEATURES_ALL = MONEY_COLUMNS + DAY_COLUMNS + FLAG_COLUMNS + DEMOGRAPHIC_COLUMNS + TIME_COLUMNS


def billing_kernel_svm_confusion(spark: SparkSession, data_dir: str, c: float = 1.0, landmarks: int = 500,
                                 seed: int = 42) -> DataFrame:
    """Class-balanced RBF support vector classifier (C = 1, gamma = 1 / features) on an 80/20
    split; held-out confusion matrix with shares of each actual class.

    The kernel is approximated by kernels with landmark rows. They are computed
    in each pass over the training rows and never stored. The frame is stored
    once, as features, landmarks and both parts read it again.
    """
    from carelens.operators.kernels import Nystroem, fit_kernel_svms, landmark_rows
    frame = labelled_frame(spark, data_dir)
    frame = spark.read.schema(frame.schema).parquet(write_parquet(frame, scratch_path(spark, "billing-frame")))
    train, test = train_test(frame, 0.8, seed)
    train, test = dummy_standard_features(train, [train, test])
    blocks, n = cached_blocks(spread(train), "features", "label")
    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    weights = tuple(n / (len(counts) * counts[k]) if k in counts else 1.0 for k in (0, 1))
    rows = landmark_rows(train, "features", landmarks, seed)
    kernel = ("rbf", 1.0 / rows.shape[1], 3, 0.0)
    fitted, = fit_kernel_svms(blocks, rows, [(c, *kernel)], bend=0.5, class_weights=weights)
    blocks.unpersist()
    margins = Nystroem(rows, fitted[:-1, None], *kernel).transform(test, out="margin")
    above = F.get(vector_to_array("margin"), 0) + F.lit(float(fitted[-1])) > 0
    pred = margins.select(LABEL, above.cast("int").alias("predicted")).persist()
    pred.count()
    return ev.confusion_matrix(pred, LABEL, "predicted")
