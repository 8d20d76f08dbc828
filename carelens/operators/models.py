"""Model fitting, tuning and export on top of ``pyspark.ml``.

Every estimator here is a distributed Spark ML algorithm; tuning uses
``CrossValidator`` with an explicit fold column so the folds are reproducible
and keyed, and fits of different grid points run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def auc_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve: scores are not binned, tied scores count one half."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC", numBins=0)


def f1_evaluator(label: str = "label") -> MulticlassClassificationEvaluator:
    """Support-weighted F-score of predicted classes."""
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction", metricName="f1")


def cross_validate(df: DataFrame, pipeline: Pipeline, grid: list, evaluator, fold_col: str,
                   parallelism: int = 4, seed: int = 42) -> CrossValidatorModel:
    """Mean fold metric per grid point and the best point refitted on all rows.

    ``fold_col`` holds fold numbers 0 .. k-1; each fold's stages are fitted on
    the other folds only.
    """
    k = df.select(F.max(fold_col)).first()[0] + 1
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=int(k),
                        foldCol=fold_col, parallelism=parallelism, seed=seed)
    return cv.fit(df)


def grid_table(spark: SparkSession, grid: list, metrics: Sequence[float],
               columns: Sequence[tuple[str, str, str, object]], metric_name: str) -> DataFrame:
    """One row per grid point: its parameters, the mean metric and whether it is the best.

    ``columns`` lists (param name, output column, DDL type, converter). The
    largest metric wins, and the earliest point wins ties.
    """
    vals = [float(m) for m in metrics]
    best = int(np.argmax(vals))
    rows = []
    for i, (pm, m) in enumerate(zip(grid, vals)):
        by_name = {p.name: v for p, v in pm.items()}
        rows.append(tuple(conv(by_name[param]) for param, _, _, conv in columns) + (m, i == best))
    ddl = ", ".join(f"{out} {typ}" for _, out, typ, _ in columns) + f", {metric_name} double, is_best boolean"
    return spark.createDataFrame(rows, ddl)


def feature_slot_names(df: DataFrame, col: str) -> list[str]:
    """Slot names of an assembled vector column, from its ML attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    size = meta.get("num_attrs", 0)
    names = [""] * size
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a.get("name", f"slot{a['idx']}")
    return names


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


ROWS_PER_PARTITION = 200_000


def sized(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Deals the rows to about one partition per ``ROWS_PER_PARTITION`` of them.

    Iterative fits run one job per iteration, so on small inputs the task
    count, not the data, sets the cost; large inputs keep their partitions.
    The rows are shuffled, so that the steps before still run in their own
    tasks, each with its own memory. ``n_rows`` may be any cheap upper bound
    (such as a Parquet row count).
    """
    n = df.count() if n_rows is None else n_rows
    target = max(1, -(-n // ROWS_PER_PARTITION))
    return df.repartition(target) if target < df.sparkSession.sparkContext.defaultParallelism else df


def grid_cross_validate(df: DataFrame, features: Pipeline, estimator, grid: list, evaluator, fold_col: str,
                        parallelism: int = 4, compact: bool = True) -> list[float]:
    """Mean held-out metric of every grid point over the folds in ``fold_col``.

    Feature stages are fitted once per fold on that fold's training rows and
    shared by all grid points; the grid points of a fold are fitted
    concurrently. ``compact`` sizes the cached fold data for per-iteration
    solvers; tree ensembles keep one partition per core instead.
    """
    from concurrent.futures import ThreadPoolExecutor

    folds = [r[0] for r in df.select(fold_col).distinct().orderBy(fold_col).collect()]
    totals = [0.0] * len(grid)
    for f in folds:
        train = df.where(F.col(fold_col) != f)
        valid = df.where(F.col(fold_col) == f)
        fitted = features.fit(train)
        shape = sized if compact else spread
        tr = shape(fitted.transform(train)).persist()
        va = shape(fitted.transform(valid)).persist()

        def run(i: int) -> tuple[int, float]:
            model = estimator.copy(grid[i]).fit(tr)
            return i, evaluator.evaluate(model.transform(va))

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for i, metric in pool.map(run, range(len(grid))):
                totals[i] += metric
        tr.unpersist()
        va.unpersist()
    return [t / len(folds) for t in totals]


def numeric_blocks(df: DataFrame, rows_per_block: int = 4096):
    """The columns of ``df``, numbers or equally long number arrays, side by side as an RDD of NumPy matrices.

    Rows reach Python in Arrow batches, never one by one; NULLs become NaN.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(at, rows_per_block)
                columns = [c.flatten() if pa.types.is_list(c.type) else c for c in part.columns]
                block = np.hstack([c.to_numpy(zero_copy_only=False).astype(np.float64).reshape(part.num_rows, -1) for c in columns])
                yield pa.RecordBatch.from_arrays([pa.array([block.shape[1]], pa.int32()), pa.array([block.tobytes()])],
                                                 names=["width", "data"])

    return df.mapInArrow(pack, "width int, data binary").rdd.map(lambda r: np.frombuffer(r.data).reshape(-1, r.width))


class Block(tuple):
    """Rows and their labels as ``(X, y)``, compressed column by column wherever Spark stores or sends them."""

    def __reduce__(self):
        x, y = self
        data = np.column_stack([x, y]).tobytes(order="F")
        return _open_block, (len(y), len(data), pa.compress(data, codec="zstd", asbytes=True))


def _open_block(rows: int, size: int, data: bytes) -> Block:
    m = np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True)).reshape(rows, -1, order="F")
    return Block((m[:, :-1], m[:, -1]))


def cached_blocks(df: DataFrame, features: str, label: str, rows_per_block: int = 4096):
    """Rows as cached NumPy blocks ``(X, y)`` for iterative solvers, and their number.

    Each pass of an iterative solver is then one ``treeAggregate`` over the
    cached blocks (as Spark's own ML optimizers do), with no per-pass query
    planning or row conversion.
    """
    rows = df.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    blocks = numeric_blocks(rows, rows_per_block).map(lambda m: Block((m[:, :-1], m[:, -1]))).persist(StorageLevel.MEMORY_AND_DISK)
    return blocks, int(blocks.map(lambda b: len(b[1])).sum())


def sum_blocks(blocks, fn, zero, depth: int = 2):
    """Sum of ``fn(X, y)`` over all cached blocks, combined in a tree."""
    return blocks.treeAggregate(zero, lambda acc, b: acc + fn(b[0], b[1]), lambda a, b: a + b, depth=depth)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for compute-heavy fits such as tree ensembles.

    Large inputs already have more partitions and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
