"""Feature engineering as ``pyspark.ml`` stages and single-pass DataFrame functions.

Stages are fitted on training rows only and the fitted pipeline is reused on
any other rows. Multi-column stages keep one pass per fit instead of one per
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.base import Transformer as PipelineStage
from pyspark.ml.feature import (Bucketizer, OneHotEncoder, PCA, StandardScaler, StringIndexer, StringIndexerModel,
                                VectorAssembler, VectorIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


INF = float("inf")
# Left-closed bucket edges for money amounts and for day counts.
MONEY_SPLITS = [-INF, 0.0, 1.0, 50.0, 100.0, 150.0, 200.0, 250.0, INF]
DAY_SPLITS = [-INF, -10.0, -5.0, 0.0, 5.0, 10.0, 20.0, 30.0, 40.0, 50.0, INF]


def index_strings(cols: Sequence[str], order: str = "frequencyDesc", handle_invalid: str = "keep",
                  suffix: str = "_idx") -> StringIndexer:
    """Category to index, by descending frequency (ties alphabetical) by default."""
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         stringOrderType=order, handleInvalid=handle_invalid)


class FrequentLevelIndexer(Estimator):
    """Indexes every level but the last; that one and unseen values share the last index.

    ``one_hot`` drops the last index, so a category of n levels gets n - 1 slots.
    """

    def __init__(self, cols: Sequence[str]):
        super().__init__()
        self.cols = list(cols)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        levels = index_strings(self.cols).fit(dataset).labelsArray
        return PipelineModel([
            StringIndexerModel.from_labels(list(labels[:-1] or labels), inputCol=c, outputCol=c + "_idx", handleInvalid="keep")
            for c, labels in zip(self.cols, levels)])


def one_hot(cols: Sequence[str], suffix: str = "_vec", invalid: str = "error") -> OneHotEncoder:
    """A slot for every index but the last; with ``invalid='keep'``, for every index that the fit saw."""
    return OneHotEncoder(inputCols=list(cols), outputCols=[c + suffix for c in cols], dropLast=True,
                         handleInvalid=invalid)


def bucketize(cols: Sequence[str], splits: Sequence[float], suffix: str = "_bucket") -> Bucketizer:
    """Left-closed bins with open ends: bucket i holds split(i) <= v < split(i+1)."""
    return Bucketizer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                      splitsArray=[list(splits)] * len(cols), handleInvalid="keep")


def assemble(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def standardize(inp: str, out: str, center: bool = False) -> StandardScaler:
    """Divides each slot by its sample standard deviation; centres only when asked."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=center, withStd=True)


def index_vector(inp: str, out: str, max_categories: int = 13) -> VectorIndexer:
    """Marks slots with at most ``max_categories`` distinct values as categorical."""
    return VectorIndexer(inputCol=inp, outputCol=out, maxCategories=max_categories, handleInvalid="keep")


def propensity_stages(categories: Sequence[str], money: Sequence[str], days: Sequence[str],
                      numerics: Sequence[str], out: str = "features") -> list[PipelineStage]:
    """Index and one-hot the categories, bucket and one-hot money and day counts,
    keep the other numerics, assemble, then scale by sample deviation without centring."""
    bucketed = list(money) + list(days)
    stages: list[PipelineStage] = [FrequentLevelIndexer(categories)]
    if money:
        stages.append(bucketize(money, MONEY_SPLITS))
    if days:
        stages.append(bucketize(days, DAY_SPLITS))
    stages.append(one_hot([c + "_idx" for c in categories]))
    if bucketed:
        stages.append(one_hot([c + "_bucket" for c in bucketed], invalid="keep"))
    stages.append(assemble([c + "_idx_vec" for c in categories] + [c + "_bucket_vec" for c in bucketed]
                           + list(numerics), "raw_features"))
    stages.append(standardize("raw_features", out, center=False))
    return stages


def indexed_stages(categories: Sequence[str], numerics: Sequence[str], out: str = "features",
                   max_categories: int | None = None) -> list[PipelineStage]:
    """Indexed categories without one-hot plus numerics, for tree models."""
    stages: list[PipelineStage] = [index_strings(categories),
                                   assemble([c + "_idx" for c in categories] + list(numerics),
                                            out if max_categories is None else "raw_features")]
    if max_categories is not None:
        stages.append(index_vector("raw_features", out, max_categories))
    return stages


def feature_pipeline(stages: Sequence[PipelineStage], estimator: PipelineStage | None = None) -> Pipeline:
    return Pipeline(stages=list(stages) + ([estimator] if estimator is not None else []))


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 3, out_prefix: str = "pc") -> DataFrame:
    """Standardises (centred, sample deviation), projects on k components and signs
    each so its largest-magnitude loading is positive."""
    vec = VectorAssembler(inputCols=list(cols), outputCol="_x").transform(df)
    scaler = StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True).fit(vec)
    z = scaler.transform(vec)
    model = PCA(k=k, inputCol="_z", outputCol="_pc").fit(z)
    pcs = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pcs[:, j]
        top = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[top] >= 0 else -1.0)
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(F.col("_pc"))
    return model.transform(z).select(
        *[c for c in df.columns],
        *[(F.get(arr, j) * F.lit(signs[j])).alias(f"{out_prefix}{j + 1}") for j in range(k)])


def feature_domains(train: DataFrame, df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Learns [min, max] of each feature on training rows and flags every row's value.

    Status is 'missing' for NULL or NaN, 'below' under the minimum, 'above'
    over the maximum, else 'ok'. The domains are one row, broadcast.
    """
    valid = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols}
    # A global aggregate: exactly one row, attached to every row as literals.
    dom = train.agg(*[F.min(valid[c]).alias(f"{c}__min") for c in cols],
                    *[F.max(valid[c]).alias(f"{c}__max") for c in cols]).first()

    def status(c: str):
        lo, hi = dom[f"{c}__min"], dom[f"{c}__max"]
        x = F.col(c)
        expr = F.when(x.isNull() | F.isnan(x), "missing")
        if lo is not None:
            expr = expr.when(x < F.lit(lo), "below").when(x > F.lit(hi), "above")
        return expr.otherwise("ok")

    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), status(c).alias("status")) for c in cols])).alias("r"))
    return long.select(key, "r.feature", "r.status")
