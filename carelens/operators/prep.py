"""Row preparation: projection, cleaning, filling, labels, splits, samples and folds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import clean_category, keyed_uniform, recode as recode_col
from carelens.operators.ranking import ntile_of_rank, ordered_prefix

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def cast_columns(df: DataFrame, cols: Iterable[str], to: str = "double") -> DataFrame:
    """Bulk cast in one projection; text that is not a value of the type gives NULL."""
    cols = set(cols)
    return df.select(*[F.col(c).try_cast(to).alias(c) if c in cols else F.col(c) for c in df.columns])


def clean_categories(df: DataFrame, cols: Iterable[str], blank: str = "BLANK",
                     missing: str = "MISSING") -> DataFrame:
    cols = set(cols)
    return df.select(*[clean_category(c, blank, missing).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def fill_numeric(df: DataFrame, value: float = 0, cols: Iterable[str] | None = None) -> DataFrame:
    """NULL and NaN in numeric columns become ``value``; other columns are untouched."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)}
    targets = numeric if cols is None else numeric & set(cols)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in targets:
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)
            else:
                c = F.coalesce(c, F.lit(value))
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def gathered(df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int = 50_000) -> DataFrame:
    """Rows with equal keys in one partition, about ``rows_per_task`` rows each.

    Left to itself, Spark sizes partitions by their compressed bytes and never
    makes more than its settings say, so a task's memory grows with the table
    when later steps unfold the rows. Inputs too small for a task per core are
    left to Spark.
    """
    needed = -(-n_rows // rows_per_task)
    return df.repartition(needed, *keys) if needed > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def derive_label(any_of: Sequence[str], none_of: Sequence[str] = ()) -> Column:
    """1 when some ``any_of`` flag is 1 and no ``none_of`` flag is 1, else 0; NULL flags are unset."""
    hit = F.lit(False)
    for c in any_of:
        hit = hit | F.col(c).eqNullSafe(1)
    for c in none_of:
        hit = hit & ~F.col(c).eqNullSafe(1)
    return F.when(hit, 1).otherwise(0).cast("int")


def recode(df: DataFrame, col: str, mapping: Mapping, out: str | None = None,
           value_type: str = "int") -> DataFrame:
    return df.withColumn(out or col, recode_col(col, mapping, value_type))


def split_rows(df: DataFrame, weights: Sequence[float], key: str, seed: int = 42,
               names: Sequence[str] | None = None, out: str = "part") -> DataFrame:
    """Labels each row with the part its key falls in.

    Parts are consecutive ranges of a keyed uniform number, so all rows of a
    key land in one part, and the assignment does not depend on partitioning,
    order or retries.
    """
    total = float(sum(weights))
    names = list(names) if names else [str(i) for i in range(len(weights))]
    u = keyed_uniform(key, f"split{seed}")
    expr, acc = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def sample_exact(df: DataFrame, n: int, key: str, seed: int = 42, out: str = "in_sample",
                 rows_per_range: int = 2_000_000) -> DataFrame:
    """Marks exactly ``min(n, N)`` rows as sampled, every subset equally likely.

    Rows are ordered by a keyed uniform number (ties by key) and the first n
    ranks are the sample, found with the distributed rank.
    """
    u = df.withColumn("_u", keyed_uniform(key, f"sample{seed}"))
    ranked = ordered_prefix(u, ["_u", key], rank_col="_rank", rows_per_range=rows_per_range)
    return ranked.withColumn(out, F.col("_rank") <= F.lit(int(n))).drop("_u", "_rank")


def assign_folds(df: DataFrame, k: int, key: str, seed: int = 42, shuffled: bool = True,
                 out: str = "fold", rows_per_range: int = 2_000_000) -> DataFrame:
    """Folds 1..k whose sizes differ by at most one.

    Shuffled: rows are ranked by a keyed uniform number and dealt round robin.
    Unshuffled: rows in key order, fold f is the f-th contiguous block and the
    first N mod k blocks are one row larger.
    """
    if shuffled:
        u = df.withColumn("_u", keyed_uniform(key, f"fold{seed}"))
        ranked = ordered_prefix(u, ["_u", key], rank_col="_rank", rows_per_range=rows_per_range)
        return ranked.withColumn(out, ((F.col("_rank") - 1) % k + 1).cast("int")).drop("_u", "_rank")
    ranked = ordered_prefix(df, [key], rank_col="_rank", rows_per_range=rows_per_range)
    total = F.lit(df.count())
    return ranked.withColumn(out, ntile_of_rank(F.col("_rank"), total, k)).drop("_rank")


def random_folds(df: DataFrame, k: int, key: str, seed: int = 42, out: str = "fold") -> DataFrame:
    """Folds 1..k from a keyed uniform number: all rows of a key share a fold."""
    u = keyed_uniform(key, f"folds{seed}")
    return df.withColumn(out, (F.least(F.floor(u * k), F.lit(k - 1)) + 1).cast("int"))
