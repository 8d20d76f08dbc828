"""Generic aggregations, reshaping, ordering and set operations on DataFrames.

All are single Spark plans: grouped aggregations use map-side partial
aggregation, ``top_k`` per group ranks within its group only, and global
top-k is Spark's bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}|n"), F.avg(x).alias(f"{c}|mean"), F.stddev_samp(x).alias(f"{c}|stddev"),
                 F.min(x).alias(f"{c}|min"), F.max(x).alias(f"{c}|max")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        *[F.col(f"`{c}|{s}`").alias(s) for s in ("n", "mean", "stddev", "min", "max")])
                               for c in cols]))
    return wide.select(rows.alias("r")).select("r.*")


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column (smallest on ties) with its count."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                         for c in cols])).alias("r")).select("r.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("m"))
    return best.select("column_name", F.col("m.value").alias("mode"), F.col("m.n").alias("n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (a before b), NULL when a column is constant; one pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    wide = df.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}") for a, b in pairs])
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}`").alias("r"))
                               for a, b in pairs]))
    out = wide.select(rows.alias("p")).select("p.*")
    return out.select("a", "b", F.when(~F.isnan("r"), F.col("r")).alias("r"))


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Grouped mean, long to wide; pass ``values`` to skip the extra pass that finds them."""
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.avg(value)


def melt(df: DataFrame, ids: Sequence[str], variable: str = "variable", value: str = "value") -> DataFrame:
    others = [c for c in df.columns if c not in set(ids)]
    return df.unpivot(list(ids), others, variable, value)


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return df.orderBy(*by)


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, by: Sequence[Column], k: int, per: Sequence[str] = ()) -> DataFrame:
    """Best k rows by the ordered criteria, overall or within each group."""
    if not per:
        return df.orderBy(*by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*by))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def date_parts(df: DataFrame, ts: str) -> DataFrame:
    """Day of month and hour of a timestamp column."""
    return df.withColumn("dom", F.dayofmonth(ts)).withColumn("hour", F.hour(ts))
