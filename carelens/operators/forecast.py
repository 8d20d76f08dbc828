"""Weekly sales series: totals, eligibility, future week labels and forecasts.

A series is one key (store, or store and item) with at most one row per
retail week ``yyyyww``. Series are bounded by the number of weeks, so
per-series windows never grow with the data volume; the work spreads over
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import week_to_date

Z80 = 1.281552
Z95 = 1.959964


def weekly_series(df: DataFrame, keys: Sequence[str], as_of: int = 202624, week: str = "wm_week",
                  value: str = "pos_qty") -> DataFrame:
    """Weeks before ``as_of`` (dropped first), then week 53 folded into 52, summed per key and week."""
    kept = df.where(F.col(value).isNotNull() & (F.col(week) < F.lit(as_of)))
    folded = F.when(F.col(week) % 100 == 53, F.col(week) - 1).otherwise(F.col(week)).cast("int")
    return (kept.groupBy(*keys, folded.alias(week))
            .agg(F.sum(value).alias("qty")))


def eligible_series(series: DataFrame, keys: Sequence[str], min_weeks: int = 105) -> DataFrame:
    """All rows of the series with at least ``min_weeks`` rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return series.withColumn("_n", n).where(F.col("_n") >= min_weeks).drop("_n")


def drop_empty_years(series: DataFrame, keys: Sequence[str], as_of: int = 202624, week: str = "wm_week") -> DataFrame:
    """Drops every year of a series whose quantities sum to exactly 0, except the as_of year."""
    year = F.floor(F.col(week) / 100)
    total = F.sum("qty").over(Window.partitionBy(*keys, year))
    return (series.withColumn("_t", total)
            .where((year == F.lit(as_of // 100)) | (F.col("_t") != 0)).drop("_t"))


def next_week_label(last: Column, h: Column) -> Column:
    """The h-th week label after ``last``, continuing through weeks 1 to 52 of each year."""
    idx = (last % 100) - 1 + h
    return ((F.floor(last / 100) + F.floor(idx / 52)) * 100 + (idx % 52) + 1).cast("int")


def future_weeks(series: DataFrame, keys: Sequence[str], horizon: int = 52, week: str = "wm_week") -> DataFrame:
    last = series.groupBy(*keys).agg(F.max(week).alias("_last"))
    h = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    label = next_week_label(F.col("_last"), F.col("h"))
    return h.select(*keys, F.col("h").cast("int").alias("h"), label.alias(week),
                    week_to_date(label).alias("week_date"))


def seasonal_naive_forecast(series: DataFrame, keys: Sequence[str], period: int = 52, horizon: int = 52,
                            week: str = "wm_week") -> DataFrame:
    """ARIMA(0,0,0)(0,1,0) with period 52 and no drift, for every series at once.

    Rows are consecutive observations in week order (gaps ignored). History
    rows carry the fitted value y(t - 52); future rows carry y(n + h - 52) with
    80% and 95% bounds from the seasonal-difference variance.
    """
    w = Window.partitionBy(*keys).orderBy(week)
    hist = series.select(*keys, week, F.col("qty").alias("actual"),
                         F.row_number().over(w).alias("t"),
                         F.lag("qty", period).over(w).alias("forecast"))
    stats = hist.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max(week).alias("_last"),
        F.sum((F.col("actual") - F.col("forecast")) ** 2).alias("_ss"))
    stats = stats.where(F.col("n") > period).withColumn("sigma", F.sqrt(F.col("_ss") / (F.col("n") - period)))
    fut = stats.select(*keys, "n", "sigma", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    fut = fut.withColumn("t", F.col("n") + F.col("h") - period).withColumn(week, next_week_label(F.col("_last"), F.col("h")))
    fut = fut.join(hist.select(*keys, "t", F.col("actual").alias("forecast")), [*keys, "t"])
    null = F.lit(None).cast("double")
    history_rows = hist.select(*keys, week, week_to_date(F.col(week)).alias("week_date"), "forecast",
                               null.alias("lower_80"), null.alias("upper_80"), null.alias("lower_95"),
                               null.alias("upper_95"), "actual")
    future_rows = fut.select(*keys, week, week_to_date(F.col(week)).alias("week_date"), "forecast",
                             (F.col("forecast") - Z80 * F.col("sigma")).alias("lower_80"),
                             (F.col("forecast") + Z80 * F.col("sigma")).alias("upper_80"),
                             (F.col("forecast") - Z95 * F.col("sigma")).alias("lower_95"),
                             (F.col("forecast") + Z95 * F.col("sigma")).alias("upper_95"),
                             null.alias("actual"))
    return history_rows.unionByName(future_rows)


def series_inventory(df: DataFrame, keys: Sequence[str], week: str = "wm_week", value: str = "pos_qty") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(week).alias("first_week"), F.max(week).alias("last_week"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(week).alias("n_weeks"),
        F.sum(value).alias("total_qty"))
