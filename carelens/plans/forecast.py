"""Weekly sales forecasting jobs over point-of-sale rows per store and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import week_to_date
from carelens.operators import forecast as fc
from carelens.operators.arima import forecast_arima, select_arima
from carelens.session import scratch_path
from carelens.sources.tables import read_table, write_csv, write_parquet

SERIES_KEYS = ["store_nbr", "item_nbr"]
AS_OF = 202624


def pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_pos")


def weekly_series_totals(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return fc.weekly_series(pos(spark, data_dir), SERIES_KEYS, as_of)


def store_weekly_totals(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return fc.weekly_series(pos(spark, data_dir), ["store_nbr"], as_of)


def week_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    weeks = pos(spark, data_dir).select("wm_week").distinct()
    return weeks.select("wm_week", week_to_date(F.col("wm_week")).alias("week_date"))


def eligible_series(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return fc.eligible_series(weekly_series_totals(spark, data_dir, as_of), SERIES_KEYS)


def nonzero_year_rows(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return fc.drop_empty_years(eligible_series(spark, data_dir, as_of), SERIES_KEYS, as_of)


def future_week_labels(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    return fc.future_weeks(nonzero_year_rows(spark, data_dir, as_of), SERIES_KEYS)


def seasonal_difference_forecast(spark: SparkSession, data_dir: str, as_of: int = AS_OF,
                                 out_dir: str | None = None) -> DataFrame:
    """Seasonal-difference forecasts of every eligible series, also written as CSV."""
    result = fc.seasonal_naive_forecast(nonzero_year_rows(spark, data_dir, as_of), SERIES_KEYS)
    out_dir = out_dir or scratch_path(spark, "seasonal-forecast")
    write_csv(result, out_dir, mode="overwrite")
    return spark.read.schema(result.schema).option("header", True).csv(out_dir)


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.series_inventory(pos(spark, data_dir), SERIES_KEYS)


# Reference SQL (DuckDB over the raw tables).
def _totals_sql(keys: str, as_of: int = AS_OF) -> str:
    return f"""
SELECT {keys}, CAST(CASE WHEN wm_week % 100 = 53 THEN wm_week - 1 ELSE wm_week END AS INTEGER) AS wm_week,
       sum(pos_qty) AS qty
FROM weekly_pos WHERE pos_qty IS NOT NULL AND wm_week < {as_of} GROUP BY ALL"""


WEEKLY_SERIES_TOTALS_SQL = _totals_sql("store_nbr, item_nbr")
STORE_WEEKLY_TOTALS_SQL = _totals_sql("store_nbr")
WEEK_START_DATES_SQL = """
SELECT wm_week, CAST(make_date(wm_week // 100, 1, 1) + INTERVAL (7 * (wm_week % 100) - 1) DAY AS DATE) AS week_date
FROM (SELECT DISTINCT wm_week FROM weekly_pos)"""
ELIGIBLE_SERIES_SQL = f"""
WITH t AS ({WEEKLY_SERIES_TOTALS_SQL})
SELECT store_nbr, item_nbr, wm_week, qty FROM t
QUALIFY count(*) OVER (PARTITION BY store_nbr, item_nbr) >= 105"""
NONZERO_YEAR_ROWS_SQL = f"""
WITH e AS ({ELIGIBLE_SERIES_SQL})
SELECT store_nbr, item_nbr, wm_week, qty FROM e
QUALIFY wm_week // 100 = {AS_OF // 100} OR sum(qty) OVER (PARTITION BY store_nbr, item_nbr, wm_week // 100) <> 0"""
FUTURE_WEEK_LABELS_SQL = f"""
WITH l AS (SELECT store_nbr, item_nbr, max(wm_week) AS last FROM ({NONZERO_YEAR_ROWS_SQL}) GROUP BY ALL),
h AS (SELECT store_nbr, item_nbr, CAST(h AS INTEGER) AS h,
             CAST((last // 100 + (last % 100 - 1 + h) // 52) * 100 + (last % 100 - 1 + h) % 52 + 1 AS INTEGER) AS wm_week
      FROM l, range(1, 53) r(h))
SELECT store_nbr, item_nbr, h, wm_week,
       CAST(make_date(wm_week // 100, 1, 1) + INTERVAL (7 * (wm_week % 100) - 1) DAY AS DATE) AS week_date FROM h"""
SEASONAL_DIFFERENCE_FORECAST_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY wm_week) AS t,
                  lag(qty, 52) OVER (PARTITION BY store_nbr, item_nbr ORDER BY wm_week) AS f
           FROM ({NONZERO_YEAR_ROWS_SQL})),
st AS (SELECT store_nbr, item_nbr, count(*) AS n, max(wm_week) AS last,
              sqrt(sum((qty - f) * (qty - f)) / (count(*) - 52)) AS sigma
       FROM s GROUP BY ALL HAVING count(*) > 52),
fu AS (SELECT st.store_nbr, st.item_nbr, sigma, n + h - 52 AS t,
              CAST((last // 100 + (last % 100 - 1 + h) // 52) * 100 + (last % 100 - 1 + h) % 52 + 1 AS INTEGER) AS wm_week
       FROM st, range(1, 53) r(h)),
rows AS (
  SELECT store_nbr, item_nbr, wm_week, f AS forecast, NULL::DOUBLE AS lower_80, NULL::DOUBLE AS upper_80,
         NULL::DOUBLE AS lower_95, NULL::DOUBLE AS upper_95, qty AS actual FROM s
  UNION ALL
  SELECT fu.store_nbr, fu.item_nbr, fu.wm_week, s.qty, s.qty - 1.281552 * sigma, s.qty + 1.281552 * sigma,
         s.qty - 1.959964 * sigma, s.qty + 1.959964 * sigma, NULL
  FROM fu JOIN s ON fu.store_nbr = s.store_nbr AND fu.item_nbr = s.item_nbr AND fu.t = s.t)
SELECT store_nbr, item_nbr, wm_week,
       CAST(make_date(wm_week // 100, 1, 1) + INTERVAL (7 * (wm_week % 100) - 1) DAY AS DATE) AS week_date,
       forecast, lower_80, upper_80, lower_95, upper_95, actual FROM rows"""
SERIES_INVENTORY_SQL = """
SELECT store_nbr, item_nbr, min(wm_week) AS first_week, max(wm_week) AS last_week, count(*) AS n_rows,
       count(DISTINCT wm_week) AS n_weeks, sum(pos_qty) AS total_qty FROM weekly_pos GROUP BY ALL"""


def arima_models(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """The best seasonal ARIMA model of every eligible series, with the series itself."""
    return select_arima(nonzero_year_rows(spark, data_dir, as_of), SERIES_KEYS)


def arima_order_selection(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Per eligible series, the ARIMA(p,0,q)(0,1,0) period-52 model with the lowest AIC."""
    return arima_models(spark, data_dir, as_of).drop("weeks", "y", "w")


def weekly_sales_forecast(spark: SparkSession, data_dir: str, as_of: int = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Whole forecasting job: per-series seasonal ARIMA forecasts 52 weeks ahead with
    80% and 95% bounds after the fitted history, written as CSV.

    The models are stored first, as history and future both read them.
    """
    models_dir = scratch_path(spark, "weekly-models")
    write_parquet(arima_models(spark, data_dir, as_of), models_dir)
    rows = forecast_arima(spark.read.parquet(models_dir), SERIES_KEYS)
    result = rows.select(*SERIES_KEYS, "wm_week", week_to_date(F.col("wm_week")).alias("week_date"), "forecast",
                         "lower_80", "upper_80", "lower_95", "upper_95", "actual", "p", "q", "status")
    out_dir = out_dir or scratch_path(spark, "weekly-forecast")
    write_csv(result, out_dir, mode="overwrite")
    return spark.read.schema(result.schema).option("header", True).csv(out_dir)
