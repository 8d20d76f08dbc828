import pytest

from carelens.plans import forecast as fp
from tests.oracle import assert_same, duck

CASES = [
    (fp.weekly_series_totals, fp.WEEKLY_SERIES_TOTALS_SQL),
    (fp.store_weekly_totals, fp.STORE_WEEKLY_TOTALS_SQL),
    (fp.week_start_dates, fp.WEEK_START_DATES_SQL),
    (fp.eligible_series, fp.ELIGIBLE_SERIES_SQL),
    (fp.nonzero_year_rows, fp.NONZERO_YEAR_ROWS_SQL),
    (fp.future_week_labels, fp.FUTURE_WEEK_LABELS_SQL),
    (fp.seasonal_difference_forecast, fp.SEASONAL_DIFFERENCE_FORECAST_SQL),
    (fp.series_inventory, fp.SERIES_INVENTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def test_week_label_examples(spark):
    from pyspark.sql import functions as F
    from carelens.functions.columns import week_to_date
    from carelens.operators.forecast import next_week_label
    r = spark.range(1).select(
        week_to_date(F.lit(201301)).alias("a"), week_to_date(F.lit(202553)).alias("b"),
        next_week_label(F.lit(201252), F.lit(1)).alias("c"), next_week_label(F.lit(201250), F.lit(55)).alias("d")).first()
    assert str(r.a) == "2013-01-07" and str(r.b) == "2026-01-06"
    assert r.c == 201301 and r.d == 201401


def test_bounds_nest(spark, sf01):
    rows = fp.seasonal_difference_forecast(spark, sf01).where("lower_95 IS NOT NULL").collect()
    assert rows
    for r in rows:
        assert r.lower_95 <= r.lower_80 <= r.forecast <= r.upper_80 <= r.upper_95
