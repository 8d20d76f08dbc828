"""Cleaned model input for billing calls.

Raw IVR calls carry untrimmed categories, numbers written as text with
several missing markers, exact repeated rows and a hot zip code. The frame
normalises categories, parses the text numbers, joins zip demographics, fills
numeric gaps with zero and adds call day and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import clean_category, parse_decimal
from carelens.operators.prep import fill_numeric
from carelens.operators.relational import enrich_left
from carelens.sources.tables import read_table

CATEGORY_COLUMNS = [
    "outageflag", "plannedoutages", "accountstatus", "accounttype", "addresstype", "phonetype",
    "dwell_code", "install", "cancelledappt", "closedappt", "seasonal", "nonpaydisco", "source",
    "searchstatus",
]
MONEY_COLUMNS = ["currentbalance", "previousdueamount", "previouspaymentamount"]
DAY_COLUMNS = ["delinq_days", "past_due_diff"]
FLAG_COLUMNS = ["nonpaydiscoii", "p_billing", "p_p_billing", "p_p_p_billing", "p_p_p_p_billing",
                "p_p_p_p_p_billing"]
NUMERIC_CALL_COLUMNS = MONEY_COLUMNS + DAY_COLUMNS + FLAG_COLUMNS
DEMOGRAPHIC_COLUMNS = [
    "number_of_households", "mean_hh_income", "median_age", "per_hh_child_0to2",
    "per_hh_child_3to5", "per_hh_child_6to10", "per_hh_child_11to15", "per_hh_child_16to17",
    "per_hh_with_small_office",
]
TIME_COLUMNS = ["dom", "hour"]
FRAME_COLUMNS = (["call_id", "billing"] + CATEGORY_COLUMNS + NUMERIC_CALL_COLUMNS
                 + DEMOGRAPHIC_COLUMNS + TIME_COLUMNS)
# Numeric model inputs: call numbers, demographics, call day and hour.
NUMERIC_FEATURES = NUMERIC_CALL_COLUMNS + DEMOGRAPHIC_COLUMNS + TIME_COLUMNS


def distinct_calls(ivr_calls: DataFrame) -> DataFrame:
    """Repeated call rows are exact copies of one call, so one row per call id stays."""
    return ivr_calls.dropDuplicates(["call_id"])


def clean_calls(ivr_calls: DataFrame) -> DataFrame:
    """Call-level cleaning, one row per call, numeric gaps not yet filled."""
    calls = distinct_calls(ivr_calls)
    return calls.select(
        "call_id", F.col("billing").cast("int").alias("billing"), "zipcode",
        *[clean_category(c).alias(c) for c in CATEGORY_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in MONEY_COLUMNS],
        *[parse_decimal(c).alias(c) for c in DAY_COLUMNS],
        *[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS],
        F.dayofmonth("start_date").alias("dom"),
        F.hour("start_date").alias("hour"),
    )


def call_features(ivr_calls: DataFrame) -> DataFrame:
    """One filled row per call without demographics (for jobs that do not use them)."""
    calls = clean_calls(ivr_calls).drop("zipcode")
    return fill_numeric(calls, 0)


def model_frame(ivr_calls: DataFrame, zip_demographics: DataFrame) -> DataFrame:
    """The billing model frame.

    Zip codes are compared exactly. The demographic table is reference data
    of bounded size, so it is broadcast when its size check passes, which
    also keeps the hot zip from skewing a shuffle join; a call that matches
    two demographic rows gives two rows.
    """
    calls = clean_calls(ivr_calls)
    demo = zip_demographics.select(
        "zip_code", F.col("number_of_households").cast("int").alias("number_of_households"),
        *[F.col(c).cast("double").alias(c) for c in DEMOGRAPHIC_COLUMNS[1:]])
    joined = enrich_left(calls, demo, calls["zipcode"] == demo["zip_code"])
    return fill_numeric(joined.select(*FRAME_COLUMNS), 0)


def billing_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(read_table(spark, data_dir, "ivr_calls"),
                       read_table(spark, data_dir, "zip_demographics"))


# Reference SQL over the raw tables; shared by the billing jobs' checks.
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _clean_cat_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'MISSING' WHEN trim({c}) = '' THEN 'BLANK' ELSE {c} END AS {c}"


def _fill_sql(c: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}"
    return f"COALESCE({c}, 0) AS {c}"


def _parse_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


BILLING_CALLS_SQL = (
    "(SELECT call_id, billing, zipcode, "
    + ", ".join(_clean_cat_sql(c) for c in CATEGORY_COLUMNS) + ", "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MONEY_COLUMNS) + ", "
    + ", ".join(f"{_parse_sql(c)} AS {c}" for c in DAY_COLUMNS) + ", "
    + ", ".join(FLAG_COLUMNS)
    + ", day(start_date) AS dom, hour(start_date) AS hour"
    + " FROM (SELECT * FROM ivr_calls QUALIFY row_number() OVER (PARTITION BY call_id) = 1))"
)

# One filled row per call, without demographics.
CALL_FEATURES_SQL = (
    "(SELECT call_id, billing, " + ", ".join(CATEGORY_COLUMNS) + ", "
    + ", ".join(_fill_sql(c, c in MONEY_COLUMNS + DAY_COLUMNS) for c in NUMERIC_CALL_COLUMNS)
    + ", COALESCE(dom, 0) AS dom, COALESCE(hour, 0) AS hour FROM " + BILLING_CALLS_SQL + ")"
)

BILLING_MODEL_FRAME_SQL = (
    "SELECT call_id, billing, " + ", ".join(CATEGORY_COLUMNS) + ", "
    + ", ".join(_fill_sql(c, c in MONEY_COLUMNS + DAY_COLUMNS) for c in NUMERIC_CALL_COLUMNS) + ", "
    + ", ".join(_fill_sql(c, c != "number_of_households") for c in DEMOGRAPHIC_COLUMNS)
    + ", COALESCE(dom, 0) AS dom, COALESCE(hour, 0) AS hour FROM " + BILLING_CALLS_SQL
    + " c LEFT JOIN zip_demographics z ON c.zipcode = z.zip_code"
)
