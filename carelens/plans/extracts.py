"""Loading of household interest files and delimited demographic extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.session import scratch_path
from carelens.sources.delimited import parse_fixed_arity, read_delimited
from carelens.sources.tables import read_table, write_parquet

INTEREST_FIELDS = ["zip9_code", "number_of_households"] + [f"hh_interest_{i:02d}" for i in range(1, 13)]
DEMOGRAPHIC_SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType()), T.StructField("number_of_households", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "mean_hh_income", "median_age", "per_hh_child_0to2", "per_hh_child_3to5", "per_hh_child_6to10",
        "per_hh_child_11to15", "per_hh_child_16to17", "per_hh_with_small_office")],
])
# Missing-value markers of the demographic extracts.
NULL_MARKERS = ["NA", "", "-"]


def interest_table(lines: DataFrame) -> DataFrame:
    """Two-space separated interest lines to a typed table with a validity flag."""
    return parse_fixed_arity(lines, "line", INTEREST_FIELDS, INTEREST_FIELDS[1:], "  ",
                             keep=("source_file", "line_no"))


def household_interest_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed interest table, saved as Parquet (failing if the folder exists) and read back."""
    out_dir = out_dir or scratch_path(spark, "household-interests")
    write_parquet(interest_table(read_table(spark, data_dir, "interest_lines")), out_dir)
    return spark.read.parquet(out_dir)


def read_demographic_extract(spark: SparkSession, path: str) -> DataFrame:
    """A demographic CSV extract: two preamble lines, a header, several NULL markers."""
    return read_delimited(spark, path, DEMOGRAPHIC_SCHEMA, ",", skip=2, null_values=NULL_MARKERS, header=True)
