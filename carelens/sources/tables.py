"""Reading the raw tables of a data folder, and plain Parquet, text and CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Saves a table as Parquet; by default fails when the folder already exists."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> str:
    """Comma-separated text with a header line; NULL is written as an empty field.

    Values are written exactly: surrounding spaces are kept, and an empty
    string is quoted so it reads back as empty text rather than NULL.
    """
    (df.write.mode(mode).option("header", header).option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_lines(df: DataFrame, path: str, cols: list[str], sep: str = ",",
                mode: str = "errorifexists") -> str:
    """One text line per row: the columns as text joined by ``sep``, NULL as empty."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path


def append_dated(df: DataFrame, path: str, run_date: int, partition_col: str = "yyyymmdd") -> DataFrame:
    """Writes a table under ``<path>/<partition_col>=<run_date>`` and returns it with its integer load date.

    Only that date's folder is replaced, also when there are no rows, so a
    rerun of the same day leaves none of its earlier rows and other days stay
    untouched.
    """
    folder = f"{path.rstrip('/')}/{partition_col}={int(run_date)}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).withColumn(partition_col, F.lit(int(run_date)))
