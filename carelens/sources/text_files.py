"""Line, JSON and SQL sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (splittable, so large files spread over tasks)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines tagged with the path of the file they came from."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """JSON documents read with a declared schema (one per line unless ``multiline``)."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """SQL over catalog tables and the given DataFrames registered as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
