"""Delimited text sources: fixed-arity lines and CSV extracts with preambles.

Lines are read with Spark's splittable text source; every parse is a column
expression. A preamble is recognised by line position within the first split
of each file, where Spark keeps file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import is_int32


def drop_trailing_empty(parts: Column) -> Column:
    """Removes trailing empty strings from an array, as Java's String.split does."""
    trailing = F.aggregate(F.reverse(parts), F.struct(F.lit(0).alias("n"), F.lit(True).alias("open")),
                           lambda acc, x: F.when(acc["open"] & (x == ""), F.struct((acc["n"] + 1).alias("n"),
                                                                                  F.lit(True).alias("open")))
                           .otherwise(F.struct(acc["n"].alias("n"), F.lit(False).alias("open"))))
    return F.slice(parts, 1, F.size(parts) - trailing["n"])


def parse_fixed_arity(lines: DataFrame, line_col: str, names: Sequence[str], int_cols: Sequence[str],
                      sep: str = "  ", keep: Sequence[str] = ()) -> DataFrame:
    """Splits each line on ``sep`` into exactly ``len(names)`` fields.

    Integer fields must be whole numbers in 32-bit range. Any other line gives
    the default row ('' and zeros) with ``is_valid`` false; no line is dropped.
    """
    import re
    parts = drop_trailing_empty(F.split(F.col(line_col), re.escape(sep)))
    with_parts = lines.select(*keep, parts.alias("_p"))
    ok = F.size("_p") == len(names)
    for i, n in enumerate(names):
        if n in int_cols:
            ok = ok & is_int32(F.get(F.col("_p"), i))
    with_ok = with_parts.select(*keep, "_p", F.coalesce(ok, F.lit(False)).alias("is_valid"))
    cols = []
    for i, n in enumerate(names):
        v = F.get(F.col("_p"), i)
        if n in int_cols:
            cols.append(F.when(F.col("is_valid"), v.try_cast("int")).otherwise(F.lit(0)).cast("int").alias(n))
        else:
            cols.append(F.when(F.col("is_valid"), v).otherwise(F.lit("")).alias(n))
    return with_ok.select(*keep, *cols, "is_valid")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", skip: int = 0,
                   null_values: Sequence[str] = ("",), header: bool = True) -> DataFrame:
    """CSV text with ``skip`` preamble lines, an optional header and several NULL markers.

    Fields are parsed as text, the markers become NULL, and each column is
    cast to the declared type (text that is not a value of it gives NULL).
    Column names come from the header when there is one.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    head_rows = skip + (1 if header else 0)
    if head_rows:
        first = lines.where(F.col("_start") == 0)
        ranked = first.withColumn("_ln", F.row_number().over(Window.partitionBy("_file").orderBy("_mid")))
        heads = ranked.where(F.col("_ln") <= head_rows)
        body = lines.join(heads.select("_file", "_mid"), ["_file", "_mid"], "left_anti")
    else:
        body = lines
    names = [f.name for f in schema.fields]
    if header:
        header_line = heads.where(F.col("_ln") == head_rows).select("value").first()
        if header_line is not None:
            names = [n.strip().strip('"') for n in header_line[0].split(sep)]
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    parsed = body.select(F.from_csv("value", text_schema.simpleString(), {"sep": sep, "nullValue": "\u0000",
                                                                          "emptyValue": ""}).alias("r"))
    types = {f.name: f.dataType for f in schema.fields}
    markers = list(null_values)
    out = []
    for i, n in enumerate(names):
        raw = F.col(f"r._c{i}")
        v = F.when(~raw.isin(markers), raw)
        dtype = types.get(n, T.StringType())
        out.append((v if isinstance(dtype, T.StringType) else v.try_cast(dtype)).alias(n))
    return parsed.select(*out)
