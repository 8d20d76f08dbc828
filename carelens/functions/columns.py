"""Column expressions used across jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number in 32-bit range: optional sign, digits only.
INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal number as text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_category(c: str | Column, blank: str = "BLANK", missing: str = "MISSING") -> Column:
    """Empty or all-space text becomes ``blank``, NULL becomes ``missing``.

    Other values stay exactly as they are: untrimmed, case and inner spaces kept.
    """
    c = col_of(c)
    return (F.when(c.isNull(), F.lit(missing))
            .when(F.trim(c) == "", F.lit(blank))
            .otherwise(c))


def parse_decimal(c: str | Column) -> Column:
    """Text with surrounding spaces removed, read as a double; non-numbers give NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_int32(c: str | Column) -> Column:
    """A whole number in 32-bit range (optional sign, digits only), else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def is_int32(c: str | Column) -> Column:
    """True when the text is a whole number in 32-bit range."""
    c = col_of(c)
    return F.coalesce(c.rlike(INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """Number written with thousands commas; '-', blanks and other text give NULL."""
    t = F.regexp_replace(F.trim(col_of(c)), ",", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def keyed_uniform(key: str | Column, seed: int | str) -> Column:
    """A uniform number in [0, 1) that depends only on the key and the seed.

    The first 32 bits of ``md5(seed:key)`` over 2^32. Unlike ``rand``, it gives
    the same value however the rows are partitioned, ordered or retried, so a
    lost executor recomputes the same split.
    """
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(4294967296.0)


def week_to_date(week: str | Column) -> Column:
    """Retail week ``yyyyww`` to 1 January of yyyy plus ``7 * ww - 1`` days."""
    w = col_of(week)
    return F.date_add(F.make_date(F.floor(w / 100).cast("int"), F.lit(1), F.lit(1)),
                      (F.lit(7) * (w % 100) - 1).cast("int"))


def compound_key(cols: Iterable[str | Column], sep: str = "-") -> Column:
    return F.concat_ws(sep, *[col_of(c) for c in cols])


def recode(c: str | Column, mapping: Mapping, value_type: str = "int") -> Column:
    """Exact-match recode through a fixed map; unmapped values give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def logistic(margin: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(margin)))


def class_probability(c: str | Column, index: int = 1) -> Column:
    """One element of an ML probability vector."""
    from pyspark.ml.functions import vector_to_array
    return F.get(vector_to_array(col_of(c)), index)
