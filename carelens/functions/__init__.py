"""Reusable column expressions."""

from carelens.functions.columns import (
    clean_category,
    class_probability,
    compound_key,
    is_int32,
    keyed_uniform,
    logistic,
    nan_to_null,
    parse_decimal,
    parse_int32,
    parse_number,
    recode,
    week_to_date,
)

__all__ = [
    "clean_category", "class_probability", "compound_key", "is_int32", "keyed_uniform",
    "logistic", "nan_to_null", "parse_decimal", "parse_int32", "parse_number", "recode",
    "week_to_date",
]
