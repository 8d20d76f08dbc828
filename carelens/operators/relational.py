"""Joins; Spark broadcasts a side when its size in bytes allows it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def enrich_left(facts: DataFrame, dim: DataFrame, on: Column | Sequence[str] | str) -> DataFrame:
    """Left join of facts to a dimension; unmatched facts stay with NULL attributes."""
    return facts.join(dim, on, "left")


def merge_outer(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes=("_l", "_r")) -> DataFrame:
    """Full outer merge; key columns are coalesced and clashing names suffixed."""
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lft = left.select(*[F.col(c).alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    rgt = right.select(*[F.col(c).alias(c + suffixes[1] if c in clash else c) for c in right.columns])
    return lft.join(rgt, on, "full")


def keep_matching(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(keys, on, "left_semi")


def drop_matching(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(keys, on, "left_anti")


def lookup_flags(df: DataFrame, lookup: DataFrame, df_key: str, lookup_key: str, code_col: str,
                 rules: dict[str, Sequence[str]]) -> DataFrame:
    """One 0/1 flag per rule: 1 when the row's key has any of the rule's codes.

    The lookup is first reduced to one row per key, so repeated lookup rows
    and keys with several codes never multiply the fact rows.
    """
    per_key = lookup.where(F.col(lookup_key).isNotNull()).groupBy(lookup_key).agg(
        *[F.max(F.col(code_col).isin(list(codes)).cast("int")).alias(name) for name, codes in rules.items()])
    joined = df.join(per_key, df[df_key] == per_key[lookup_key], "left")
    return joined.select(*[df[c] for c in df.columns],
                         *[F.coalesce(per_key[name], F.lit(0)).cast("int").alias(name) for name in rules])
