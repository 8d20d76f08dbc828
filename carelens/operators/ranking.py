"""Exact global ranks and running sums without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned by their ordering keys. Each range is ranked by a window partitioned on its range id, and the
totals of earlier ranges are added as offsets. The offsets table has at most
one row per range and group, so the work spreads over all executors while
the result equals the single-window one exactly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import ensure_checkpoint_dir

_RANGE = "_range_id"


def range_ids(df: DataFrame, keys: Sequence[str], rows_per_range: int = 2_000_000,
              n_rows: int | None = None) -> tuple[DataFrame, int]:
    """Adds a range id that is monotone in the (non-NULL) key tuple.

    The rows are range-partitioned by the keys and the partition's number is
    materialised with them, so later passes see the same ranges. A range holds
    about ``rows_per_range`` rows whenever the key tuples are distinct.
    """
    n = df.count() if n_rows is None else n_rows
    n_ranges = max(1, math.ceil(n / max(1, rows_per_range)))
    if n_ranges == 1:
        return df.withColumn(_RANGE, F.lit(0)), 1
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n_ranges, *keys).withColumn(_RANGE, F.spark_partition_id()).checkpoint(), n_ranges


def ordered_prefix(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                   sums: Mapping[str, Column] | None = None, rank_col: str = "rank",
                   rows_per_range: int = 2_000_000, n_rows: int | None = None, inclusive: bool = True) -> DataFrame:
    """Rank (1-based) and inclusive running sums in ``order_by`` order within each group.

    The keys ``partition_by + order_by`` must be non-NULL and should be
    distinct (add a unique tiebreak column); equal tuples get distinct ranks
    in an unspecified order. Equivalent to ``row_number`` and running ``sum``
    over ``Window.partitionBy(partition_by).orderBy(order_by)``. Pass
    ``n_rows`` when the row count is already known to save a pass. Without
    ``inclusive`` a row's sums are those of the rows before it (0 for none).
    """
    sums = dict(sums or {})
    keys = list(partition_by) + list(order_by)
    base = df.select("*", *[c.alias(f"_v_{name}") for name, c in sums.items()])
    ranged, n_ranges = range_ids(base, keys, rows_per_range=rows_per_range, n_rows=n_rows)

    local_w = (Window.partitionBy(_RANGE, *partition_by).orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    local = ranged.select(
        "*",
        F.row_number().over(Window.partitionBy(_RANGE, *partition_by).orderBy(*order_by)).alias("_local_rank"),
        *[(F.sum(f"_v_{name}").over(local_w) if inclusive else F.coalesce(F.sum(f"_v_{name}").over(local_w), F.lit(0)))
          .alias(f"_local_{name}") for name in sums],
    )
    if n_ranges == 1:
        out = local.withColumn(rank_col, F.col("_local_rank").cast("long"))
        for name in sums:
            out = out.withColumn(name, F.col(f"_local_{name}"))
    else:
        totals = ranged.groupBy(_RANGE, *partition_by).agg(
            F.count(F.lit(1)).alias("_t_rows"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
        before = (Window.partitionBy(*partition_by).orderBy(_RANGE)
                  .rowsBetween(Window.unboundedPreceding, -1))
        offsets = totals.select(
            _RANGE, *partition_by,
            F.coalesce(F.sum("_t_rows").over(before), F.lit(0)).alias("_o_rows"),
            *[F.sum(f"_t_{name}").over(before).alias(f"_o_{name}") for name in sums],
        )
        if not partition_by:
            # At most one row per range: a proven bound, so it is broadcast.
            offsets = F.broadcast(offsets)
        out = local.join(offsets, [_RANGE, *partition_by], "left")
        out = out.withColumn(rank_col, (F.col("_local_rank") + F.col("_o_rows")).cast("long"))
        for name in sums:
            out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(
                F.col(f"_o_{name}"), F.lit(0).cast(out.schema[f"_local_{name}"].dataType)))
    drop = [c for c in out.columns if c.startswith(("_v_", "_local_", "_o_", "_t_")) or c == _RANGE]
    return out.drop(*drop)


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """Bucket 1..n of a 1-based rank, as ``ntile(n)`` assigns it.

    With q = total div n and m = total mod n, buckets 1..m hold q + 1 rows and
    the others q, in rank order.
    """
    q = F.floor(total / n)
    m = total % n
    r0 = rank - 1
    big = m * (q + 1)
    return F.when(rank <= big, F.floor(r0 / (q + 1)) + 1).otherwise(
        m + F.floor((r0 - big) / q) + 1).cast("int")
