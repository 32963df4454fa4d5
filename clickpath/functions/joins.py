"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL equals NULL, keeping one copy of each key.

    The right side's keys are renamed first, so the join stays unambiguous even
    when both sides derive from the same scan. Null-safe equality is still an
    equi-join key for Spark, so the usual hash or sort-merge strategies apply.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys])
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for c in keys:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}")))
    return joined.drop(*[f"_r_{c}" for c in keys])
