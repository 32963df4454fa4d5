"""Ordered scans per group that never put one group into one task.

`row_number()` or a running `max()` over `Window.partitionBy(key)` sends every
row of a key to a single task. One browser (a monitoring agent) or the group of
NULL browsers can hold a large share of all rows, so that task would become the
whole job. The scan here is exact and splits hot keys instead:

1. range-partition by (key, order): a hot key is cut into contiguous slices,
   each slice in its own partition, slices in key order;
2. run the window inside each (partition, key) slice;
3. summarise each slice of a cut key (row count, maxima) - one row per slice;
4. prefix-sum / prefix-max the slice summaries per key (a key has at most as
   many slices as there are partitions);
5. add each slice's offset back to its rows.

Slices follow one another, so only the first and the last key of a partition can
have rows in another one. Steps 3 to 5 look at these keys alone: two rows per
partition at most, which are broadcast, while the scanned rows stay where they are.

Range bounds keep equal sort keys in one partition, so slice order equals sort
order and the result equals the single-window answer. The windowed slices are
checkpointed before their summaries are joined back (see `materialize`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import materialize

_PID = "_slice"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    row_number: str | None = None,
    running_max: dict[str, str] | None = None,
    previous_max: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add per-group running values, ordered by `order`, splitting hot groups.

    row_number:   name of a LongType column numbering each group's rows 1, 2, ...
    running_max:  {output: input} maximum of input over the group's rows up to
                  and including the current one (NULLs skipped)
    previous_max: {output: input} the same over rows strictly before the current
                  one in `order` (NULL for a group's first row)

    NULL keys form one group. Rows that tie on every `order` column are numbered
    in any order, and for previous_max they count as before one another in that
    order, so `order` should be a total order where that matters.
    """
    running_max = running_max or {}
    previous_max = previous_max or {}
    n = _partitions(df, num_partitions)
    sliced = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order)
    sliced = sliced.withColumn(_PID, F.spark_partition_id())
    within = Window.partitionBy(_PID, *by).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = within.rowsBetween(Window.unboundedPreceding, -1)

    local = sliced
    aggs = [F.count(F.lit(1)).alias("_slice_rows")]
    if row_number:
        local = local.withColumn("_local_rn", F.row_number().over(within))
    maxima = sorted(set(running_max.values()) | set(previous_max.values()))
    for i, col in enumerate(maxima):
        aggs.append(F.max(col).alias(f"_slice_max{i}"))
    for out, col in running_max.items():
        local = local.withColumn(f"_local_{out}", F.max(col).over(upto))
    for out, col in previous_max.items():
        local = local.withColumn(f"_local_{out}", F.max(col).over(before))

    # The slice ids depend on sampled range bounds; both uses of `local` below
    # must see the same assignment, so continue from one written copy.
    local = materialize(local)
    earlier = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.col(_PID).alias("_s" + _PID), *[F.col(c).alias("_s_" + c) for c in by]]
    offsets.append(F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_rows_before"))
    for i, _ in enumerate(maxima):
        offsets.append(F.max(f"_slice_max{i}").over(earlier).alias(f"_max_before{i}"))
    group = F.struct(*by)
    ends = local.groupBy(_PID).agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    cut = local.join(F.broadcast(ends), _PID).where((group == F.col("_first")) | (group == F.col("_last")))
    slices = cut.groupBy(_PID, *by).agg(*aggs).select(*offsets)

    cond = [F.col(_PID) == F.col("_s" + _PID)] + [F.col(c).eqNullSafe(F.col("_s_" + c)) for c in by]
    out = local.join(F.broadcast(slices), reduce(lambda a, b: a & b, cond), "left")
    if row_number:
        out = out.withColumn(row_number, (F.col("_local_rn") + F.coalesce("_rows_before", F.lit(0))).cast("long"))
    for name, col in {**running_max, **previous_max}.items():
        i = maxima.index(col)
        out = out.withColumn(name, F.greatest(F.col(f"_local_{name}"), F.col(f"_max_before{i}")))
    helpers = [c for c in out.columns if c.startswith("_s_") or c.startswith("_local_")
               or c.startswith("_max_before")] + [_PID, "_s" + _PID, "_rows_before"]
    return out.drop(*[c for c in helpers if c in out.columns])
