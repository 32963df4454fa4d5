"""Distinct browsers over any span of days, from small summaries stored once per day.

Distinct counts don't add up over days, but HyperLogLog sketches can be merged. One sketch
per day, discovery method and funnel stage is enough to answer every span without the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**16 registers: a standard error of 0.4 %, so an estimate off by 2 % is five standard errors away.
# A sketch takes at most 64 KB, and a few bytes per browser while there are few.
PRECISION = 16
GROUP = ["disco_action", "funnel_action"]


def daily_reach(attributed: DataFrame) -> DataFrame:
    """One sketch of the browsers per UTC day, discovery method and stage; `part` is the day (yyyyMMdd)."""
    day = F.to_date("hit_time")
    return (
        attributed.where("user_pseudo_id is not null").groupBy(day.alias("day"), *GROUP)
        .agg(F.hll_sketch_agg("user_pseudo_id", F.lit(PRECISION)).alias("browsers"))
        .withColumn("part", F.date_format("day", "yyyyMMdd"))
    )


def rolling_reach(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct browsers per method and stage for spans of days ending on each day of the summaries.

    Each summary is handed to the days whose span holds it, up to the last day there is. Sketches are
    merged before they are shuffled.
    """
    last = summaries.agg(F.max("day").alias("last"))
    spread = summaries.join(F.broadcast(last)).select(  # one row: the last day
        "day", "last", *GROUP, "browsers", F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    )
    ends = F.sequence(F.col("day"), F.least("last", F.date_add("day", F.col("span_days") - 1)))
    return (
        spread.select(F.explode(ends).alias("end_day"), "span_days", *GROUP, "browsers")
        .groupBy("end_day", "span_days", *GROUP)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("browsers")).alias("browsers"))
    )
