"""Warnings when a kind of event stops arriving or drops sharply.

Daily counts per event kind are laid on a calendar without gaps, so a day without any
event is a zero and not a missing row. Each day is compared with the same weekday of the
weeks round it: their median is what to expect, and the median distance from it how much
such days differ anyway. Both ignore single odd days, so one fault neither hides another
nor raises alarms for its neighbours, and quiet weekends are measured against weekends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_KINDS = "(all events)"


def median(values: Column) -> Column:
    """Median of an array of numbers, NULL if it is empty."""
    ordered = F.array_sort(values)
    n = F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return (low + high) / 2.0


def daily_volumes(events: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Events per day and kind (event_name), zeros included, and per day over all kinds.

    The calendar runs from `start` to `end` (yyyyMMdd), by default from the first to the last valid
    event date. Every kind seen on any of these days appears on each of them.
    """
    rows = events.select(F.to_date(F.when(F.col("event_date").rlike(r"^[0-9]{8}\z"), F.col("event_date")), "yyyyMMdd").alias("day"), "event_name")
    counts = rows.where("day is not null and event_name is not null").groupBy("day", "event_name").agg(
        F.count(F.lit(1)).alias("events")
    )
    if start:
        counts = counts.where(F.col("day") >= F.to_date(F.lit(start), "yyyyMMdd"))
    if end:
        counts = counts.where(F.col("day") <= F.to_date(F.lit(end), "yyyyMMdd"))
    total = counts.groupBy("day").agg(F.sum("events").alias("events")).withColumn("event_name", F.lit(ALL_KINDS))
    counts = counts.unionByName(total)
    first = F.to_date(F.lit(start), "yyyyMMdd") if start else F.min("day")
    last = F.to_date(F.lit(end), "yyyyMMdd") if end else F.max("day")
    span = counts.agg(first.alias("first"), last.alias("last")).where("last >= first").withColumn("one", F.lit(1))
    kinds = counts.select("event_name", F.lit(1).alias("one")).distinct()
    calendar = kinds.join(F.broadcast(span), "one").select(  # one row: the first and the last day
        "event_name", F.explode(F.sequence("first", "last")).alias("day")
    )
    return calendar.join(counts, ["event_name", "day"], "left").select(
        "day", "event_name", F.coalesce("events", F.lit(0)).alias("events")
    )


def with_expectation(volumes: DataFrame, weeks: int = 4) -> DataFrame:
    """Add `expected` and `spread`: the median, and the median distance from it, of the same weekday up to `weeks` weeks away."""
    same_day = Window.partitionBy("event_name", F.dayofweek("day")).orderBy("day")
    others = F.concat(
        F.collect_list("events").over(same_day.rowsBetween(-weeks, -1)),
        F.collect_list("events").over(same_day.rowsBetween(1, weeks)),
    )
    return (
        volumes.withColumn("others", others).withColumn("expected", median(F.col("others")))
        .withColumn("spread", median(F.transform("others", lambda n: F.abs(n - F.col("expected"))))).drop("others")
    )


def collection_alerts(events: DataFrame, start: str | None = None, end: str | None = None,
                      weeks: int = 4, lowest_share: float = 0.65, certainty: float = 3.0) -> DataFrame:
    """One row per day and event kind that stopped or dropped: day, event_name, events, expected, share, alert.

    `alert` is 'missing' without any event and 'dropped' below `lowest_share` of the expected number. Either
    way the shortfall must exceed `certainty` times what chance (the root of the expected number) and the
    usual spread explain together, so rare kinds do not raise alarms by being rare. Days over all kinds
    are listed under '(all events)'. Repeated events count like others.
    """
    rows = with_expectation(daily_volumes(events, start, end), weeks)
    usual = F.sqrt(F.col("expected") + F.pow(1.4826 * F.col("spread"), 2))  # 1.4826 turns the median distance into a standard deviation
    short = (F.col("expected") - F.col("events") > certainty * usual) & (F.col("events") < lowest_share * F.col("expected"))
    return rows.where(short).select(
        "day", "event_name", "events", "expected", F.try_divide("events", "expected").alias("share"),
        F.when(F.col("events") == 0, "missing").otherwise("dropped").alias("alert"),
    )
