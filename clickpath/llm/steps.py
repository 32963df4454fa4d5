"""Steps of a long job whose shuffle files go as soon as the step is written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickpath.session import stage_table


def finished_step(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage the table that `build` describes, then let Spark delete the shuffle files behind it.

    Spark deletes them when the driver's JVM collects the plan that made them, which it may not do before
    the job ends. `build` keeps the plan out of the caller's hands, so that a collection can free it now.
    """
    table = stage_table(build(), name)
    table.sparkSession.sparkContext._jvm.System.gc()
    return table
