"""Column expressions over the nested event record.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_ID_KEY = "ga_session_id"
PAGE_TITLE_KEY = "page_title"
PAGE_LOCATION_KEY = "page_location"


def event_param(key: str, kind: str = "int_value", params: str = "event_params") -> Column:
    """Scalar lookup of one parameter value; NULL when the key is absent.

    A key that occurs twice on one event is ambiguous, so the job fails with an
    error naming the key instead of picking one of the values silently.

    The lookup goes through the parallel arrays `event_params.key` and
    `event_params.value.<kind>`, so Parquet reads only those two leaf columns
    (nested schema pruning); a lambda over the whole struct would read every
    parameter string, URLs included.
    """
    keys = F.col(f"{params}.key")
    values = F.col(f"{params}.value.{kind}")
    position = F.array_position(keys, F.lit(key)).cast("int")
    return F.when(
        F.size(F.filter(keys, lambda k: k == F.lit(key))) > 1,
        F.raise_error(F.lit(f"event has more than one '{key}' parameter")),
    ).when(position > 0, F.element_at(values, position))


def session_id() -> Column:
    """The event's supplied session id (the ga_session_id integer parameter)."""
    return event_param(SESSION_ID_KEY, "int_value")


def hit_time(micros: str | Column = "event_timestamp") -> Column:
    """Epoch microseconds as a timestamp, keeping full microsecond precision."""
    micros = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_micros(micros)


def landing_param(key: str, is_start: Column) -> Column:
    """Lower-cased string parameter read on session starts only, NULL elsewhere.

    The duplicate-key check runs only where the value is read, so a repeated
    page_title on an ordinary page view does not fail the job.
    """
    return F.when(is_start, F.lower(event_param(key, "string_value")))


def page_path(location: Column) -> Column:
    """Lower-cased page URL cut before its first '?' (query string dropped)."""
    return F.substring_index(F.lower(location), "?", 1)


def source_medium() -> Column:
    """Traffic source and medium glued together without a separator, NULL if either is NULL."""
    return F.concat(F.col("traffic_source.source"), F.col("traffic_source.medium"))
