"""Result tables that are replaced atomically.

A table lives in one folder:

    <location>/data/v_<version>/   one complete Parquet data set per run
    <location>/_commits/           a small log, one row per completed run

A run first writes its data set into a fresh version folder. Only after that
write has committed does it append one row (version, data path, properties) to
the commit log. Readers take the newest logged version, so they see either the
previous table or the new one, never a partial write: a run that fails or is
stopped leaves at most an unlogged folder that nothing reads. Earlier versions
stay on disk so a bad run can be rolled back; pruning them is left to the
storage retention policy.

The commit log also carries free-form properties, which the incremental
refresh uses to record the shards a version covers.

A table can also be kept in parts (one per day, say), of which a run replaces
only some (`replace_parts`). Parts lie in `<location>/data/version=<version>/part=<value>/`
and the log names the version that holds each part.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("data_path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("properties", T.StringType(), True),
    ]
)


def result_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where named result tables are kept."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/clickpath"


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or result_root(spark)).rstrip('/')}/{name}"


def _new_version() -> str:
    return f"{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:12]}"


def replace_table(
    df: DataFrame,
    location: str,
    properties: dict | None = None,
    name: str | None = None,
) -> str:
    """Create or wholly replace the table at `location` with the rows of `df`.

    Column names, order and types are those of `df`; repeats are kept. When
    `name` is given the session catalog shows the new version under that name
    (see `take_names`). Returns the data path of the new version.
    """
    written = write_version(df, location)
    with take_names(df.sparkSession, {name: written.data_path} if name else {}):
        commit(df.sparkSession, written, properties or {})
    return written.data_path


class Version(NamedTuple):
    """A complete data set of the table at `location`, current once it is committed."""

    location: str
    version: str
    data_path: str


def write_version(df: DataFrame, location: str) -> Version:
    """Write `df` as a new version that nobody reads yet."""
    location, version = location.rstrip("/"), _new_version()
    written = Version(location, version, f"{location}/data/v_{version}")
    df.write.mode("errorifexists").parquet(written.data_path)
    return written


def read_version(spark: SparkSession, written: Version) -> DataFrame:
    """The rows of a version, committed or not."""
    return spark.read.parquet(written.data_path)


def commit(spark: SparkSession, written: Version, properties: dict) -> None:
    """Make a written version the current one."""
    row = Row(written.version, written.data_path, datetime.now(timezone.utc), json.dumps(properties))
    spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{written.location}/_commits")


def replace_parts(
    df: DataFrame,
    location: str,
    replaced: list[str] | None = None,
    properties: dict | None = None,
    base: str | None = None,
) -> str:
    """Replace single parts of the table at `location` in one commit; returns the new version.

    `df` has a string column `part` of letters, digits and hyphens. The parts in
    `replaced` (default: every part) hold afterwards exactly the rows of `df`, none
    if it has none for them; all other parts stay as they were in version `base`
    (default: the current one), without being read or written. Rows are laid out as
    `df` has them, so range-partition it by part first.
    """
    spark = df.sparkSession
    version = _new_version()
    data = f"{location.rstrip('/')}/data"
    df.write.partitionBy("part").parquet(f"{data}/version={version}")
    parts = {}
    if replaced is not None:
        earlier = commit_properties(spark, location, base).get("parts", {})
        parts = {p: v for p, v in earlier.items() if p not in set(replaced)}
    parts |= dict.fromkeys((r.part for r in df.sparkSession.read.schema("part string").parquet(
        f"{data}/version={version}").distinct().collect()), version)  # one value per part, from folder names
    unexpected = set() if replaced is None else {p for p, v in parts.items() if v == version} - set(replaced)
    if unexpected:
        raise ValueError(f"rows outside the parts to replace: {sorted(unexpected)[:5]}")
    schema = df.drop("part").schema.json()
    commit(spark, Version(location.rstrip("/"), version, data), {**(properties or {}), "parts": parts, "schema": schema})
    return version


def _quoted(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _view_text(spark: SparkSession, name: str) -> str | None:
    """The query behind a view, None for a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'View Text'").collect()
    return rows[0].data_type if rows else None


@contextmanager
def take_names(spark: SparkSession, paths: dict[str, str]) -> Iterator[None]:
    """Let every catalog name in `paths` show the Parquet data at its path, for good if the block succeeds.

    A name is a view, replaced in one catalog change, so readers see the old
    columns and rows or the new ones. A table that had the name is renamed to
    `<name>_replaced_<time>`, never dropped. If a name cannot be taken, or the
    block fails, all names show again what they showed before.
    """
    undo: list[Callable[[], object]] = []
    try:
        for name, path in paths.items():
            quoted = _quoted(name)
            view = f"CREATE OR REPLACE VIEW {quoted} AS "
            if spark.catalog.tableExists(name):
                text = _view_text(spark, name)
                if text is None:
                    aside = _quoted(f"{name}_replaced_{time.time_ns()}")
                    spark.sql(f"ALTER TABLE {quoted} RENAME TO {aside}")
                    undo.append(partial(spark.sql, f"ALTER TABLE {aside} RENAME TO {quoted}"))
                    undo.append(partial(spark.sql, f"DROP VIEW IF EXISTS {quoted}"))
                else:
                    undo.append(partial(spark.sql, view + text))
            else:
                undo.append(partial(spark.sql, f"DROP VIEW IF EXISTS {quoted}"))
            spark.sql(view + "SELECT * FROM parquet.`" + path.replace("`", "``") + "`")
        yield
    except BaseException:
        for step in reversed(undo):
            step()
        raise


def current_commit(spark: SparkSession, location: str, version: str | None = None) -> Row | None:
    """The newest commit-log row of the table at `location` (or that of `version`), None if there is none."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{location.rstrip('/')}/_commits")
        if version:
            log = log.where(F.col("version") == version)
        return log.orderBy(F.col("version").desc()).limit(1).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_table(
    spark: SparkSession, location: str, parts: list[str] | None = None, version: str | None = None
) -> DataFrame:
    """The current version of the table at `location`, or an earlier one; of a table in parts, only `parts` if given."""
    found = current_commit(spark, location, version)
    if found is None:
        raise FileNotFoundError(f"no committed table at {location}")
    properties = json.loads(found.properties or "{}")
    if "parts" not in properties:
        return spark.read.parquet(found.data_path)
    schema = T.StructType.fromJson(json.loads(properties["schema"]))
    held = {p: v for p, v in properties["parts"].items() if parts is None or p in set(parts)}
    if not held:
        return spark.createDataFrame([], schema)
    paths = [f"{found.data_path}/version={v}/part={p}" for p, v in sorted(held.items())]
    return spark.read.schema(schema).parquet(*paths)


def commit_properties(spark: SparkSession, location: str, version: str | None = None) -> dict:
    """Properties recorded with the current version, or an earlier one ({} when there is none)."""
    found = current_commit(spark, location, version)
    return json.loads(found.properties) if found is not None and found.properties else {}
