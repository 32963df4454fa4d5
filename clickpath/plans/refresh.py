"""Keeping the journey table current as events arrive, at the cost of the sessions they touch.

New events can change earlier journey rows: a session goes on in the next shard, a
late discovery action shifts the numbers of all later ones of its browser, and
browsers that share a session id share credit. Three tables keep what is needed to
follow this exactly without going back to the export:

* `<target>`: the journey rows, in parts by the day of their session id;
* `<target>/state`: the events that act and the dimensions of each session (see `compact_core`)
  in the same parts, discovery actions with their number;
* `<target>/browsers`: how many discovery actions each browser had after each run.

A run numbers the new discovery actions together with those of the same browsers at
or after them, finds the parts in which a session is new or a number has changed, and
rebuilds those parts from the state. All others are neither read nor written.

The commit of `<target>` names the versions of the two other tables that belong to it.
A run that fails or is stopped before that commit leaves all three as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.operators.attribution import number_discoveries
from clickpath.operators.journey import compact_core, event_core, journey_of_core
from clickpath.rules import DEFAULT_RULES, Rules
from clickpath.session import stage_table
from clickpath.sources.events import read_event_shards
from clickpath.sources.tables import commit_properties, read_table, replace_parts

# Session ids are start times in seconds, so ids of one day are neighbours. Ids of another kind are
# spread over the same number of parts, which stays exact and only touches more of them.
DAY = 86_400
PARTS = 4096

USER = ["user_pseudo_id"]
BEFORE_ALL = -(1 << 63)


def session_part(session: Column, ts: Column) -> Column:
    """The part that holds a session; events without a session id lie in the part of their own day."""
    return F.pmod(F.floor(F.coalesce(session, F.floor(ts / 1_000_000), F.lit(0)) / DAY), F.lit(PARTS)).cast("string")


def _instant() -> Column:
    """Event time as the numbering sees it: a missing time comes first."""
    return F.coalesce(F.col("ts"), F.lit(BEFORE_ALL))


def renumbered_discoveries(new: DataFrame, old: DataFrame | None, browsers: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Number new discovery actions, and again those old ones that they may have shifted.

    Returns these actions with lvl_1_rn and their earlier number (old_rn, NULL if new), and `from_ts`, per
    browser the time of its first new action. Old actions before it keep their numbers. Numbering goes
    on from the last of those: one below the first that is numbered again or, if there is none, the
    browser's number of actions so far.
    """
    starts = stage_table(new.groupBy(*USER).agg(F.min(_instant()).alias("from_ts")), "renumbered-browsers")
    pool = new.withColumn("old_rn", F.lit(None).cast("long"))
    base = starts.select(*USER, F.lit(0).alias("base"))
    if old is not None:
        earliest = starts.agg(F.min("from_ts")).first()[0]
        later = old.where("rule is not null")
        if earliest is not None and earliest != BEFORE_ALL:
            later = later.where(F.col("ts") >= earliest)  # skips the files of earlier days
        later = join_null_safe(later, starts, USER).where(_instant() >= F.col("from_ts"))
        pool = pool.unionByName(later.drop("from_ts").withColumnRenamed("lvl_1_rn", "old_rn"))
        pool = stage_table(pool, "renumbered-discoveries")
        before = pool.groupBy(*USER).agg((F.min("old_rn") - 1).alias("before"))
        so_far = join_null_safe(browsers, starts, USER).groupBy(*USER).agg(F.max("actions").alias("actions"))
        base = join_null_safe(before, so_far, USER, "left").select(
            *USER, F.coalesce("before", "actions", F.lit(0)).alias("base")
        )
    numbered = join_null_safe(number_discoveries(pool), base, USER)
    numbered = numbered.withColumn("lvl_1_rn", F.col("lvl_1_rn") + F.col("base")).drop("base")
    return stage_table(numbered, "numbered-discoveries"), starts


def add_events(events: DataFrame, target: str, properties: dict, rules: Rules = DEFAULT_RULES) -> None:
    """Bring the journey table at `target` to what it would be over all events added so far and `events`.

    Every event is to be added once; `properties` are recorded with the new version, for callers to
    know what has been added.
    """
    spark = events.sparkSession
    state_at, browsers_at = f"{target}/state", f"{target}/browsers"
    done = commit_properties(spark, target)
    old = read_table(spark, state_at, version=done["state"]) if "state" in done else None
    known = read_table(spark, browsers_at, version=done["browsers"]) if "browsers" in done else None

    part = session_part(F.col("session_id"), F.col("ts"))
    new = compact_core(stage_table(event_core(events, rules), "new-events"))
    numbered, starts = renumbered_discoveries(new.where("rule is not null"), old, known)
    moved = numbered.where(F.col("old_rn").isNull() | (F.col("old_rn") != F.col("lvl_1_rn")))
    touched = [r.part for r in new.select(part.alias("part")).union(moved.select(part)).distinct().collect()]

    state = numbered.drop("old_rn").where(part.isin(touched)).unionByName(
        new.where("rule is null").withColumn("lvl_1_rn", F.lit(None).cast("long"))
    )
    if old is not None:
        # What was numbered again is in `numbered`; everything else of the touched parts stays.
        held = join_null_safe(read_table(spark, state_at, touched, done["state"]), starts, USER, "left")
        again = F.col("rule").isNotNull() & (_instant() >= F.col("from_ts"))
        state = state.unionByName(held.where(~F.coalesce(again, F.lit(False))).drop("from_ts"))
    replaced = None if old is None else touched
    state = _by_part(state.withColumn("part", part))
    state_version = replace_parts(state, state_at, replaced, base=done.get("state"))

    totals = numbered.groupBy(*USER).agg(F.max("lvl_1_rn").alias("actions")).withColumn("part", F.lit(state_version[:13]))
    browsers_version = replace_parts(totals, browsers_at, [state_version[:13]], base=done.get("browsers"))

    core = read_table(spark, state_at, touched, state_version)
    actions = core.where("rule is not null").select(*USER, "session_id", "ts", "rule", "lvl_1_rn")
    journey = journey_of_core(core.drop("lvl_1_rn"), actions, rules)
    journey = journey.withColumn("part", session_part(F.col("session_id"), F.lit(0)))
    links = {"state": state_version, "browsers": browsers_version}
    # A range of session ids lies in few parts, so the rows are written from where they are.
    replace_parts(journey.sortWithinPartitions("part", "session_id", "hit_time"), target, replaced, {**properties, **links})


def _by_part(rows: DataFrame) -> DataFrame:
    """Rows sorted by part, session and time; a large part is cut into several files.

    They are written once before, since finding the cuts would otherwise compute them twice.
    """
    rows = stage_table(rows, "unsorted-parts")
    files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["part", "session_id", "ts"]
    return rows.repartitionByRange(files, *order).sortWithinPartitions(*order)


def available_shards(events: DataFrame, end: str) -> list[str]:
    """Shard suffixes present in the export up to `end` (one value per day, so few)."""
    rows = events.where(F.col("table_suffix") <= end).select("table_suffix").distinct().collect()
    return sorted(r.table_suffix for r in rows if r.table_suffix is not None)


def refresh_journey(
    spark: SparkSession,
    events_path: str,
    target: str,
    end: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the shards up to `end` that the journey table at `target` doesn't cover yet; returns the stored table.

    Only those shards of the export are read. A stopped run leaves the table and its shard list as
    they were, so the next one takes the same shards again.
    """
    done = commit_properties(spark, target)
    if done and done.get("source") != events_path:
        raise ValueError(f"{target} tracks {done.get('source')}, not {events_path}")
    covered = done.get("shards", []) if "state" in done else []
    events = read_event_shards(spark, events_path)
    new = [s for s in available_shards(events, end) if s not in set(covered)]
    if new or "state" not in done:
        properties = {"source": events_path, "shards": sorted(covered + new), "end": end}
        add_events(events.where(F.col("table_suffix").isin(new)), target, properties, rules)
    return read_table(spark, target)


def processed_shards(spark: SparkSession, target: str) -> list[str]:
    """The shards the stored journey table covers."""
    return list(commit_properties(spark, target).get("shards", []))
