"""Frequent sequences of actions, mined by growing prefixes.

A session is a string with one letter per action in time order. A prefix is grown by each letter that
follows it; what is left of the session after the earliest match is all that longer sequences need.
Sessions with the same rest are counted together, so the work follows the variety of behaviour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.actions import label_of
from clickpath.operators.sessions import SESSION
from clickpath.rules import JOURNEY_LABELS, LabelSet
from clickpath.session import stage_table

# Discovery rules, then funnel stages: the order of actions at one instant.
LETTERS = "abcdefghij"
PURCHASE = LETTERS[-1]
DAY = 86_400_000_000


def _in_order(entries: Column, text: str) -> Column:
    """The field `text` of all entries in one string, in the entries' order."""
    return F.array_join(F.transform(F.array_sort(entries), lambda entry: entry[text]), "")


def session_letters(funnel: DataFrame, discovery: DataFrame) -> DataFrame:
    """Each session's distinct (instant, action) pairs in order, one letter each, in column `actions`.

    Days are put in order first, so that a session that never ends is sorted by many tasks.
    """
    letters = F.array(*map(F.lit, LETTERS))
    known = F.col("session_id").isNotNull()
    rows = discovery.where(known).select(*SESSION, "ts", F.element_at(letters, F.col("rule").cast("int")).alias("action")).unionByName(
        funnel.where(known).select(*SESSION, "ts", F.element_at(letters, F.col("stage").cast("int") + 4).alias("action"))
    )
    days = rows.groupBy(*SESSION, F.floor(F.col("ts") / DAY).alias("day")).agg(
        _in_order(F.collect_set(F.struct("ts", "action")), "action").alias("actions")
    )
    return days.groupBy(*SESSION).agg(_in_order(F.collect_list(F.struct("day", "actions")), "actions").alias("actions"))


def _most_repeats(strings: DataFrame, least: int) -> dict[str, int]:
    """How often each letter occurs in at least `least` sessions; letters that too few sessions have are left out."""
    count = F.length("actions") - F.length(F.replace("actions", "letter"))
    counts = (
        strings.withColumn("letter", F.explode(F.array(*map(F.lit, LETTERS)))).groupBy("letter", count.alias("n"))
        .agg(F.sum("sessions").alias("sessions")).where("n > 0")
    )
    more = Window.partitionBy("letter").orderBy(F.col("n").desc())  # one row per letter and count
    reached = counts.withColumn("sessions", F.sum("sessions").over(more)).where(F.col("sessions") >= least)
    return {r["letter"]: r["n"] for r in reached.groupBy("letter").agg(F.max("n").alias("n")).collect()}


def frequent_sequences(funnel: DataFrame, discovery: DataFrame, least_percent: int = 5, labels: LabelSet = JOURNEY_LABELS) -> DataFrame:
    """Every sequence of two or more actions that at least `least_percent` percent of the sessions contain.

    A session contains a sequence if its actions occur in that order, with any others between them. Returns
    sequence (labels joined with ' > '), length, sessions, and buying_sessions: those of them with a purchase.
    """
    strings = stage_table(
        session_letters(funnel, discovery).groupBy("actions").agg(F.count(F.lit(1)).alias("sessions")), "session-actions"
    )
    least = max(1, -(-(strings.agg(F.sum("sessions")).first()[0] or 0) * least_percent // 100))
    repeats = _most_repeats(strings, least)
    # No frequent sequence holds a letter more often than `repeats` says, so longer runs of it add nothing.
    rest = F.regexp_replace("actions", f"[^{''.join(sorted(repeats))}]", "") if repeats else F.lit("")
    rest = reduce(lambda s, r: F.regexp_replace(s, f"({r[0]}{{{r[1]}}}){r[0]}+", "$1"), sorted(repeats.items()), rest)
    totals = [F.sum("sessions").alias("sessions"), F.sum("buying").alias("buying")]
    grown = strings.select(
        F.lit("").alias("prefix"), rest.alias("rest"), "sessions", F.when(F.contains("actions", F.lit(PURCHASE)), F.col("sessions")).otherwise(0).alias("buying")
    ).groupBy("prefix", "rest").agg(*totals)
    found = None
    while True:
        letter = F.explode(F.array_distinct(F.split("rest", ""))).alias("letter")
        grown = stage_table(
            grown.where("rest != ''").select("*", letter).where("letter != ''").select(
                F.concat("prefix", "letter").alias("prefix"), F.expr("substring(rest, locate(letter, rest) + 1)").alias("rest"), "sessions", "buying"
            ).groupBy("prefix", "rest").agg(*totals),
            "grown-prefixes",
        )
        frequent = stage_table(grown.groupBy("prefix").agg(*totals).where(F.col("sessions") >= least), "frequent-prefixes")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            break
        grown = grown.join(frequent.select("prefix"), "prefix", "left_semi")
    names = F.transform(F.split("prefix", ""), lambda x: label_of(F.instr(F.lit(LETTERS), x), (*labels.discovery, *labels.stages)))
    return found.where(F.length("prefix") > 1).select(
        F.array_join(names, " > ").alias("sequence"), F.length("prefix").alias("length"), "sessions", F.col("buying").alias("buying_sessions")
    )
