"""What each quality filter does alone, together with others, and in every order.

Documents are reduced to the set of filters they fail, a mask of one bit a filter,
and counted per part of the corpus and mask: at most 32 cells a part. How many
documents survive a set of filters then follows from the cells alone. The 32 sets are
visited in Gray-code order, so that each step switches one filter; every cell counts
how many of the active filters it fails, and its documents join or leave the survivors
when that counter reaches or leaves zero. What a filter removes at a given place in a
given order is the difference of two of these states, so no order costs a further
pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
COUNTS = ["docs", "good", "toxic"]

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself (the repeat filter needs the other texts).

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % capital letters A-Z.
    D: holds one of # $ % & * |.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n_words, n_distinct = F.size(words).cast("long"), F.size(F.array_distinct(words)).cast("long")
    length = F.length(text).cast("long")
    capitals = length - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [n_words < 50, 100 * n_distinct < 65 * n_words, 100 * capitals > 5 * length, text.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask of failed filters: part, mask, docs, good, toxic.

    All copies of a text share its mask but for the repeat filter, which the smallest doc_id alone
    passes. So every document is first counted as a repeat, and one per text is then moved. Both
    counts are plain sums with map-side combining: copies of one text never meet in a task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ).join(flags, "doc_id", "left")
    rows = stage_table(rows.select(
        "digest", "doc_id", "part", "mask", F.lit(1).alias("docs"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
    ), "document-failures")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", *COUNTS)).alias("f")).select("f.*")
    cell = ["part", "mask"]
    moved = first.select("part", F.explode(F.array(
        F.struct("mask", *COUNTS),
        F.struct((F.col("mask") + REPEATED).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTS]),
    )).alias("c")).select("part", "c.*")
    repeats = rows.select("part", (F.col("mask") + REPEATED).alias("mask"), *COUNTS)
    totals = [F.sum(c).alias(c) for c in COUNTS]
    return repeats.unionAll(moved).groupBy(*cell).agg(*totals).where("docs > 0")


def subset_survivors(cells: list[tuple[int, tuple[int, ...]]], filters: int = len(FILTERS)) -> list[tuple[int, ...]]:
    """For every set of active filters (as a mask), the counts of the documents that pass all of them."""
    failing = [0] * len(cells)  # active filters that each cell fails
    running = [sum(column) for column in zip(*(counts for _, counts in cells))]
    states: list[tuple[int, ...]] = [()] * (1 << filters)
    states[0] = tuple(running)
    active = 0
    for step in range(1, 1 << filters):
        toggled = step & -step  # successive Gray codes differ in the lowest set bit of the step
        active ^= toggled
        change = 1 if active & toggled else -1
        for i, (mask, counts) in enumerate(cells):
            if mask & toggled:
                before, failing[i] = failing[i], failing[i] + change
                if not (before and failing[i]):
                    running = [r - change * c for r, c in zip(running, counts)]
        states[active] = tuple(running)
    return states


def order_report(part: str, states: list[tuple[int, ...]], names: str = FILTERS) -> list[tuple]:
    """One row per order of the filters and step, from the survivors of every set of filters."""
    every = len(states) - 1
    rows, removed_in_all = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            before, after, alone = states[active], states[active | bit], states[bit]
            removed = before[0] - after[0]
            removed_in_all[name] += removed
            rows.append([
                part, "".join(order), step, after[0], removed, states[0][0] - alone[0] - removed,
                states[every ^ bit][0] - states[every][0], before[1] - after[1], before[2] - after[2], name,
            ])
            active |= bit
    return [(*row[:-1], removed_in_all[row[-1]]) for row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters interact in every part (`source`) of a corpus, for all 120 orders of applying them.

    Needs doc_id, text and source of `docs` and doc_id, quality and toxic of `labels`; other columns are
    ignored. NULL texts count as empty, a NULL source as ''. A document without labels is neither good nor
    toxic; one with several is whatever any of them says. Of rows that repeat a doc_id and its text, one
    counts as the first, and a NULL doc_id as the smallest. No documents give no rows.

    Returns per part, filter_order and step: kept, removed, redundant (failing this filter but removed
    before), unique_fails (failing this filter only), good_lost, toxic_lost, shapley (removed by this
    filter, summed over all orders).
    """
    parts = failure_cells(docs, labels).groupBy("part").agg(  # at most 32 cells a part
        F.collect_list(F.struct("mask", *COUNTS)).alias("cells")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in AUDIT.split(", ")]
        for frame in frames:
            for part, cells in zip(frame["part"], frame["cells"]):
                states = subset_survivors([(c["mask"], tuple(c[k] for k in COUNTS)) for c in cells])
                yield pd.DataFrame(order_report(part, states), columns=columns)

    return parts.mapInPandas(run, AUDIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of the `documents` table, with its `labels`."""
    return audit_filters(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")))
