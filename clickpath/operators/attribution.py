"""Crediting funnel rows to discovery actions.

The journey attribution works like this:

* every browser's discovery actions are numbered 1, 2, ... in time order over
  all its sessions;
* a discovery action *anchors* a funnel row when both have the same session id
  and exactly the same event time (page hits send several events with one
  timestamp); k anchoring actions give the funnel row k copies;
* a funnel row without an anchor takes the highest number anchored earlier in
  its session, or 0;
* the number is turned back into labels through the (session, number) pairs of
  all browsers sharing that session id; no label means plain navigation.

Because every funnel row at one (session, time) instant gets the same answer,
the work is done once per distinct instant ("key") and joined back to the item
rows at the end. That keeps the windows and the anchor joins on a table that is
much smaller than the exploded funnel rows.

The last-touch, first-touch and linear models are the usual alternatives: they
credit by browser and session without an exact time match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.functions.params import hit_time
from clickpath.operators.actions import label_of
from clickpath.operators.ordered import ordered_scan
from clickpath.rules import JOURNEY_LABELS, LabelSet, label_set

KEY = ["session_id", "ts"]


def number_discoveries(discovery: DataFrame) -> DataFrame:
    """Add lvl_1_rn: each browser's discovery actions numbered in time order.

    Input rows are (user_pseudo_id, session_id, ts, rule). Ties on time are
    broken by session id (NULL first) and then rule order, never by label, so
    both label presets number alike. NULL browsers form one group; rows with a
    NULL session are numbered too. The numbering is split across tasks for hot
    browsers (see `ordered_scan`).
    """
    return ordered_scan(
        discovery,
        by=["user_pseudo_id"],
        order=[F.col("ts").asc(), F.col("session_id").asc_nulls_first(), F.col("rule").asc()],
        row_number="lvl_1_rn",
    )


def discovery_key_ranks(funnel: DataFrame, numbered: DataFrame) -> DataFrame:
    """Rank of every distinct funnel instant: (session_id, ts, lvl_1_rank), repeats meaningful.

    An anchored instant yields one row per anchoring discovery action (its own
    number); any other instant yields one row with the running maximum of the
    anchored numbers earlier in its session, or 0.
    """
    keys = funnel.select(*KEY).distinct()
    anchors = numbered.where(F.col("session_id").isNotNull()).select(
        *KEY, F.col("lvl_1_rn").alias("lvl_1_rank")
    )
    anchor_max = anchors.groupBy(*KEY).agg(F.max("lvl_1_rank").alias("anchor_max"))
    marked = keys.join(anchor_max, KEY, "left")
    carried = ordered_scan(
        marked,
        by=["session_id"],
        order=[F.col("ts").asc()],
        running_max={"carry": "anchor_max"},
    )
    unanchored = carried.where(F.col("anchor_max").isNull()).select(
        *KEY, F.coalesce(F.col("carry"), F.lit(0)).cast("long").alias("lvl_1_rank")
    )
    anchored = anchors.join(keys, KEY, "left_semi")
    return anchored.unionByName(unanchored)


def discovery_lookup_rows(numbered: DataFrame) -> DataFrame:
    """Distinct (session_id, lvl_1_rank, rule) triples behind the discovery numbers."""
    return numbered.select(
        "session_id", F.col("lvl_1_rn").alias("lvl_1_rank"), "rule"
    ).distinct()


def attributed_rows(funnel: DataFrame, discovery: DataFrame) -> DataFrame:
    """Funnel rows (user_pseudo_id, session_id, ts, stage, sku) with the crediting rule."""
    return credited_rows(funnel, number_discoveries(discovery))


def credited_rows(funnel: DataFrame, numbered: DataFrame) -> DataFrame:
    """The same from discovery actions that carry their number (lvl_1_rn) already."""
    return funnel.join(credited_keys(funnel, numbered), KEY, "inner")


def credited_instants(funnel: DataFrame, numbered: DataFrame) -> DataFrame:
    """The crediting rules of every funnel instant: one row (session_id, ts, rules) each, to be joined to its events.

    `rules` has an entry per copy that the instant's rows get; a NULL entry means no credited action. A
    discovery number and the rules behind it in its session travel as one long, number * 16 + a bit per rule, so
    that the greatest one carried forward brings its rules along and instants need no second look-up.
    """
    known = numbered.where(F.col("session_id").isNotNull())
    bit = F.expr("shiftleft(1L, rule - 1)")
    behind = known.groupBy("session_id", "lvl_1_rn").agg(F.bit_or(bit).alias("bits"))
    anchors = (
        known.where(F.col("ts").isNotNull()).select(*KEY, "lvl_1_rn").join(behind, ["session_id", "lvl_1_rn"])
        .groupBy(*KEY).agg(F.collect_list(F.col("lvl_1_rn") * 16 + F.col("bits")).alias("anchors"))
    )
    keys = funnel.where(F.col("ts").isNotNull()).select(*KEY).distinct()
    marked = keys.join(anchors, KEY, "left").withColumn("highest", F.array_max("anchors"))
    carried = ordered_scan(marked, by=["session_id"], order=[F.col("ts").asc()], running_max={"carry": "highest"})

    def rules_of(number: Column) -> Column:
        return F.filter(F.array(*map(F.lit, range(1, 5))), lambda rule: F.getbit(number, rule - 1) == 1)

    credit = F.coalesce("anchors", F.when(F.col("carry").isNotNull(), F.array("carry")))
    nothing = F.array(F.lit(None).cast("int"))
    return carried.select(*KEY, F.coalesce(F.flatten(F.transform(credit, rules_of)), nothing).alias("rules"))


def credited_keys(funnel: DataFrame, numbered: DataFrame) -> DataFrame:
    """The same with a row per copy: (session_id, ts, rule)."""
    return credited_instants(funnel, numbered).select(*KEY, F.explode("rules").alias("rule"))


def labelled(rows: DataFrame, labels: LabelSet | str) -> DataFrame:
    """Attributed rows with disco_action and funnel_action text of a label preset."""
    labels = label_set(labels)
    return rows.select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        F.coalesce(label_of("rule", labels.discovery), F.lit(labels.fallback)).alias("disco_action"),
        label_of("stage", labels.stages).alias("funnel_action"),
        "sku",
    )


def anchored_funnel_ranks(funnel: DataFrame, discovery: DataFrame) -> DataFrame:
    """Each funnel row with the discovery number that credits it (0 when none)."""
    ranks = discovery_key_ranks(funnel, number_discoveries(discovery))
    return funnel.join(ranks, KEY, "inner").select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        label_of("stage", JOURNEY_LABELS.stages).alias("funnel_action"),
        "sku",
        "lvl_1_rank",
    )


def attribute_actions(funnel: DataFrame, discovery: DataFrame, labels: LabelSet | str = "journey") -> DataFrame:
    """Credit every funnel row to a discovery action, else to plain navigation."""
    return labelled(attributed_rows(funnel, discovery), labels)


def last_touch_rows(funnel: DataFrame, discovery: DataFrame) -> DataFrame:
    """Funnel rows with the rule of the latest discovery action of the same browser
    and session at or before them (same instant counts; ties: latest in rule order).

    The discovery actions and funnel instants of each (browser, session) are
    merged on one time line; a running "last action so far" is carried forward
    with the skew-safe ordered scan, encoding (ts, rule) into one sortable long
    so a running maximum finds the latest action. Exactly one row per funnel row.
    """
    sess = ["user_pseudo_id", "session_id"]
    disc = discovery.where(F.col("session_id").isNotNull()).select(
        *sess, "ts", F.lit(0).alias("side"), "rule"
    )
    keys = funnel.select(*sess, "ts").distinct().select(*sess, "ts", F.lit(1).alias("side"),
                                                        F.lit(None).cast("int").alias("rule"))
    # Discovery rows sort before funnel instants at the same time, so they count as earlier.
    line = disc.unionByName(keys).withColumn(
        "touch", F.when(F.col("rule").isNotNull(), F.col("ts") * 8 + F.col("rule"))
    )
    scanned = ordered_scan(
        line,
        by=sess,
        order=[F.col("ts").asc(), F.col("side").asc()],
        running_max={"last_touch": "touch"},
    )
    credited = scanned.where(F.col("side") == 1).select(
        *sess, "ts", (F.col("last_touch") % 8).cast("int").alias("rule")
    )
    return join_null_safe(funnel, credited, [*sess, "ts"], "inner")


def first_touch_rows(funnel: DataFrame, discovery: DataFrame) -> DataFrame:
    """Funnel rows with the rule of the first discovery action of their browser's session.

    The first action is an aggregate per (browser, session) - min over
    (ts, rule) - so it is computed with partial aggregation and joined back.
    """
    sess = ["user_pseudo_id", "session_id"]
    first = (
        discovery.where(F.col("session_id").isNotNull())
        .groupBy(*sess)
        .agg(F.min(F.struct("ts", "rule")).alias("first"))
        .select(*sess, F.col("first.rule").alias("rule"))
    )
    return join_null_safe(funnel, first, sess, "left")


def linear_credit(purchases: DataFrame, discovery: DataFrame, labels: LabelSet | str = "journey") -> DataFrame:
    """Split each purchase and its revenue equally over the distinct discovery
    rules its browser used in that session at or before the purchase.

    `purchases` has (user_pseudo_id, session_id, ts, revenue), one row per
    purchase event. Only the first use of each rule in a (browser, session)
    matters, so the discovery side shrinks to one row per session with four
    first-use times; each purchase joins that row (many-to-one) and its shares
    are plain column arithmetic. The final sums are a global aggregate with
    partial aggregation, unpivoted to one row per credited label.
    """
    labels = label_set(labels)
    sess = ["user_pseudo_id", "session_id"]
    first_use = (
        discovery.where(F.col("session_id").isNotNull())
        .groupBy(*sess)
        .agg(*[F.min(F.when(F.col("rule") == r, F.col("ts"))).alias(f"first_{r}") for r in range(1, 5)])
    )
    joined = join_null_safe(purchases, first_use, sess, "left")
    used = [F.coalesce(F.col(f"first_{r}") <= F.col("ts"), F.lit(False)) for r in range(1, 5)]
    n = sum(u.cast("int") for u in used)
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    shares = [F.when(u, 1.0 / n).otherwise(0.0) for u in used] + [F.when(n == 0, 1.0).otherwise(0.0)]
    names = list(labels.discovery) + [labels.fallback]
    totals = joined.agg(
        *[F.sum(s).alias(f"p{i}") for i, s in enumerate(shares)],
        *[F.sum(s * revenue).alias(f"r{i}") for i, s in enumerate(shares)],
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("disco_action"), F.col(f"p{i}").alias("purchases"), F.col(f"r{i}").alias("revenue"))
        for i, name in enumerate(names)
    ])
    return (
        totals.select(F.explode(rows).alias("c"))
        .select("c.disco_action", "c.purchases", "c.revenue")
        .where(F.col("purchases") > 0)
    )
