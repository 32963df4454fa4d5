"""Graph-shaped analyses: page navigation, observed funnel flow and co-viewed products.

Edges are built with joins between consecutive instants of a session, never
by pairing every row of a session with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.functions.params import session_id
from clickpath.operators.actions import funnel_stage, label_of
from clickpath.operators.ordered import ordered_scan
from clickpath.operators.sessions import page_of
from clickpath.rules import DEFAULT_RULES, SANKEY_LABELS, Rules
from clickpath.session import materialize

SESSION = ["user_pseudo_id", "session_id"]


def next_instant_pairs(rows: DataFrame, value: str) -> DataFrame:
    """(session, src, dst, weight): a value and one seen at the next later instant of the same session.

    rows: SESSION, ts, `value`. Per (session, instant) the rows are counted per
    value; each instant is linked to the previous instant of its session (skew-safe
    ordered scan) and the weight of a pair is the product of their counts.
    """
    rows = rows.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    at = rows.groupBy(*SESSION, "ts", value).agg(F.count(F.lit(1)).alias("n"))
    instants = at.select(*SESSION, "ts").distinct()
    linked = ordered_scan(instants, by=SESSION, order=[F.col("ts").asc()], previous_max={"prev_ts": "ts"})
    linked = linked.where(F.col("prev_ts").isNotNull())
    dst = join_null_safe(linked, at, [*SESSION, "ts"], "inner").select(
        *SESSION, "prev_ts", F.col(value).alias("dst"), F.col("n").alias("n_dst")
    )
    src = at.select(*SESSION, F.col("ts").alias("prev_ts"), F.col(value).alias("src"), F.col("n").alias("n_src"))
    pairs = join_null_safe(dst, src, [*SESSION, "prev_ts"], "inner")
    return pairs.select(*SESSION, "src", "dst", (F.col("n_src") * F.col("n_dst")).alias("weight"))


def page_edges(events: DataFrame) -> DataFrame:
    """(src, dst, weight): page views followed, at the next later instant of the same session, by another page."""
    views = events.where(F.col("event_name") == "page_view").select(
        "user_pseudo_id", session_id().alias("session_id"), F.col("event_timestamp").alias("ts"),
        page_of().alias("page"),
    )
    pairs = next_instant_pairs(views, "page").where(~F.col("src").eqNullSafe(F.col("dst")))
    return pairs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def observed_stage_transitions(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How often a funnel stage was followed, at the session's next funnel instant, by each stage.

    Simultaneous events each count with every event of the next instant. Returns
    from_stage, to_stage, transitions and the sessions that made one.
    """
    stages = events.select(
        "user_pseudo_id", session_id().alias("session_id"), F.col("event_timestamp").alias("ts"),
        label_of(funnel_stage(rules), SANKEY_LABELS.stages).alias("stage"),
    ).where(F.col("stage").isNotNull())
    per_session = next_instant_pairs(stages, "stage").groupBy(*SESSION, "src", "dst").agg(F.sum("weight").alias("weight"))
    return per_session.groupBy(F.col("src").alias("from_stage"), F.col("dst").alias("to_stage")).agg(
        F.sum("weight").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def page_flow_rank(
    events: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 5,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank of pages over weighted navigation edges.

    Pages without out-edges spread their rank evenly over all pages; scores
    sum to 1. Each iteration is one join of the (small, aggregated) edge list
    with the ranks and one aggregation. Each iteration's ranks are persisted
    and measured in one job (largest change, dangling mass for the next step);
    every `check_every` iterations they are checkpointed, which bounds the
    lineage a lost executor would replay.
    """
    spark = events.sparkSession
    edges = page_edges(events)
    pages = events.where(F.col("event_name") == "page_view").select(page_of().alias("page")).distinct()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = materialize(
        join_null_safe(edges, out_w, ["src"], "inner").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
    )
    has_out = out_w.select(F.col("src").alias("page"), F.lit(True).alias("has_out"))
    nodes = materialize(
        join_null_safe(pages, has_out, ["page"], "left").select(
            "page", F.coalesce("has_out", F.lit(False)).alias("has_out")
        )
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page string, score double")
    held = ranks = nodes.select("page", "has_out", F.lit(1.0 / n).alias("score")).persist()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = ranks.join(links, ranks["page"].eqNullSafe(links["src"])).groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("c")
        )
        base = (1 - damping) / n + damping * dangling / n
        new = (
            ranks.select("page", "has_out", F.col("score").alias("old"))
            .join(contrib, F.col("page").eqNullSafe(F.col("dst")), "left")
            .select("page", "has_out", "old",
                    (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("score"))
        )
        new = materialize(new) if i % check_every == 0 else new.persist()
        stats = new.agg(
            F.max(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        held.unpersist()
        held, ranks = new, new.drop("old")
        dangling = stats.dangling or 0.0
        if stats.delta is not None and stats.delta <= tol:
            return ranks.select("page", "score")
    raise RuntimeError(f"page ranks still change by {stats.delta} after {max_iter} iterations")


def co_viewed_items(events: DataFrame, k: int = 10, min_sessions: int = 2) -> DataFrame:
    """Per product, the k products most often viewed in the same session.

    Products seen in fewer than `min_sessions` sessions cannot reach the limit and
    leave first. The rest are paired within each session by an equi-join; a
    session has at most as many distinct products as the catalog.
    """
    views = events.where(F.col("event_name") == "view_item").select(
        "user_pseudo_id", session_id().alias("session_id"), F.explode("items.item_id").alias("item_id")
    ).where(F.col("session_id").isNotNull() & F.col("item_id").isNotNull()).distinct()
    views = materialize(views)
    often = views.groupBy("item_id").count().where(F.col("count") >= min_sessions).select("item_id")
    left = views.join(often, "item_id")
    right = left.withColumnRenamed("item_id", "other_item_id")
    pairs = join_null_safe(left, right, SESSION, "inner").where("item_id < other_item_id")
    counted = materialize(
        pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
    both_ways = counted.unionAll(
        counted.select(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "sessions")
    )
    order = Window.partitionBy("item_id").orderBy(F.col("sessions").desc(), F.col("other_item_id").asc())
    return (
        both_ways.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("item_id", F.col("rank").cast("int"), "other_item_id", "sessions")
    )
