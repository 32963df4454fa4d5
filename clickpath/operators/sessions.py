"""Session-level behaviour: summaries, landing and exit pages, paths and funnels.

A session is a distinct (user_pseudo_id, session id) pair with a non-NULL
session id; a NULL browser is a value of its own. All per-session work is an
aggregation keyed by that pair, so partial aggregation collapses long sessions
before the shuffle. Distinct-session counts use a struct of the pair, which
keeps NULL browsers (a plain two-column COUNT DISTINCT would skip them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.functions.params import event_param, page_path, session_id
from clickpath.operators.actions import funnel_stage, label_of
from clickpath.rules import DEFAULT_RULES, SANKEY_LABELS, Rules
from clickpath.session import materialize

SESSION = ["user_pseudo_id", "session_id"]
GAP_MICROS = 30 * 60 * 1_000_000


def session_key() -> Column:
    """The (browser, session id) pair as one value, NULL when the session id is NULL."""
    return F.when(F.col("session_id").isNotNull(), F.struct(*SESSION))


def with_session(events: DataFrame, *cols) -> DataFrame:
    return events.select("user_pseudo_id", session_id().alias("session_id"), *cols)


def _engaged_flag() -> Column:
    keys = F.col("event_params.key")
    strings = F.col("event_params.value.string_value")
    pairs = F.arrays_zip(keys.alias("k"), strings.alias("v"))
    return F.exists(pairs, lambda p: (p["k"] == "session_engaged") & (p["v"] == "1"))


def session_summary(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Time span, events, page views, engagement and purchases per session."""
    rows = with_session(
        events,
        "event_timestamp",
        "event_name",
        _engaged_flag().alias("engaged"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
    ).where(F.col("session_id").isNotNull())
    g = rows.groupBy(*SESSION).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.coalesce(F.bool_or("engaged"), F.lit(False)).alias("engaged"),
        F.count_if(F.col("event_name") == purchase_event).alias("purchases"),
        F.sum(F.when(F.col("event_name") == purchase_event, F.col("revenue"))).alias("revenue"),
    )
    return g.select(
        *SESSION,
        F.timestamp_micros("first_ts").alias("started"),
        F.timestamp_micros("last_ts").alias("ended"),
        F.floor((F.col("last_ts") - F.col("first_ts")) / 1_000_000).cast("long").alias("duration_s"),
        "events",
        "page_views",
        "engaged",
        "purchases",
        "revenue",
    )


def with_session_start(rows: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Add start_ts, when the browser's session at hand began, to rows of user_pseudo_id and ts (neither NULL).

    Rows are cut into slices by (browser, time), so a browser with much of the data is spread over many
    tasks, and are sorted and written once. Within a slice all but the start of its first session is
    known. That follows from one summary row per slice and browser: its first and last time and the last
    start inside.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.repartitionByRange(slices, "user_pseudo_id", "ts").withColumn("slice", F.spark_partition_id())
    inside = Window.partitionBy("slice", "user_pseudo_id").orderBy("ts")
    starts = sliced.withColumn("start", F.when(F.col("ts") - F.lag("ts").over(inside) > gap_micros, F.col("ts")))
    # The window includes rows of the same time, which therefore share a session whatever their order.
    local = materialize(starts.withColumn("start", F.max("start").over(inside)))

    earlier = Window.partitionBy("user_pseudo_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = local.groupBy("slice", "user_pseudo_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("start").alias("inner")
    )
    before = F.max("last").over(earlier)
    heads = ends.withColumn("head", F.when(before.isNull() | (F.col("first") - before > gap_micros), F.col("first")))
    carried = F.max(F.coalesce("inner", "head")).over(earlier)
    heads = heads.select("slice", "user_pseudo_id", F.coalesce("head", carried).alias("head"))
    return local.join(heads, ["slice", "user_pseudo_id"]).withColumn("start_ts", F.coalesce("start", "head")).drop("slice", "start", "head")


def gap_sessionization(events: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Sessions rebuilt from inactivity gaps per browser.

    A row opens a new session when it is the browser's first or comes more
    than `gap_micros` after the previous row; equal times never split. Rows
    without a timestamp cannot be placed in time and are left out.
    """
    rows = with_session(events, F.col("event_timestamp").alias("ts")).where(
        F.col("user_pseudo_id").isNotNull() & F.col("ts").isNotNull()
    )
    g = with_session_start(rows, gap_micros).groupBy("user_pseudo_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("supplied_ids"),
    )
    return g.select(
        "user_pseudo_id",
        F.timestamp_micros("start_ts").alias("session_start"),
        F.timestamp_micros("end_ts").alias("session_end"),
        "events",
        "supplied_ids",
    )


def page_of(events_page_location: Column | None = None) -> Column:
    """page(e): page_location lower-cased and cut before '?'."""
    loc = events_page_location if events_page_location is not None else event_param(
        "page_location", "string_value"
    )
    return page_path(loc)


def landing_page_report(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions and bounces (at most one page view) per landing page."""
    rows = with_session(events, "event_name").where(F.col("session_id").isNotNull())
    views = rows.groupBy(*SESSION).agg(F.count_if(F.col("event_name") == "page_view").alias("pv"))
    landings = (
        events.where(F.col("event_name") == rules.session_start)
        .select("user_pseudo_id", session_id().alias("session_id"), page_of().alias("landing_page"))
        .where(F.col("session_id").isNotNull())
        .distinct()
    )
    joined = join_null_safe(landings, views, SESSION, "left")
    return joined.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("pv"), F.lit(0)) <= 1).alias("bounces"),
    ).withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def exit_page_report(events: DataFrame) -> DataFrame:
    """On which page sessions end: the page of their last page view."""
    views = events.where(F.col("event_name") == "page_view").select(
        "user_pseudo_id", session_id().alias("session_id"), "event_timestamp", page_of().alias("page")
    ).where(F.col("session_id").isNotNull())
    last = views.groupBy(*SESSION).agg(F.max(F.struct("event_timestamp", "page")).alias("last"))
    exits = last.groupBy(F.col("last.page").alias("exit_page")).agg(F.count(F.lit(1)).alias("exits"))
    total = exits.agg(F.sum("exits").alias("_total")).withColumn("_k", F.lit(1))
    return (
        exits.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("exit_page", "exits", (F.col("exits") / F.col("_total")).alias("share"))
    )


def daily_funnel_trend(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct sessions and events per day and funnel stage (by event name)."""
    rows = events.where(F.col("event_name").isin(*rules.funnel_event_names)).select(
        "event_date",
        "user_pseudo_id",
        session_id().alias("session_id"),
        label_of(funnel_stage(rules), SANKEY_LABELS.stages).alias("stage"),
    )
    return rows.groupBy("event_date", "stage").agg(
        F.count_distinct(session_key()).alias("sessions"), F.count(F.lit(1)).alias("events")
    )


def top_session_paths(events: DataFrame, k: int = 20, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The k most common ordered sets of funnel stages that sessions reach.

    Per session and stage only the first time matters, so the path is built
    from at most six (first time, stage) pairs per session.
    """
    rows = with_session(events, "event_timestamp", funnel_stage(rules).alias("stage")).where(
        F.col("session_id").isNotNull()
    )
    firsts = (
        rows.where(F.col("stage").isNotNull())
        .groupBy(*SESSION, "stage")
        .agg(F.min("event_timestamp").alias("first_ts"))
    )
    paths = firsts.groupBy(*SESSION).agg(
        F.array_sort(F.collect_list(F.struct("first_ts", "stage"))).alias("steps")
    )
    names = F.transform("steps", lambda s: label_of(s["stage"], SANKEY_LABELS.stages))
    sessions = rows.select(*SESSION).distinct()
    with_path = join_null_safe(sessions, paths, SESSION, "left")
    counted = with_path.select(
        F.coalesce(F.array_join(names, " > "), F.lit("")).alias("path")
    ).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    top = counted.orderBy(F.col("sessions").desc(), F.col("path").asc()).limit(k)
    order = Window.orderBy(F.col("sessions").desc(), F.col("path").asc())
    return top.select(F.row_number().over(order).alias("rank"), "path", "sessions")


def item_list_ctr(events: DataFrame) -> DataFrame:
    """List impressions, clicks and product views per item id, with click-through rate."""
    kinds = {"view_item_list": "impressions", "select_item": "clicks", "view_item": "views"}
    rows = events.where(F.col("event_name").isin(*kinds)).select(
        "event_name", F.explode("items.item_id").alias("item_id")
    )
    g = rows.groupBy("item_id").agg(
        *[F.count_if(F.col("event_name") == name).alias(col) for name, col in kinds.items()]
    )
    return g.where((F.col("impressions") > 0) | (F.col("clicks") > 0)).withColumn(
        "ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    )


def trim_lower(col: Column) -> Column:
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def search_term_report(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Site-search terms with their sessions and the sessions that bought afterwards."""
    searches = events.where(F.col("event_name") == rules.view_search_results).select(
        "user_pseudo_id",
        session_id().alias("session_id"),
        "event_timestamp",
        trim_lower(event_param("search_term", "string_value")).alias("term"),
    )
    per_session = (
        searches.where(F.col("session_id").isNotNull())
        .groupBy("term", *SESSION)
        .agg(F.min("event_timestamp").alias("first_search"))
    )
    bought = (
        events.where(F.col("event_name") == "purchase")
        .select("user_pseudo_id", session_id().alias("session_id"), "event_timestamp")
        .where(F.col("session_id").isNotNull())
        .groupBy(*SESSION)
        .agg(F.max("event_timestamp").alias("last_purchase"))
    )
    joined = join_null_safe(per_session, bought, SESSION, "left")
    sessions = joined.groupBy("term").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("last_purchase") >= F.col("first_search")).alias("buying_sessions"),
    )
    counts = searches.groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
    out = join_null_safe(counts, sessions, ["term"], "left")
    return out.select(
        "term",
        "searches",
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("buying_sessions"), F.lit(0)).alias("buying_sessions"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Sessions with a basket add but no purchase, per device class; the rate is NULL where no session has one."""
    rows = with_session(events, "event_name", F.col("device.category").alias("category")).where(
        F.col("session_id").isNotNull()
    )
    per_session = rows.groupBy(*SESSION).agg(
        F.max("category").alias("device_category"),
        F.bool_or(F.col("event_name") == "add_to_cart").alias("cart"),
        F.bool_or(F.col("event_name") == "purchase").alias("bought"),
    )
    return (
        per_session.groupBy("device_category")
        .agg(
            F.count_if("cart").alias("cart_sessions"),
            F.count_if(F.col("cart") & ~F.col("bought")).alias("abandoned"),
        )
        .withColumn("abandonment_rate", F.try_divide("abandoned", "cart_sessions"))
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per buying session: first event, first purchase, seconds between, events before.

    Rows are first collapsed to one row per (session, instant) with its count,
    so the join back to the first purchase time carries far fewer rows.
    """
    rows = with_session(events, "event_timestamp", "event_name").where(F.col("session_id").isNotNull())
    instants = rows.groupBy(*SESSION, "event_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("event_name") == "purchase").alias("has_purchase"),
    )
    firsts = instants.groupBy(*SESSION).agg(
        F.min("event_timestamp").alias("first_ts"),
        F.min(F.when(F.col("has_purchase"), F.col("event_timestamp"))).alias("purchase_ts"),
    ).where(F.col("purchase_ts").isNotNull())
    before = (
        join_null_safe(instants, firsts.select(*SESSION, "purchase_ts"), SESSION, "inner")
        .where(F.col("event_timestamp") < F.col("purchase_ts"))
        .groupBy(*SESSION)
        .agg(F.sum("n").alias("events_before"))
    )
    out = join_null_safe(firsts, before, SESSION, "left")
    return out.select(
        "user_pseudo_id",
        "session_id",
        F.timestamp_micros("first_ts").alias("first_event"),
        F.timestamp_micros("purchase_ts").alias("first_purchase"),
        ((F.col("purchase_ts") - F.col("first_ts")) / 1_000_000.0).alias("seconds"),
        F.coalesce(F.col("events_before"), F.lit(0)).cast("long").alias("events_before"),
    )


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Active browsers per day split into new (first visit that day) and returning."""
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "event_date", "user_pseudo_id", "event_name"
    )
    g = rows.groupBy("event_date").agg(
        F.count_distinct("user_pseudo_id").alias("active"),
        F.count_distinct(F.when(F.col("event_name") == "first_visit", F.col("user_pseudo_id"))).alias("new"),
    )
    return g.withColumn("returning", F.col("active") - F.col("new"))


def monday(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")


def acquisition_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention of browsers by the week (Monday) of their first visit."""
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", F.to_date("event_date", "yyyyMMdd").alias("day"), "event_name"
    )
    cohorts = (
        rows.where(F.col("event_name") == "first_visit")
        .groupBy("user_pseudo_id")
        .agg(monday(F.min("day")).alias("cohort_week"))
    )
    weeks = rows.select("user_pseudo_id", monday(F.col("day")).alias("week")).distinct()
    joined = weeks.join(cohorts, "user_pseudo_id", "inner").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "user_pseudo_id",
    )
    active = joined.groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("browsers"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week", "inner")


def ordered_funnel(events: DataFrame, steps: tuple[str, ...] = ("view_item", "add_to_cart",
                                                              "begin_checkout", "purchase")) -> DataFrame:
    """Sessions passing the shopping steps in order (each step at or after the previous).

    The time a session reaches step k is its earliest step-k event at or after
    the time it reached step k-1. Each step is one aggregation keyed by session
    plus one many-to-one join of the previous step's times.
    """
    rows = with_session(events, "event_timestamp", "event_name").where(
        F.col("session_id").isNotNull() & F.col("event_name").isin(*steps)
    )
    reached = (
        rows.where(F.col("event_name") == steps[0])
        .groupBy(*SESSION)
        .agg(F.min("event_timestamp").alias("t"))
    )
    counts = [_step_count(reached, 1, steps[0])]
    for k, name in enumerate(steps[1:], start=2):
        step_rows = rows.where(F.col("event_name") == name).select(*SESSION, "event_timestamp")
        reached = (
            join_null_safe(step_rows, reached.withColumnRenamed("t", "prev_t"), SESSION, "inner")
            .where(F.col("event_timestamp") >= F.col("prev_t"))
            .groupBy(*SESSION)
            .agg(F.min("event_timestamp").alias("t"))
        )
        counts.append(_step_count(reached, k, name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _step_count(reached: DataFrame, step: int, name: str) -> DataFrame:
    return reached.agg(F.count(F.lit(1)).alias("sessions")).select(
        F.lit(step).cast("int").alias("step"), F.lit(name).alias("event_name"), "sessions"
    )
