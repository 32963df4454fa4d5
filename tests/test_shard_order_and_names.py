"""Streams over shards in any file order, named tables, and small hand-made cases."""

import os
import shutil
from clickpath.operators.graph import co_viewed_items, page_flow_rank
from clickpath.operators.sessions import cart_abandonment
from clickpath.sources.events import read_event_shards
from clickpath.sources.tables import replace_table
from clickpath.streaming import jobs as ST
from pyspark.sql import functions as F

from tests.builders import event, events_df


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_keep_every_row_whatever_the_file_order(spark, small_dir, scratch_dir):
    source, waiting = os.path.join(scratch_dir, "shards"), os.path.join(scratch_dir, "waiting")
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet"))
    events = events.where(F.substring("table_suffix", 7, 2).isin("01", "09", "17", "25"))
    events.repartition("table_suffix").write.partitionBy("table_suffix").parquet(waiting)
    shards = sorted(d for d in os.listdir(waiting) if d.startswith("table_suffix="))
    places = {k: os.path.join(scratch_dir, k) for k in ("hours", "hours-ck", "rows", "rows-ck")}
    for part in (shards[: len(shards) // 2], shards[len(shards) // 2 :]):  # the second part arrives after a stop
        for i, shard in enumerate(part):  # the newest shard has the oldest files
            shutil.copytree(os.path.join(waiting, shard), os.path.join(source, shard))
            for name in os.listdir(os.path.join(source, shard)):
                os.utime(os.path.join(source, shard, name), (1_600_000_000 - i * 1000,) * 2)
        hours = ST.hourly_funnel(spark, source, places["hours"], places["hours-ck"])
        unique = ST.dedup_events(spark, source, places["rows"], places["rows-ck"])
    batch = _rows(ST._hourly(ST.hourly_stage_counts(read_event_shards(spark, source))))
    assert _rows(hours) == batch
    assert _rows(ST.hourly_funnel(spark, source, places["hours"], places["hours-ck"])) == batch
    assert unique.count() == read_event_shards(spark, source).distinct().count()


def test_named_table_takes_new_columns(spark, scratch_dir):
    place = os.path.join(scratch_dir, "named")
    replace_table(spark.sql("select 1 as id, 'a' as name"), place, name="renewed_result")
    replace_table(spark.sql("select 2.5D as x"), place, name="renewed_result")
    assert spark.table("renewed_result").columns == ["x"]
    assert [r.x for r in spark.table("renewed_result").collect()] == [2.5]


def test_page_without_address_keeps_its_share(spark):
    rows = [event("u", 1, i, "page_view", location=place) for i, place in enumerate(["/a", None, "/b", "/a"])]
    scores = page_flow_rank(events_df(spark, rows)).collect()
    assert len(scores) == 3 and abs(sum(r.score for r in scores) - 1) < 1e-6


def test_devices_without_baskets_have_a_row(spark):
    rows = [
        event("u", 1, 1, "page_view", dims=("smart tv", *[None] * 5)),
        event("v", 2, 1, "add_to_cart", items=["A"], dims=("mobile", *[None] * 5)),
    ]
    found = {r.device_category: (r.cart_sessions, r.abandoned, r.abandonment_rate) for r in cart_abandonment(events_df(spark, rows)).collect()}
    assert found == {"smart tv": (0, 0, None), "mobile": (1, 1, 1.0)}
