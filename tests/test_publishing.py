"""Publishing all reporting tables together, and taking names that tables or views already have."""

import os

import pytest

from clickpath.operators.journey import sankey_of_journey
from clickpath.plans import publish
from clickpath.plans import queries as Q
from clickpath.sources.tables import replace_table, table_location

from tests.compare import assert_same, duck
from clickpath.plans import duckdb_sql as SQL


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_all_tables_are_published_from_one_journey(spark, small_dir, monkeypatch):
    found = {r.table_name: r.rows for r in Q.publish_reporting_tables(spark, small_dir).collect()}
    assert len(found) == 13 and found == {name: spark.table(name).count() for name in found}
    con = duck(small_dir)
    for name in ("journey_grouped", "sankey_grouped", "pdp_volume_rank", "sankey_links", "category_funnel_report"):
        named = {"journey_grouped": "journey_table", "sankey_grouped": "sankey_table"}.get(name, name)
        assert_same(spark.table(name), con, getattr(SQL, f"{named.upper()}_SQL"))
    assert spark.table("sankey_grouped").agg({"action_units": "sum"}).first()[0] == found["journey_grouped"]

    before = {name: rows(spark.table(name)) for name in ("journey_grouped", "funnel_summary")}
    monkeypatch.setattr(publish, "commit", lambda *_: 1 / 0)  # the last step fails, all names are taken by then
    with pytest.raises(ZeroDivisionError):
        publish.publish_tables(Q.journey(spark, small_dir).limit(3), Q.products(spark, small_dir), {})
    assert {name: rows(spark.table(name)) for name in before} == before


@pytest.mark.parametrize("start", ["table", "view", "nothing"])
def test_a_result_takes_a_name_whatever_has_it(spark, scratch_dir, start):
    name = f"taken_from_{start}"
    if start == "table":
        spark.range(3).write.saveAsTable(name)
    elif start == "view":
        spark.sql(f"CREATE VIEW {name} AS SELECT 1 AS a, 2 AS b")
    target = os.path.join(scratch_dir, name)
    blocked = os.path.join(scratch_dir, "blocked")
    os.makedirs(blocked)
    open(os.path.join(blocked, "_commits"), "w").close()  # a file where the commit log should be: the commit fails
    before = rows(spark.table(name)) if start != "nothing" else None
    with pytest.raises(Exception):
        replace_table(spark.range(9), blocked, {}, name)
    assert (rows(spark.table(name)) if spark.catalog.tableExists(name) else None) == before
    replace_table(spark.createDataFrame([("x", 1.5)], "c string, d double"), target, {}, name)
    assert rows(spark.table(name)) == [("x", 1.5)] and spark.table(name).columns == ["c", "d"]
    if start == "table":
        kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_replaced_")]
        assert [spark.table(t).count() for t in kept] == [3]
