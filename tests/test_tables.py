"""Atomic create-or-replace of result tables."""

import os

import pytest
from pyspark.sql import functions as F

from clickpath.sources.tables import commit_properties, current_commit, read_table, replace_table


def test_round_trip_and_replace(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string")
    replace_table(first, target, {"n": 1})
    back = read_table(spark, target)
    assert back.schema == first.schema
    assert sorted(back.collect(), key=str) == sorted(first.collect(), key=str)
    second = spark.createDataFrame([(3.5,)], "x double")
    replace_table(second, target, {"n": 2})
    assert read_table(spark, target).columns == ["x"]
    assert read_table(spark, target).count() == 1
    assert commit_properties(spark, target) == {"n": 2}


def test_failed_write_keeps_previous_table(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    replace_table(spark.range(5), target)
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, target)
    assert read_table(spark, target).count() == 5


def test_missing_table(spark, scratch_dir):
    assert current_commit(spark, os.path.join(scratch_dir, "none")) is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, os.path.join(scratch_dir, "none"))
