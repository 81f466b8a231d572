"""Reading chosen partition folders gives the same rows as filtering a full read."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.sources.sinks import read_partitions


def _sorted(df):
    return sorted(df.select("id", "part").collect(), key=lambda r: r["id"])


def test_string_partitions_with_escaped_characters_and_null(spark, scratch):
    rows = [(1, "a/b"), (2, "x:y=z"), (3, None), (4, "plain"), (5, "a/b"), (6, "100%")]
    path = os.path.join(scratch, "t")
    spark.createDataFrame(rows, "id int, part string").write.partitionBy("part").parquet(path)
    wanted = ["a/b", None, "100%", "missing"]
    got = read_partitions(spark, path, "part", wanted)
    full = spark.read.parquet(path)
    expected = full.filter(F.col("part").isin("a/b", "100%") | F.col("part").isNull())
    assert _sorted(got) == _sorted(expected)


def test_date_partitions(spark, scratch):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)]
    path = os.path.join(scratch, "d")
    spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, part date") \
        .write.partitionBy("part").parquet(path)
    got = read_partitions(spark, path, "part", [dt.date(2024, 1, 2), dt.date(2024, 3, 1)])
    assert [(r["id"], r["part"]) for r in _sorted(got)] == [(1, dt.date(2024, 1, 2))]


def test_no_existing_partition(spark, scratch):
    path = os.path.join(scratch, "e")
    spark.createDataFrame([(1, "a")], "id int, part string").write.partitionBy("part").parquet(path)
    assert read_partitions(spark, path, "part", ["b"]) is None
