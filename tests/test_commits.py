"""Tables that change together, reads after many writes, and writers that break off or overlap."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from fairway.sources.sinks import read_current, read_partitions, read_tables, replace_partitions, replace_table, replace_tables
from tests.test_io import scratch


def held(spark, root, number=None):
    return {name: sorted(r.id for r in df.collect()) for name, df in read_tables(spark, root, ["a", "b", "c"], number).items()}


def test_tables_change_together_or_not_at_all(spark):
    root = scratch()
    assert held(spark, root) == {}
    replace_tables({"a": spark.range(1), "b": spark.range(2)}, root)
    broken = spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_tables({"a": spark.range(5), "b": broken, "c": spark.range(5)}, root)
    assert held(spark, root) == {"a": [0], "b": [0, 1]}
    assert replace_tables({"a": spark.range(3), "b": spark.range(0), "c": spark.range(1)}, root) == {"a": 3, "b": 0, "c": 1}
    assert held(spark, root) == {"a": [0, 1, 2], "b": [0, 1], "c": [0]}
    assert held(spark, root, 1) == {"a": [0], "b": [0, 1]}


def test_reads_stay_one_scan_after_many_writes(spark):
    root = scratch()
    table = f"{root}/t"
    for i in range(12):
        replace_partitions(spark.createDataFrame([(i % 5, "x", i)], "k int, m string, v int"), table, ["k", "m"])
    rows = read_partitions(spark, table, ["k", "m"])
    assert {(r.k, r.m, r.v) for r in rows.collect()} == {("0", "x", 10), ("1", "x", 11), ("2", "x", 7), ("3", "x", 8), ("4", "x", 9)}
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert [r.v for r in read_partitions(spark, table, ["k", "m"], {"k": 3}).collect()] == [8]
    assert [r.v for r in read_partitions(spark, table, ["k", "m"], among={(4, "x"), (7, "x")}).collect()] == [9]


def test_overlapping_writers_keep_each_others_tables(spark):
    root = scratch()
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda k: replace_table(spark.range(k + 1), f"{root}/t{k}"), range(6)))
    assert [read_current(spark, f"{root}/t{k}").count() for k in range(6)] == [1, 2, 3, 4, 5, 6]
