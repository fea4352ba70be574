"""Ranks over sorted partitions agree with plain windows, also where one group fills many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fairway.functions import ranking
from fairway.operators import evaluation


@pytest.fixture()
def many_partitions(spark, monkeypatch):
    """Every group counts as large and shuffle partitions stay apart, as they do for large inputs."""
    monkeypatch.setattr(ranking, "GROUP_ROWS", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _rows(spark):
    rnd = random.Random(5)
    rows = []
    for g in (0, 1, 2, None):
        for i in range({0: 1, 1: 7, 2: 400, None: 30}[g]):
            value = None if rnd.random() < 0.1 else float(rnd.choice([0, 0, 1, 2, 2.5, rnd.randint(-50, 50), float("nan")]))
            rows.append((g, i, value, rnd.randint(0, 5), rnd.choice([True, False, None])))
    return spark.createDataFrame(rows, "g long, id long, v double, n int, flag boolean")


def test_ranks_equal_window_ranks(spark, many_partitions):
    _check_ranks(spark)


def test_ranks_of_small_groups_equal_window_ranks(spark):
    _check_ranks(spark)


def test_small_groups_are_shuffled_once_for_all_their_ranks(spark, capsys):
    df = _rows(spark)
    ranked = ranking.with_average_ranks(df, "g", [("v", "a", True), ("n", "b", False)])
    ranking.with_ordinal(ranked, "g", [("a", False), ("id", False)], "place").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def _check_ranks(spark):
    df = _rows(spark)
    group = Window.partitionBy("g")
    down, up = group.orderBy(F.col("v").desc_nulls_last()), group.orderBy(F.col("v").asc_nulls_last())
    ties = F.count("*").over(Window.partitionBy("g", "v"))
    valued = F.col("v").isNotNull()
    average = F.when(valued, F.rank().over(down) + (ties - 1) / 2)
    cases = [
        (ranking.with_min_ranks(df, "g", [("v", "a", True), ("v", "b", False), ("n", "c", False)]),
         [F.when(valued, F.rank().over(down)), F.when(valued, F.rank().over(up)), F.rank().over(group.orderBy("n"))]),
        (ranking.with_min_rank(df, "g", "v", "a", null_rank=True), [F.rank().over(down)]),
        (ranking.with_average_rank(df, "g", "v", "a"), [average]),
        (ranking.with_truncated_average_rank(df, "g", "v", "a"), [F.floor(average)]),
        (ranking.with_percent_rank(df, "g", "v", "a"), [F.percent_rank().over(down)]),
        (ranking.with_ordinal(df, "g", [("flag", True), ("v", False), ("id", False)], "a"),
         [F.row_number().over(group.orderBy(F.col("flag").desc_nulls_last(), F.col("v").asc_nulls_last(), "id"))]),
    ]
    for ranked, expected in cases:
        plain = df.select("*", *[e.alias(name) for e, name in zip(expected, "abc", strict=False)])
        assert sorted(map(str, map(tuple, ranked.collect()))) == sorted(map(str, map(tuple, plain.collect())))


def test_large_ids_keep_their_order(spark, many_partitions):
    table = spark.createDataFrame([(1, 2**53 + i) for i in (3, 0, 2, 1)], "g int, v long")
    found = ranking.with_min_rank(table, "g", "v", "r", descending=False).collect()
    assert {r.v - 2**53 + 1: r.r for r in found} == {1: 1, 2: 2, 3: 3, 4: 4}


def test_one_group_is_numbered_by_many_tasks(spark, many_partitions):
    table = spark.range(5000).select(F.lit(1).alias("g"), "id")
    ranked = ranking.with_ordinal(table, "g", [("id", True)], "place", "long")
    assert ranked.where("place != 5000 - id").count() == 0
    assert ranking._sorted(table, ["g"], [F.col("id")]).select(F.spark_partition_id()).distinct().count() > 1


def test_ranks_of_an_empty_table(spark):
    empty = _rows(spark).where("false")
    assert ranking.with_ordinal(empty, "g", [("id", False)], "a").count() == 0
    assert ranking.with_average_rank(empty, "g", "v", "a").count() == 0


def test_equal_decimal_totals_tie(spark):
    # 0.1 + 0.2 + 0.3 and 0.3 + 0.2 + 0.1 differ as doubles.
    rows = [(1, 2024, p, f"p{p}", n, sg) for p, some in ((7, (0.1, 0.2, 0.3)), (3, (0.3, 0.2, 0.1)), (5, (0.6, 0.0, 0.0)))
            for n, sg in enumerate(some, 1)]
    rounds = spark.createDataFrame(rows, "event_id long, season int, player_id long, player_name string, round_num int, sg_total double")
    found = evaluation.actual_standings(rounds.coalesce(1)).orderBy("actual_rank").collect()
    assert [r.player_id for r in found] == [3, 5, 7]
