"""Versioned tables, snapshot reloads, round upserts and the round stream."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from fairway.session import build_session
from fairway.sources.sinks import read_current, read_partitions, replace_partitions, replace_table
from fairway.sources.tables import ROUND_FEED_SCHEMA


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replace_keeps_previous_version_on_empty_input(spark):
    table = f"{scratch()}/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert replace_table(df, table) == 2
    assert replace_table(df.where("k > 5"), table) == 0
    assert sorted(r.k for r in read_current(spark, table).collect()) == [1, 2]
    assert replace_table(df.where("k = 1"), table) == 1
    assert [r.k for r in read_current(spark, table).collect()] == [1]


def test_partition_replacement_touches_only_written_partitions(spark):
    table = f"{scratch()}/extract"
    first = spark.createDataFrame([("a", 1, 0.1), ("b", 2, 0.2)], "model_type string, player_id long, win double")
    replace_partitions(first, table, ["model_type"])
    replace_partitions(spark.createDataFrame([("a", 3, 0.3)], first.schema), table, ["model_type"])
    replace_partitions(first.where("false"), table, ["model_type"])
    rows = {(r.model_type, r.player_id) for r in read_partitions(spark, table, ["model_type"]).collect()}
    assert rows == {("a", 3), ("b", 2)}
    only_b = read_partitions(spark, table, ["model_type"], {"model_type": "b"})
    assert [r.player_id for r in only_b.collect()] == [2]
    assert all("model_type=b" in f for f in only_b.inputFiles())


def _record(spark, fetched_at, played, player=1):
    """A made-up score record with one played round or none."""
    measures = ["score", *(f.name for f in ROUND_FEED_SCHEMA["round_1"].dataType.fields if f.name != "score")]
    first = tuple("70" for _ in measures) if played else None
    values = {"event_id": 1, "season": 2024, "player_id": player, "player_name": "Made, Up", "fin_text": "1",
              "round_1": first, "fetched_at": datetime(2024, 5, fetched_at)}
    return spark.createDataFrame([tuple(values.get(f.name) for f in ROUND_FEED_SCHEMA.fields)], ROUND_FEED_SCHEMA)


def test_overlapping_writers_all_succeed(spark):
    table = f"{scratch()}/t"
    with ThreadPoolExecutor(6) as pool:
        written = list(pool.map(lambda k: replace_table(spark.range(k, k + 1), table), range(6)))
    assert written == [1] * 6
    assert read_current(spark, table).count() == 1


def test_empty_result_is_stored_on_request(spark):
    table = f"{scratch()}/t"
    replace_table(spark.range(3), table)
    assert replace_table(spark.range(0), table, keep_empty=True) == 0
    assert read_current(spark, table).count() == 0


def test_session_keeps_settings_made_before(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == before


def test_each_partition_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("id % 5 AS event_id", "id AS player_id")
    assert replace_partitions(rows, f"{tmp_path}/results", ["event_id"]) == 400
    assert len(list(tmp_path.glob("results/version=*/event_id=*/*.parquet"))) == 5
