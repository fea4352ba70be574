"""Plan properties: native expressions only, partial aggregation, and no look-ahead in history."""

from __future__ import annotations

from pyspark.sql import functions as F

from fairway.operators import history, staging
from fairway.plans.context import Lakehouse
from fairway.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_operators_have_no_python_evaluation(spark, sf0001):
    lake = Lakehouse(spark, sf0001)
    for df in (lake.rounds, lake.career, lake.volatility, lake.prior_dist, lake.entrant_features, lake.standings):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(staging.stage_rounds(read_table(spark, sf0001, "round_feed")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_round_aggregates_combine_map_side(spark, sf0001):
    rounds = staging.stage_rounds(read_table(spark, sf0001, "round_feed"))
    plan = _plan(history.venue_career_history(rounds))
    assert "partial_sum" in plan


def test_changing_later_seasons_leaves_earlier_priors_unchanged(spark, sf0001):
    """History features of season Y only read seasons before Y."""
    feed = read_table(spark, sf0001, "round_feed")
    rounds = staging.stage_rounds(feed)
    cut = 2023
    # Invented change for the test: shift every measure of later seasons.
    shifted = rounds.select(*[
        (F.when(F.col("season") >= cut, F.col(c) + F.lit(5.0)).otherwise(F.col(c))).alias(c)
        if c in ("sg_total", "driving_dist") else F.col(c)
        for c in rounds.columns
    ])
    for build in (history.prior_period_mean, lambda r: history.expanding_prior(history.season_means(r))):
        before = build(rounds).where(F.col("season") <= cut)
        after = build(shifted).where(F.col("season") <= cut)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
