"""Model scores, back-test tables and data checks on rows small enough to work out by hand."""

from __future__ import annotations

import pytest

from fairway.config import DEFAULT
from fairway.operators import evaluation, forecast, reporting, ridge


@pytest.fixture(scope="module")
def models(spark):
    coefficients = dict.fromkeys(DEFAULT.ridge.features, 0.0) | {
        "sg_approach": 0.5, "sg_putting": -2.0, "prior_appearances": 0.5, "long_approach_sg": 0.25}
    return spark.createDataFrame([(1, 0.1, coefficients)],
                                 "event_id long, intercept double, coefficients map<string, double>")


def test_coefficients_are_ranked_by_size_then_name(models):
    ranks = {r.feature: (r.abs_rank, r.coefficient) for r in ridge.rank_coefficients(models).collect()}
    assert len(ranks) == 8
    assert ranks["sg_putting"] == (1, -2.0)
    assert ranks["prior_appearances"] == (2, 0.5) and ranks["sg_approach"] == (3, 0.5)
    assert ranks["long_approach_sg"] == (4, 0.25) and ranks["driving_dist_vs_avg"] == (5, 0.0)


def test_entrants_are_scored_with_serving_columns(spark, models):
    columns = [serving for _, serving in DEFAULT.ridge.serving_columns]
    values = dict.fromkeys(columns, 9.0) | {
        "sg_app": 1.0, "sg_putt": 0.2, "venue_seasons_played": 4.0, "long_approach_sg": None}
    entrants = spark.createDataFrame(
        [(1, 7, *values.values()), (2, 8, *values.values())],
        "event_id long, player_id long, " + ", ".join(f"{c} double" for c in columns),
    )
    rows = ridge.linear_score(entrants, models).collect()
    # 0.1 + 0.5 * 1.0 - 2.0 * 0.2 + 0.5 * 4; event 2 has no model.
    assert [(r.event_id, r.player_id) for r in rows] == [(1, 7)] and rows[0].regression_mu == pytest.approx(2.2)


def test_ensemble_is_the_mean_of_both_models(spark):
    entrants = spark.createDataFrame(
        [(1, 1, -1.0, 3.0, False, 5), (1, 2, 0.5, 5.0, False, 20)],
        "event_id long, player_id long, venue_mu double, player_sigma double, sg_overall_is_null boolean, recent_starts int",
    )
    scores = spark.createDataFrame([(1, 1, 0.5)], "event_id long, player_id long, regression_mu double")
    rows = {(r.player_id, r.model_type): r for r in forecast.forecast_parameters(entrants, scores).collect()}
    assert set(rows) == {(1, "manual"), (1, "regression"), (1, "ensemble"), (2, "manual")}
    assert rows[1, "regression"].mu == pytest.approx(0.5 * 0.82)
    assert rows[1, "ensemble"].base_mu == -0.25 and rows[1, "ensemble"].mu == pytest.approx(-0.25 * 0.82)
    assert rows[1, "ensemble"].sigma == pytest.approx(0.6 * 3.0 + 0.4 * 4.0)


def test_metric_pivot_averages_both_models(spark):
    backtest = spark.createDataFrame(
        [(1, 2019, "manual", 0.2), (1, 2021, "manual", 0.4), (1, 2021, "regression", 0.6), (1, 2021, "benchmark", 0.9)],
        "event_id long, season int, model_type string, spearman_corr double",
    )
    rows = {r.season: (r.manual, r.regression, r.ensemble_avg) for r in evaluation.metric_pivot(backtest).collect()}
    assert rows[2019] == (0.2, None, None)
    assert rows[2021] == (0.4, 0.6, 0.5)
    assert rows[None] == (pytest.approx(0.3), 0.6, 0.5)


def test_leaderboard_views(spark):
    chances = [0.2, 0.031, 0.03] + [0.01] * 22
    extract = spark.createDataFrame(
        [(1, "manual", i, f"Name{i}, Made", p, p, p, 0.5, float(i), 1.0) for i, p in enumerate(chances)],
        "event_id long, model_type string, player_id long, player_name string, win_pct double, top5_pct double, "
        "top10_pct double, miss_cut_pct double, fit_score double, benchmark_win_pct double",
    )
    positions = {view: sorted(r.position for r in reporting.render_leaderboard(extract, "manual", view).collect())
                 for view in ("all", "top20", "contenders")}
    assert positions == {"all": list(range(1, 26)), "top20": list(range(1, 21)), "contenders": [1, 2]}


def _results(df):
    return {(r.check, r.subject): (r.observed, r.passed) for r in df.collect()}
