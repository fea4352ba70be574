"""Hand-computed cases for single operators, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config, RidgeParams
from fairway.functions.parsing import lenient_double, whole_number
from fairway.operators import evaluation, features, forecast, history, reporting, ridge, scenarios, staging

ROUND_COLS = ("event_id long, season int, player_id long, round_num int, player_name string, sg_total double, "
              "sg_app double, sg_ott double, sg_arg double, sg_putt double, round_score double, driving_dist double")


def rounds(spark, rows):
    full = []
    for r in rows:
        base = dict(event_id=1, season=2021, player_id=1, round_num=1, player_name="A", sg_total=None, sg_app=None,
                    sg_ott=None, sg_arg=None, sg_putt=None, round_score=None, driving_dist=None)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, ROUND_COLS)


def test_lenient_numbers(spark):
    texts = ["71.0", " 72 ", "\t-1.5e1\n", "WD", "nan", "NaN", "", None, "1e400", "1.5d", "Infinity", ".5", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_double(F.col("t"))).collect()]
    assert got == [71.0, 72.0, -15.0, None, None, None, None, None, None, None, None, 0.5, 3.0]
    ranks = spark.createDataFrame([(t,) for t in ["123", "123.0", " 7 ", "NR", "", None, "12.5"]], "t string")
    assert [r[0] for r in ranks.select(whole_number(F.col("t"))).collect()] == [123, 123, 7, None, None, None, None]


def test_recency_weighted_career(spark):
    df = rounds(spark, [dict(season=2019, sg_total=1.0), dict(season=2020, sg_total=9.0, sg_app=9.0),
                        dict(season=2023, sg_total=4.0, sg_app=2.0)])
    row = history.venue_career_history(df).first()
    assert row.venue_sg_total == pytest.approx(3.0) and row.venue_sg_app == pytest.approx(2.0)
    assert (row.rounds_played, row.seasons_played) == (2, 2)


def test_volatility_threshold(spark):
    eight = [dict(round_num=i % 4 + 1, season=2019 + i // 4, round_score=70.0 if i < 4 else 72.0) for i in range(8)]
    assert history.player_volatility(rounds(spark, eight)).first().player_sigma == pytest.approx(math.sqrt(8 / 7))
    assert history.player_volatility(rounds(spark, eight[:7])).first().player_sigma == 3.0


def test_distance_baseline_and_gaps(spark):
    rows = []
    for pid, (mean, n) in enumerate([(300.0, 4), (280.0, 8), (320.0, 1)], start=1):
        rows += [dict(player_id=pid, season=2021 + i // 4, round_num=i % 4 + 1, driving_dist=mean) for i in range(n)]
    df = rounds(spark, rows)
    means = history.driving_means(df)
    base = history.event_distance_baseline(means).first().event_baseline
    assert base == pytest.approx(290.0)
    field = spark.createDataFrame([(1, p) for p in (1, 2, 3)], "event_id long, player_id long")
    approach = spark.createDataFrame([], "player_id long, sg_over_200_fw double")
    prof = {r.player_id: r.driving_dist_vs_avg for r in features.driving_profile(df, approach, field).collect()}
    assert prof == pytest.approx({1: 10.0, 2: -10.0, 3: 30.0})


def test_trend_clamp_and_single_period(spark):
    df = rounds(spark, [dict(player_id=1, season=2024, sg_total=2.0), dict(player_id=1, season=2022, sg_total=0.5),
                        dict(player_id=2, season=2024, sg_total=2.0)])
    got = {r.player_id: r.trend for r in history.period_trend(df).collect()}
    assert got == pytest.approx({1: 0.8, 2: 0.0})


def test_expanding_and_prior_round_means(spark):
    rows = [dict(season=2019, round_num=k, sg_total=1.0, driving_dist=1.0) for k in range(1, 5)]
    rows += [dict(season=2021, round_num=k, sg_total=4.0, driving_dist=4.0) for k in (1, 2)]
    rows += [dict(season=2022, round_num=1, sg_total=0.0, driving_dist=100.0)]
    df = rounds(spark, rows)
    ep = {r.season: (r.prior_venue_sg, r.prior_appearances) for r in history.expanding_prior(history.season_means(df)).collect()}
    assert ep[2019] == (0.0, 0) and ep[2022] == (pytest.approx(2.5), 2)
    pp = {r.season: (r.prior_dist_mean, r.prior_dist_rounds) for r in history.prior_period_mean(df).collect()}
    assert 2019 not in pp and pp[2022] == (pytest.approx(2.0), 6)


def test_fit_and_manual_mu(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 10.0, 1.0, 1.0)],
                               "sg_app double, sg_putt double, sg_ott double, sg_arg double, "
                               "driving_dist_vs_avg double, long_approach_sg double, driving_acc double")
    assert df.select(features.fit_expression()).first()[0] == pytest.approx(0.8464)
    mu = spark.createDataFrame([(2.0, None, 0.5, 0.2)], "sg_overall_rolling double, venue_sg_total double, "
                               "fit_score double, momentum_delta double")
    assert mu.select(features.manual_mu()).first()[0] == pytest.approx(0.92)


def test_discount_tiers_and_sigma_shrink(spark):
    feats = spark.createDataFrame(
        [(1, i, -1.0, s, False, starts) for i, (s, starts) in enumerate([(1.0, 3), (3.0, 4), (5.0, 7), (3.0, 8)])],
        "event_id long, player_id long, venue_mu double, player_sigma double, sg_overall_is_null boolean, "
        "recent_starts int")
    reg = spark.createDataFrame([], "event_id long, player_id long, regression_mu double")
    got = {r.player_id: (r.mu, r.sigma) for r in forecast.forecast_parameters(feats, reg).collect()}
    assert [got[i][0] for i in range(4)] == pytest.approx([-0.60, -0.82, -0.82, -1.0])
    three = spark.createDataFrame([(1, i, 0.0, s, False, 15) for i, s in enumerate([1.0, 3.0, 5.0])],
                                  feats.schema)
    sig = {r.player_id: r.sigma for r in forecast.forecast_parameters(three, reg).collect()}
    assert [sig[i] for i in range(3)] == pytest.approx([2.5, 3.0, 4.2])


def test_grades_and_ranks(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([9.0, 7.0, 7.0, 3.0, None])],
                               "event_id long, player_id long, fit_score double")
    got = {r.player_id: (r.p, r.grade) for r in reporting.percentile_grades(df).collect()}
    assert [got[i] for i in range(5)] == [(0.25, "A"), (0.625, "B"), (0.625, "B"), (1.0, "C"), (None, "C")]
    five = spark.createDataFrame([(1, 2021, "m", i, v) for i, v in enumerate([9.0, 7.0, 7.0, 7.0, 7.0])],
                                 "event_id long, season int, model_type string, player_id long, signal double")
    pr = {r.player_id: r.pred_rank for r in evaluation.prediction_ranks(five).collect()}
    assert [pr[i] for i in range(5)] == [1, 3, 3, 3, 3]
    from fairway.functions.ranking import with_min_rank
    mr = {r.player_id: r.r for r in with_min_rank(five, "event_id", "signal", "r").collect()}
    assert [mr[i] for i in range(5)] == [1, 2, 2, 2, 2]


def test_cut_with_small_top_n(spark):
    cfg = Config(forecast=DEFAULT.forecast.__class__(cut_top_n=2))
    for totals, expected in [([130, 135, 140, 141], [True, True, True, False]),
                             ([130, 145, 145, 146], [True, True, True, False])]:
        rows = []
        for pid, t in enumerate(totals):
            rows += [dict(player_id=pid, round_num=1, round_score=t / 2), dict(player_id=pid, round_num=2, round_score=t / 2)]
        got = {r.player_id: r.made_cut for r in scenarios.apply_cut(rounds(spark, rows), cfg).collect()}
        assert [got[i] for i in range(4)] == expected


def test_tied_leaders_both_win(spark):
    rows = []
    for pid, per_round in enumerate([70.0, 70.0, 75.0]):
        rows += [dict(player_id=pid, round_num=k, round_score=per_round) for k in range(1, 5)]
    rows += [dict(player_id=9, round_num=1, round_score=70.0)]
    df = rounds(spark, rows)
    pos = {r.player_id: (r.position, r.is_winner, r.survived)
           for r in scenarios.finish_positions(df, scenarios.apply_cut(df)).collect()}
    assert pos[0] == (1, True, True) and pos[1] == (2, True, True) and pos[2] == (3, False, True)
    assert pos[9] == (4, False, False)


def test_ridge_worked_example(spark):
    cfg = Config(ridge=RidgeParams(features=("x",), target="y", alphas=(2.0,), default_alpha=2.0))
    train = spark.createDataFrame([(1, 2021, -1.0, 0.0), (1, 2021, 1.0, 4.0)],
                                  "event_id long, season int, x double, y double")
    fit = {r.term: r.coef for r in ridge.ridge_fit(ridge.ridge_solutions(train, cfg), 2.0, cfg).collect()}
    assert fit == pytest.approx({"x": 1.0, "intercept": 2.0})


def test_backtest_worked_example(spark):
    preds = spark.createDataFrame([(1, 2021, "manual", i + 1, float(10 - r)) for i, r in enumerate([2, 1, 3, 5, 4])],
                                  "event_id long, season int, model_type string, player_id long, signal double")
    standings = spark.createDataFrame([(1, 2021, i + 1, i + 1) for i in range(5)],
                                      "event_id long, season int, player_id long, actual_rank int")
    bt = evaluation.run_backtest(evaluation.prediction_ranks(preds), standings)
    row = bt.where("model_type = 'manual'").first()
    assert (row.spearman_corr, row.top10_precision, row.winner_rank, row.n_players) == (pytest.approx(0.8), 0.5, 2, 5)
    four = evaluation.run_backtest(evaluation.prediction_ranks(preds.where("player_id < 5")), standings)
    row = four.where("model_type = 'manual'").first()
    assert (row.spearman_corr, row.top10_precision, row.winner_rank, row.n_players) == (None, None, None, 4)
    assert four.where("model_type = 'regression'").first().n_players == 0


def test_roster_changes(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 8)
    feed = spark.createDataFrame(
        [(1, 2026, "Open", 1, "A", t1), (1, 2026, "Open", 2, "B", t1),
         (1, 2026, "OPEN 2026", 2, "Bee", t2), (1, 2026, "OPEN 2026", 3, "C", t2)],
        "event_id long, season int, event_name string, player_id long, player_name string, fetched_at timestamp")
    tours = spark.createDataFrame([(1, 2026, "Open")], "event_id long, season int, event_name string")
    got = {(r.player_id, r.change) for r in staging.roster_changes(feed, tours).collect()}
    assert got == {(3, "added"), (1, "removed")}


def test_report_formats(spark):
    params = spark.createDataFrame([(1, "manual", 1, 0.25, 0.25, 2.345), (1, "manual", 2, -1.0, None, 3.0)],
                                   "event_id long, model_type string, player_id long, base_mu double, mu double, "
                                   "sigma double")
    got = {r.player_id: (r.base_mu_text, r.mu_text, r.sigma_text) for r in forecast.format_forecast_report(params).collect()}
    assert got[1] == ("+0.250", "+0.250", "2.35") and got[2] == ("-1.000", "-", "3.00")


def test_contributions_sum_to_manual_mu(spark):
    feats = spark.createDataFrame([(1, 1, 2.0, 1.0, 0.5, 0.2), (1, 2, None, 1.0, 0.5, 0.2)],
                                  "event_id long, player_id long, sg_overall_rolling double, venue_sg_total double, "
                                  "fit_score double, momentum_delta double")
    parts = features.score_contributions(feats)
    total = parts.where("player_id = 1").agg(F.sum("contribution")).first()[0]
    assert total == pytest.approx(0.40 * 2 + 0.30 * 1 + 0.20 * 0.5 + 0.10 * 0.2)
    assert parts.where("player_id = 2 and component = 'overall'").first().contribution is None


def test_simulated_leaderboard_values(spark):
    results = spark.createDataFrame(
        [(1, "m", p, f"Last{p}, First", w, w * 2, 0.5, 0.1) for p, w in ((1, 0.02), (2, 0.5), (3, 0.5), (4, 0.0))],
        "event_id long, model_type string, player_id long, player_name string, win_pct double, top5_pct double, top10_pct double, miss_cut_pct double",
    )
    field = spark.createDataFrame([(1, 2, 7)], "event_id long, player_id long, vendor_rank int")
    grades = spark.createDataFrame([(1, 2, "A")], "event_id long, player_id long, grade string")
    vendor = spark.createDataFrame([(1, 2, 60.0), (1, 3, 50.0)], "event_id long, player_id long, win_pct double")
    rows = {r.player_id: r for r in reporting.simulated_leaderboard(results, field, grades, vendor).collect()}
    assert [rows[p].position for p in (1, 2, 3, 4)] == [3, 1, 2, 4]
    assert (rows[2].display_name, rows[2].vendor_rank, rows[2].fit_grade) == ("First Last2", 7, "A")
    assert (rows[2].edge, rows[2].edge_sign, rows[3].edge_sign, rows[1].edge) == (-10.0, -1, 0, None)
    assert rows[1].win_bar == pytest.approx(4.0) and rows[4].win_bar == 0 and rows[1].top10_bar == 100
    kept = reporting.simulated_leaderboard(results, field, grades, vendor, "contenders").collect()
    assert {r.player_id for r in kept} == {2, 3}
