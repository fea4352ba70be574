"""Forecasts of past editions: parameters, chances in play and calibration, on small made-up fields."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairway.operators import evaluation, forecast, history, scenarios

PARAMS = "event_id long, season int, model_type string, player_id long, mu double, sigma double"
ROUNDS = "event_id long, season int, player_id long, round_num int, round_score double"


def _in_play(spark, params, rounds, n):
    params = spark.createDataFrame([(1, 2024, "ensemble", *p) for p in params], PARAMS)
    rounds = spark.createDataFrame([(1, 2024, *r) for r in rounds], ROUNDS)
    table = scenarios.situations_in_play(params, rounds, scenarios.apply_cut(rounds))
    out = scenarios.simulate_chances(table, scenarios.EDITION, n, 3).toPandas()
    return out.set_index(["after_round", "player_id"]).sort_index()


def test_two_entrants_in_play_follow_the_normal_law(spark):
    n = 40_000
    rounds = [(1, 1, 70.0), (1, 2, 71.0), (1, 3, 69.0), (1, 4, 80.0), (2, 1, 72.0), (2, 2, 70.0), (2, 3, 70.0)]
    out = _in_play(spark, [(1, 0.5, 2.5), (2, -0.2, 3.0)], rounds, n)
    assert len(out) == 6
    for k, lead in ((1, 2.0), (2, 1.0), (3, 2.0)):
        left = 4 - k
        expected = 0.5 * (1 + math.erf((lead + left * 0.7) / math.sqrt(left * (2.5**2 + 3.0**2)) / math.sqrt(2)))
        assert out.win_pct[k, 1] == pytest.approx(expected, abs=4 * math.sqrt(expected * (1 - expected) / n) + 5e-4)
        assert out.win_pct[k, 1] + out.win_pct[k, 2] == pytest.approx(1.0)
    assert (out.miss_cut_pct == 0).all()


def test_entrants_without_a_score_are_out(spark):
    rounds = [(1, 1, 70.0), (1, 2, 71.0), (1, 3, 72.0),
              (2, 1, 60.0), (2, 2, None),
              (3, 1, 75.0), (3, 2, 75.0)]
    out = _in_play(spark, [(1, 0.0, 3.0), (2, 0.0, 3.0), (3, 0.0, 3.0)], rounds, 2000)
    assert out.win_pct[1, 2] > 0.5 and out.miss_cut_pct[1, 2] == 0
    assert out.win_pct[2, 2] == out.top10_pct[2, 2] == 0 and out.miss_cut_pct[2, 2] == 1
    # Entrant 3 passed the cut but has no third round.
    assert out.win_pct[3, 3] == 0 and out.miss_cut_pct[3, 3] == 0 and out.win_pct[3, 1] == 1


def test_cut_after_the_first_round_matches_single_trials(spark):
    rng = np.random.default_rng(5)
    n, trials = 70, 6000
    first = rng.integers(64, 84, n).astype(float)
    mu, sigma = rng.normal(0, 0.8, n), rng.uniform(2.5, 3.5, n)
    out = _in_play(spark, [(i, float(mu[i]), float(sigma[i])) for i in range(n)],
                   [(i, 1, float(first[i])) for i in range(n)], trials)
    wins, top10, missed = np.zeros(n), np.zeros(n), np.zeros(n)
    for _ in range(trials):
        later = rng.normal(-mu, sigma, (3, n))
        half = first + later[0]
        made = half <= max(np.sort(half)[49], half.min() + 10)
        order = [i for i in np.argsort(half + later[1] + later[2]) if made[i]]
        wins[order[0]] += 1
        top10[order[:10]] += 1
        missed[~made] += 1
    for counts, column in ((wins, "win_pct"), (top10, "top10_pct"), (missed, "miss_cut_pct")):
        p = counts / trials
        got = out.loc[1][column].to_numpy()
        assert (np.abs(got - p) <= 5 * np.sqrt(2 * np.maximum(p * (1 - p), 1 / trials) / trials) + 5e-4).all(), column


def test_parameters_use_earlier_seasons_only(spark):
    early = [70.0, 72.0] * 4
    rows = [(1, 2022 + i // 4, 1, i % 4 + 1, s) for i, s in enumerate(early)]
    rows += [(1, 2024, 1, 1, 99.0), (1, 2024, 2, 1, 71.0)]
    rounds = spark.createDataFrame(rows, ROUNDS)
    volatility = history.earlier_volatility(rounds)
    known = {(r.season, r.player_id): r.player_sigma for r in volatility.collect()}
    assert known[2024, 1] == pytest.approx(math.sqrt(8 / 7))
    assert known[2022, 1] == known[2023, 1] == known[2024, 2] == 3.0

    field = rounds.select("event_id", "season", "player_id").distinct()
    manual = spark.createDataFrame([(1, 2023, 1, 0.4), (1, 2024, 1, 1.0)],
                                   "event_id long, season int, player_id long, signal double")
    oof = spark.createDataFrame([(1, 2024, 2, 0.5)], "event_id long, season int, player_id long, cv_pred_mu double")
    out = {(r.season, r.model_type, r.player_id): (r.mu, r.sigma)
           for r in forecast.past_parameters(field, manual, oof, volatility).collect()}
    assert {k: v[0] for k, v in out.items()} == {
        (2023, "manual", 1): 0.4,
        (2024, "manual", 1): 1.0, (2024, "manual", 2): 0.0,
        (2024, "regression", 1): 0.0, (2024, "regression", 2): 0.5,
        (2024, "ensemble", 1): 0.5, (2024, "ensemble", 2): 0.25,
    }
    mean = (math.sqrt(8 / 7) + 3.0) / 2
    assert out[2024, "manual", 1][1] == 2.5
    assert out[2024, "manual", 2][1] == pytest.approx(0.6 * 3.0 + 0.4 * mean)


def test_calibration_counts_every_bucket(spark):
    chances = spark.createDataFrame(
        [(1, 2024, "manual", 1, 0.5, 0.9), (1, 2024, "manual", 2, 0.49, 0.05), (1, 2024, "manual", 3, 0.005, 0.05)],
        "event_id long, season int, model_type string, player_id long, win_pct double, top10_pct double",
    )
    positions = spark.createDataFrame(
        [(1, 2024, 1, True, 1, True), (1, 2024, 2, True, 2, False), (1, 2024, 3, False, 3, False)],
        "event_id long, season int, player_id long, survived boolean, position int, is_winner boolean",
    )
    out = evaluation.forecast_calibration(chances, positions)
    assert out.count() == 42 and out.where(F.col("forecasts") > 0).count() == 5
    rows = {(r.market, r.bucket): (r.forecasts, r.mean_predicted, r.realised_rate)
            for r in out.where(F.col("model_type") == "manual").collect()}
    assert rows["win", 6] == (1, 0.5, 1.0) and rows["win", 5] == (1, 0.49, 0.0) and rows["win", 0] == (1, 0.005, 0.0)
    assert rows["top10", 3] == (2, 0.05, 0.5) and rows["top10", 6] == (1, 0.9, 1.0)
    assert rows["win", 1] == (0, None, None)
