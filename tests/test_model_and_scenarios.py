"""The ridge fits against a direct NumPy solve, and the simulation against its laws."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fairway.config import DEFAULT
from fairway.operators import ridge, scenarios
from fairway.operators.features import complete_rows
from fairway.plans.context import Lakehouse


def _direct_fit(z, y, alpha):
    """Solve [1 Z]'[1 Z] + diag(0, alpha, ...) directly; the intercept is not penalised."""
    x = np.hstack([np.ones((len(z), 1)), z])
    pen = alpha * np.eye(x.shape[1])
    pen[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + pen, x.T @ y)
    return beta[0], beta[1:]


def test_ridge_against_direct_solve(spark, sf001):
    lake = Lakehouse(spark, sf001)
    feats = list(DEFAULT.ridge.features)
    rows = complete_rows(lake.training).toPandas()
    sol = lake.solutions.toPandas()
    models = ridge.train_models(lake.solutions, lake.training).toPandas().set_index("event_id")
    checked = 0
    for event_id, grp in rows.groupby("event_id"):
        x = grp[feats].to_numpy(float)
        y = grp["sg_total"].to_numpy(float)
        mean = x.mean(axis=0)
        scale = x.std(axis=0)
        scale[np.isclose(scale, 0.0, atol=1e-12)] = 1.0
        z = (x - mean) / scale
        seasons = grp["season"].to_numpy()
        ev = sol[sol.event_id == event_id]
        for alpha in DEFAULT.ridge.alphas:
            b0, b = _direct_fit(z, y, alpha)
            full = ev[(ev.alpha == alpha) & ev.held_out_season.isna()].iloc[0]
            assert full.b0 == pytest.approx(b0, rel=1e-8, abs=1e-9)
            assert np.allclose(full.b, b, rtol=1e-7, atol=1e-9)
            if len(set(seasons)) < 2:
                continue
            for s in sorted(set(seasons)):
                tr, te = seasons != s, seasons == s
                fb0, fb = _direct_fit(z[tr], y[tr], alpha)
                pred = fb0 + z[te] @ fb
                sst = ((y[te] - y[te].mean()) ** 2).sum()
                r2 = 0.0 if sst == 0 else 1 - ((y[te] - pred) ** 2).sum() / sst
                fold = ev[(ev.alpha == alpha) & (ev.held_out_season == s)].iloc[0]
                assert fold.r2 == pytest.approx(r2, rel=1e-7, abs=1e-9)
                checked += 1
        if event_id in models.index:
            m = models.loc[event_id]
            b0, b = _direct_fit(z, y, m.model_alpha)
            coef = b / scale
            assert m.intercept == pytest.approx(b0 - coef @ mean, rel=1e-7, abs=1e-9)
            assert np.allclose([m.coefficients[f] for f in feats], coef, rtol=1e-7, atol=1e-9)
    assert checked > 0


def test_ridge_fits_of_few_rows_are_spread_over_the_cluster(spark):
    measures = [*DEFAULT.ridge.features, DEFAULT.ridge.target]
    rows = [(event, 2020 + i % 3, i, *[float((i * i + i * j + event) % 11) for j in range(len(measures))])
            for event in range(40) for i in range(12)]
    solutions = ridge.ridge_solutions(spark.createDataFrame(rows, ["event_id", "season", "player_id", *measures]))
    shares = [r["count"] for r in solutions.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 40 * len(DEFAULT.ridge.alphas) * 4 and len(shares) > 4 and max(shares) < sum(shares) / 3


def test_out_of_fold_rows_never_see_their_season(spark, sf001):
    lake = Lakehouse(spark, sf001)
    oof = lake.oof.toPandas()
    rows = complete_rows(lake.training).toPandas()
    models = lake.models.toPandas().set_index("event_id")
    feats = list(DEFAULT.ridge.features)
    event_id = models.index[0]
    grp = rows[rows.event_id == event_id]
    x = grp[feats].to_numpy(float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[np.isclose(scale, 0.0, atol=1e-12)] = 1.0
    z = (x - mean) / scale
    season = int(grp.season.iloc[0])
    tr = grp.season.to_numpy() != season
    b0, b = _direct_fit(z[tr], grp.sg_total.to_numpy(float)[tr], models.loc[event_id].model_alpha)
    mine = oof[(oof.event_id == event_id) & (oof.season == season)].set_index("player_id").cv_pred_mu
    expected = dict(zip(grp[~tr].player_id, b0 + z[~tr] @ b))
    assert len(mine) == len(expected)
    for pid, value in expected.items():
        assert mine[pid] == pytest.approx(value, rel=1e-7, abs=1e-9)


def _params(spark, rows):
    return spark.createDataFrame(rows, "event_id long, model_type string, player_id long, mu double, sigma double")


def test_simulation_laws(spark):
    rows = [(1, "manual", i, 1.5 - 0.03 * i, 2.5 + 0.01 * i) for i in range(80)]
    rows += [(2, "manual", i, 0.2 * (i % 3), 3.0) for i in range(12)]
    params = _params(spark, rows)
    names = params.select("event_id", "player_id", F.lit("x").alias("player_name"))
    n = 4000
    out = scenarios.simulate_outcomes(params, names, n, 7).toPandas()
    for event_id, grp in out.groupby("event_id"):
        k_cap = len(grp)
        err = 4 * math.sqrt(0.25 / n) * len(grp)
        assert grp.win_pct.sum() == pytest.approx(1.0, abs=1e-9)
        for k, col in ((5, "top5_pct"), (10, "top10_pct"), (25, "top25_pct")):
            assert grp[col].sum() == pytest.approx(min(k, k_cap), abs=err)
        assert (grp.win_pct <= grp.top5_pct + 1e-12).all() and (grp.top5_pct <= grp.top10_pct + 1e-12).all()
        assert (grp.top10_pct <= grp.top25_pct + 1e-12).all()
    assert out[out.event_id == 2].miss_cut_pct.max() == 0.0
    assert out[out.event_id == 1].miss_cut_pct.mean() > 0.0
    again = scenarios.simulate_outcomes(params.repartition(3), names, n, 7).toPandas()
    merged = out.merge(again, on=["event_id", "model_type", "player_id"])
    assert (merged.win_pct_x == merged.win_pct_y).all()


def test_two_entrants_follow_the_normal_law(spark):
    mu1, mu2, s1, s2 = 0.6, 0.0, 2.5, 3.0
    params = _params(spark, [(1, "manual", 1, mu1, s1), (1, "manual", 2, mu2, s2)])
    names = params.select("event_id", "player_id", F.lit("x").alias("player_name"))
    n = 40_000
    out = scenarios.simulate_outcomes(params, names, n, 11).toPandas().set_index("player_id")
    expected = 0.5 * (1 + math.erf((2 * (mu1 - mu2) / math.sqrt(s1**2 + s2**2)) / math.sqrt(2)))
    assert out.loc[1, "win_pct"] == pytest.approx(expected, abs=4 * math.sqrt(expected * (1 - expected) / n) + 5e-4)


def test_expanded_scenarios_have_the_stated_moments(spark):
    params = _params(spark, [(1, "manual", 1, 1.0, 2.0), (1, "manual", 2, -0.5, 3.0)])
    n = 2000
    table = scenarios.expand_scenarios(params, n, 5)
    assert table.count() == 2 * n
    stats = table.select("player_id", F.explode("round_scores").alias("x")).groupBy("player_id").agg(
        F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).toPandas().set_index("player_id")
    for pid, mu, sigma in ((1, 1.0, 2.0), (2, -0.5, 3.0)):
        s = math.sqrt(1.44 + sigma**2)
        assert abs(stats.loc[pid, "m"] + mu) <= 4 * s / math.sqrt(4 * n)
        assert stats.loc[pid, "s"] == pytest.approx(s, rel=0.05)
    again = scenarios.expand_scenarios(params.repartition(4), n, 5)
    assert table.exceptAll(again).count() == 0


def test_expansion_of_few_rows_is_spread_over_the_cluster(spark):
    params = _params(spark, [(1, model, i, 0.1 * i, 2.5) for i in range(20) for model in ("manual", "other")]).coalesce(1)
    table = scenarios.expand_scenarios(params, 1050, 5)
    shares = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 2 * 20 * 1050 and len(shares) > 4 and max(shares) < sum(shares) / 4
    assert table.select("model_type", "trial", "player_id").distinct().count() == sum(shares)
    assert table.agg(F.min("trial"), F.max("trial")).first() == (1, 1050)
    draws = table.groupBy("trial", "player_id").agg(F.count_distinct("round_scores").alias("n"))
    assert draws.where("n > 1").count() == 0


def test_trials_are_drawn_in_pieces_that_fit_a_cache():
    """Speed depends on it: 10,000 trials of a whole field at once are several times slower to sort and count."""
    columns = ["event_id", "model_type", "after_round", "player_id", "trials", *scenarios.COUNTS]
    field = pd.DataFrame({"event_id": 1, "model_type": "manual", "after_round": 0, "player_id": range(120), "mu": 0.0,
                          "sigma": 2.5, "score": 0.0, "made_cut": False, "block": 0})
    run = scenarios._simulate_block_fn(("event_id",), columns, 10_000, 3, DEFAULT)
    run(field.head(3))
    tracemalloc.start()
    try:
        counts = run(field)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.wins.sum() == 10_000 and counts.top10.sum() == 100_000
    assert peak < 3_000_000


def test_tournaments_of_a_task_share_its_draws():
    """Drawing takes half of the time of a single tournament; its counts do not depend on which others share the task."""
    columns = ["event_id", "model_type", "after_round", "player_id", "trials", *scenarios.COUNTS]
    fields = [pd.DataFrame({"event_id": event, "model_type": "manual", "after_round": 0, "player_id": range(size),
                            "mu": [0.02 * i for i in range(size)], "sigma": 2.5, "score": 0.0, "made_cut": False, "block": 0})
              for event, size in ((1, 60), (2, 60), (3, 9))]
    run = scenarios._simulate_block_fn(("event_id",), columns, 2_100, 3, DEFAULT)
    alone = pd.concat([run(field) for field in fields], ignore_index=True)
    pd.testing.assert_frame_equal(run(pd.concat(fields)), alone)
    assert (alone.groupby("event_id").wins.sum() == 2_100).all()
    same = ["player_id", *scenarios.COUNTS]
    assert alone[alone.event_id == 1][same].to_numpy().tolist() == alone[alone.event_id == 2][same].to_numpy().tolist()


def test_memory_bound_changes_no_probability(spark):
    """A field is simulated a few trials at a time when it is large; the draws stay the same."""
    from fairway.config import Config, ForecastParams

    rows = [(1, "manual", i, 1.2 - 0.03 * i, 2.6) for i in range(61)]
    rows += [(2, model, i, 0.1 * (i % 4), 3.0) for i in range(9) for model in ("manual", "other")]
    params = _params(spark, rows)
    names = params.select("event_id", "player_id", F.lit("x").alias("player_name"))
    results = []
    for cells in (8, 1000, 10_000_000):
        cfg = Config(forecast=ForecastParams(cells_per_task=cells, block_trials=700))
        results.append(sorted(map(tuple, scenarios.simulate_outcomes(params, names, 1500, 21, cfg).collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 79


def test_standardisation_matches_numpy(spark, sf001):
    lake = Lakehouse(spark, sf001)
    feats = list(DEFAULT.ridge.features)
    rows = complete_rows(lake.training).toPandas()
    stats = ridge.standardize_features(lake.solutions).toPandas().set_index(["event_id", "feature"])
    for event_id, grp in rows.groupby("event_id"):
        for f in feats:
            x = grp[f].to_numpy(float)
            scale = x.std() if not np.isclose(x.std(), 0.0, atol=1e-12) else 1.0
            assert stats.loc[(event_id, f), "mean"] == pytest.approx(x.mean(), rel=1e-9, abs=1e-9)
            assert stats.loc[(event_id, f), "scale"] == pytest.approx(scale, rel=1e-7, abs=1e-9)
