"""Back-test metrics against a brute-force pandas computation over the same inputs (sf0.01)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from fairway.operators import evaluation
from fairway.operators.evaluation import backtest_calendar
from fairway.plans.context import Lakehouse


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    lake = Lakehouse(spark, sf001)
    return lake, lake.prediction_ranks.toPandas(), lake.standings.toPandas()


def test_prediction_ranks_truncate_average_ranks(inputs):
    _, ranks, _ = inputs
    expected = ranks.groupby(["event_id", "season", "model_type"])["signal"].rank(method="average", ascending=False)
    assert (np.floor(expected).astype(int).to_numpy() == ranks["pred_rank"].to_numpy()).all()


def _brute_force(ranks: pd.DataFrame, standings: pd.DataFrame) -> pd.DataFrame:
    calendar = pd.DataFrame(backtest_calendar(), columns=["model_type", "season"])
    editions = standings[["event_id", "season"]].drop_duplicates().merge(calendar, on="season")
    rows = []
    for ed in editions.itertuples():
        pred = ranks[(ranks.event_id == ed.event_id) & (ranks.season == ed.season) & (ranks.model_type == ed.model_type)]
        act = standings[(standings.event_id == ed.event_id) & (standings.season == ed.season)]
        aligned = pred.merge(act[["player_id", "actual_rank"]], on="player_id")
        n = len(aligned)
        spearman = precision = winner = None
        if n >= 5:
            a = aligned["pred_rank"].rank(method="average").to_numpy()
            b = aligned["actual_rank"].rank(method="average").to_numpy()
            if a.std() > 0 and b.std() > 0:
                spearman = float(np.corrcoef(a, b)[0, 1])
            top = aligned.sort_values(["pred_rank", "player_id"]).head(10)
            precision = int((top["actual_rank"] <= 10).sum()) / 10
            w = aligned[aligned.actual_rank == 1]
            winner = int(w["pred_rank"].iloc[0]) if len(w) else None
        rows.append((ed.event_id, ed.season, ed.model_type, spearman, precision, winner, n))
    return pd.DataFrame(rows, columns=["event_id", "season", "model_type", "spearman_corr", "top10_precision",
                                       "winner_rank", "n_players"])


def _same(x, y) -> bool:
    nx = x is None or (isinstance(x, float) and math.isnan(x))
    ny = y is None or (isinstance(y, float) and math.isnan(y))
    if nx or ny:
        return nx and ny
    return abs(float(x) - float(y)) <= 1e-9


def test_run_backtest_matches_brute_force(inputs):
    lake, ranks, standings = inputs
    mine = lake.backtest.toPandas().set_index(["event_id", "season", "model_type"]).sort_index()
    expected = _brute_force(ranks, standings).set_index(["event_id", "season", "model_type"]).sort_index()
    assert list(mine.index) == list(expected.index)
    for col in ("spearman_corr", "top10_precision", "winner_rank", "n_players"):
        for key in expected.index:
            assert _same(mine.loc[key, col], expected.loc[key, col]), (key, col, mine.loc[key, col], expected.loc[key, col])


def test_overlap_rows_give_the_precision(inputs):
    lake, _, _ = inputs
    overlap = evaluation.top10_overlap(lake.prediction_ranks, lake.standings).toPandas()
    counts = overlap.groupby(["event_id", "season", "model_type"]).size() / 10
    bt = lake.backtest.toPandas()
    enough = bt[bt.n_players >= 5].set_index(["event_id", "season", "model_type"])
    for key, row in enough.iterrows():
        assert row.top10_precision == pytest.approx(counts.get(key, 0.0))


def test_summary_pivot_and_report(inputs):
    lake, _, _ = inputs
    bt = lake.backtest.toPandas()
    summary = evaluation.backtest_summary(lake.backtest).toPandas().set_index(["event_id", "model_type"])
    for key, grp in bt.groupby(["event_id", "model_type"]):
        row = summary.loc[key]
        assert row.years == len(grp)
        s = grp.spearman_corr.dropna()
        if len(s):
            assert row.avg_spearman == pytest.approx(round(s.mean() + 0.0, 3), abs=1.5e-3)
            assert row.worst_year == pytest.approx(round(s.min(), 3), abs=1e-12)
    pivot = evaluation.metric_pivot(lake.backtest).toPandas()
    assert pivot.season.isna().sum() == bt.event_id.nunique()
    report = evaluation.backtest_report(lake.backtest).toPandas()
    for _, grp in report.groupby("event_id"):
        assert sorted(grp.report_order) == list(range(1, len(grp) + 1))
        ordered = grp.sort_values("report_order")
        assert list(ordered.season) == sorted(ordered.season)
