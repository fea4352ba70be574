"""Feature drift by hand, and tuned ensemble weights against a plain computation over made-up editions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from fairway.config import DEFAULT
from fairway.operators import evaluation, features

PAIRS = DEFAULT.ridge.serving_columns


def test_drift_of_a_feature(spark):
    def table(rows, columns):
        schema = "event_id long, " + ", ".join(f"{c} double" for c in columns)
        return spark.createDataFrame([(event, value, *[1.0] * 6, None) for event, value in rows], schema)

    trained = table([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (1, None), (2, 1.0)], [f for f, _ in PAIRS])
    serving = table([(1, 3.0), (1, 4.0 + 1e-12), (3, 1.0)], [c for _, c in PAIRS])
    rows = {(r.event_id, r.feature): tuple(r)[2:] for r in features.feature_drift(trained, serving).collect()}
    assert {event for event, _ in rows} == {1} and len(rows) == 8
    assert rows[1, PAIRS[0][0]] == (5, 2, pytest.approx(0.2), 0.0, 2.5, pytest.approx(3.5), 0.5)
    assert rows[1, PAIRS[1][0]] == (5, 2, 0.0, 0.0, 1.0, 1.0, 0.0)
    assert rows[1, PAIRS[7][0]] == (5, 2, 1.0, 1.0, None, None, None)


def test_tuned_weights_match_a_plain_computation(spark):
    pick, signals, standings = random.Random(3), [], []
    for event, season, n in ((1, 2021, 12), (1, 2022, 9), (1, 2023, 7), (1, 2024, 4), (2, 2021, 8), (3, 2021, 6), (3, 2022, 6)):
        for p in range(n):
            standings.append((event, season, p, p + 1))
            flat = (event, season) == (3, 2022)
            signals.append((event, season, "manual", p, 1.0 if flat else round(pick.gauss(-p / 9, 1), 1)))
            signals.append((event, season, "regression", p, 1.0 if flat else round(pick.gauss(-p / 5, 1), 1)))
        signals.append((event, season, "manual", 99, 5.0))
    found = evaluation.tune_ensemble_weight(
        spark.createDataFrame(signals, "event_id long, season int, model_type string, player_id long, signal double"),
        spark.createDataFrame(standings, "event_id long, season int, player_id long, actual_rank int")).collect()

    frame = pd.DataFrame(signals, columns=["e", "s", "m", "p", "x"]).pivot_table(index=["e", "s", "p"], columns="m", values="x").dropna().reset_index()
    corr = {}
    for (e, s), some in frame.groupby(["e", "s"]):
        if len(some) >= 5:
            for i in range(11):
                blend = (i / 10 * some.regression + (1 - i / 10) * some.manual).round(9)
                a, b = (-blend).rank(), some.p.rank()
                corr[e, s, i] = 0.0 if a.nunique() == 1 else np.corrcoef(a, b)[0, 1]
    expected = {}
    for e, s in {key[:2] for key in corr}:
        others = [t for f, t in {key[:2] for key in corr} if f == e and t != s]
        if others:
            means = [np.mean([corr[e, t, i] for t in others]) for i in range(11)]
            best = min((i for i in range(11) if means[i] >= max(means) - 1e-9), key=lambda i: (abs(i - 5), i))
            expected[e, s] = pytest.approx((best / 10, *[corr[e, s, i] for i in (best, 5, 0, 10)]))
    assert {(r.event_id, r.season): tuple(r)[3:] for r in found} == expected
    assert {key[0] for key in expected} == {1, 3}
