"""Ratings over all events against a direct solution of the same least-squares problem, on made-up scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fairway.operators import ratings

ROUNDS = "event_id long, season int, round_num int, player_id long, round_score double"


def scores(shift: float = 0.0) -> list[tuple]:
    pick, rows = random.Random(9), []
    for event in range(6):
        for season in (2019, 2020, 2021):
            # Fields overlap only in part, and events 4 and 5 share no player with the others.
            players = pick.sample(range(30), 12) if event < 4 else pick.sample(range(40, 50), 6)
            for n in (1, 2, 3):
                rows += [(event, season, n, p, 70.0 + event + n - p / 10 + pick.gauss(0, 2) + shift * (event == n == 1)) for p in players]
    return [*rows, (0, 2019, 1, 99, None)]


def test_ratings_solve_the_penalised_least_squares(spark):
    rows = [r for r in scores() if r[1] != 2020 and r[4] is not None]
    players, rounds = sorted({r[3] for r in rows}), sorted({r[:3] for r in rows})
    system = np.zeros((len(rows) + len(players), len(players) + len(rounds)))
    for i, r in enumerate(rows):
        system[i, players.index(r[3])], system[i, len(players) + rounds.index(r[:3])] = -1, 1
    system[len(rows) :, : len(players)] = np.eye(len(players)) * 10**0.5
    solved = np.linalg.lstsq(system, np.array([r[4] for r in rows] + [0.0] * len(players)), rcond=None)[0]
    table = spark.createDataFrame(scores(), ROUNDS)
    found = ratings.adjusted_ratings(table)
    assert {r.player_id: (r.rating, r.rounds) for r in found.collect()} == {
        p: (pytest.approx(solved[i], abs=1e-6), sum(r[3] == p for r in rows)) for i, p in enumerate(players)}
    hard = {tuple(r)[:3]: r.difficulty for r in ratings.round_difficulty(table, found).collect()}
    assert hard == {key: pytest.approx(solved[len(players) + i], abs=1e-6) for i, key in enumerate(rounds)}
    moved = {r.player_id: r.rating for r in ratings.adjusted_ratings(spark.createDataFrame(scores(5.0), ROUNDS)).collect()}
    assert moved == {p: pytest.approx(solved[i], abs=1e-6) for i, p in enumerate(players)}


def test_unsettled_ratings_are_an_error(spark):
    with pytest.raises(ratings.NotSettledError):
        ratings.adjusted_ratings(spark.createDataFrame(scores(), ROUNDS), most_steps=2)
    assert ratings.adjusted_ratings(spark.createDataFrame([], ROUNDS)).count() == 0


def test_no_step_passes_players_or_rounds_through_the_driver(spark):
    played = spark.sql("SELECT id % 7 AS player_id, struct(id % 5 AS event_id) AS round FROM range(70)")
    ways = spark.sql("SELECT id AS player_id, double(id) AS way FROM range(7)")
    shared = ratings.shared_fields(played, ways)
    assert {r.player_id: r.shared for r in shared.collect()} == {p: pytest.approx(30.0) for p in range(7)}
    assert "Broadcast" not in shared._jdf.queryExecution().toString()
