"""Ratings of all players from all rounds at once, corrected for how hard each round was and how strong its field.

A score is expected to be the round's difficulty minus the player's rating.  Ratings and difficulties together
minimise the squared errors plus a penalty on the ratings.  For given ratings the best difficulty of a round is the
mean of its scores plus ratings, which leaves linear equations for the ratings.  They are solved by conjugate
gradients: each step is two joins and two grouped means over the rounds, so neither players nor rounds are gathered
in one place.  The joins are merge joins: a broadcast in every step would pass all players and rounds through the
driver and pile up in its memory until the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.operators.history import usable_rounds
from fairway.session import cut_lineage

ROUND = ("event_id", "season", "round_num")


class NotSettledError(RuntimeError):
    """The ratings were still moving by more than the allowed error after the last step."""


def shared_fields(scores: DataFrame, ways: DataFrame) -> DataFrame:
    """For every player, the sum over the player's rounds of the mean ``way`` in that round's field."""
    field = scores.join(ways.hint("merge"), "player_id").groupBy("round").agg(F.avg("way").alias("field"))
    return scores.join(field.hint("merge"), "round").groupBy("player_id").agg(F.sum("field").alias("shared"))


def adjusted_ratings(rounds: DataFrame, penalty: float = 10.0, error: float = 1e-7, most_steps: int = 300,
                     cfg: Config = DEFAULT) -> DataFrame:
    """Rating in strokes per round (higher is better) and number of rounds of every player.

    ``error`` bounds the distance of the ratings from the exact solution: the equations are at least as steep as
    ``penalty``, so what is left unsolved divided by it is no less than that distance.
    """
    scores = cut_lineage(usable_rounds(rounds, "round_score", cfg).select("player_id", F.struct(*ROUND).alias("round"), "round_score"))
    means = scores.groupBy("round").agg(F.avg("round_score").alias("mean"))
    start = scores.join(means.hint("merge"), "round").groupBy("player_id").agg(
        F.count("*").alias("rounds"), F.sum(F.col("mean") - F.col("round_score")).alias("left"))
    steep = F.col("rounds") + F.lit(float(penalty))
    state = start.select("player_id", "rounds", F.lit(0.0).alias("rating"), "left", (F.col("left") / steep).alias("way"))

    for _ in range(most_steps):
        shared = shared_fields(scores, state.select("player_id", "way"))
        state = cut_lineage(state.join(shared.hint("merge"), "player_id").withColumn("slope", steep * F.col("way") - F.col("shared")).drop("shared"))
        left, slope = F.col("left"), F.col("slope")
        unsolved, along, now, both, ahead = state.agg(
            F.sum(left * left), F.sum(F.col("way") * slope), F.sum(left * left / steep), F.sum(left * slope / steep), F.sum(slope * slope / steep)).first()
        if unsolved is None or unsolved**0.5 <= error * penalty:
            return state.select("player_id", "rating", "rounds")
        step = now / along
        turn = max(0.0, now - 2 * step * both + step * step * ahead) / now
        rest = left - step * slope
        state = state.select("player_id", "rounds", (F.col("rating") + step * F.col("way")).alias("rating"), rest.alias("left"),
                             (rest / steep + turn * F.col("way")).alias("way"))
    raise NotSettledError(f"ratings not within {error} strokes after {most_steps} steps")


def round_difficulty(rounds: DataFrame, ratings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Expected score of a player with rating 0 in every round."""
    scores = usable_rounds(rounds, "round_score", cfg).join(ratings.select("player_id", "rating"), "player_id")
    return scores.groupBy(*ROUND).agg(F.avg(F.col("round_score") + F.col("rating")).alias("difficulty"))
