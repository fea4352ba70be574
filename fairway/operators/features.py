"""Entrant features for upcoming editions and the regression training set.

Joins are equi-joins on player or (event, player).  Which side is broadcast
is left to adaptive execution, which converts a join only when the measured
side is under the broadcast threshold; all of these tables grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.functions.ranking import ordinal, with_running_totals
from fairway.operators import history

ENTRANT = ("event_id", "player_id")


def _zero(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0.0))


def _nan_zero(c: str) -> Column:
    """NULL or NaN counts as 0."""
    return F.when(F.isnan(F.col(c)) | F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c))


def driving_profile(rounds: DataFrame, approach: DataFrame, field: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per entrant: mean driving distance at the event, gap to the event baseline, long approach."""
    means = history.driving_means(rounds, cfg)
    baseline = history.event_distance_baseline(means, cfg)
    entrants = field.select(*ENTRANT).distinct()
    joined = (
        entrants.join(means, list(ENTRANT), "left")
        .join(baseline, "event_id", "left")
        .join(approach.select("player_id", "sg_over_200_fw"), "player_id", "left")
    )
    return joined.select(
        *ENTRANT,
        "venue_driving_dist",
        F.coalesce(F.col("dist_data_rounds"), F.lit(0)).cast("long").alias("dist_data_rounds"),
        _zero(F.col("venue_driving_dist") - F.col("event_baseline")).alias("driving_dist_vs_avg"),
        _zero("sg_over_200_fw").alias("long_approach_sg"),
    )


def momentum(field: DataFrame, skills: DataFrame, decompositions: DataFrame, trend: DataFrame,
             cfg: Config = DEFAULT) -> DataFrame:
    """Weighted vendor timing adjustment plus the player's trend, for rated entrants."""
    p = cfg.features
    entrants = field.select(*ENTRANT).distinct().join(skills.select("player_id"), "player_id", "left_semi")
    timing = decompositions.select(*ENTRANT, "timing_adjustment").dropDuplicates(list(ENTRANT))
    joined = entrants.join(timing, list(ENTRANT), "left").join(trend.select(*ENTRANT, "trend"), list(ENTRANT), "left")
    return joined.select(
        *ENTRANT,
        (F.lit(p.momentum_timing_weight) * _nan_zero("timing_adjustment")
         + F.lit(p.momentum_trend_weight) * _nan_zero("trend")).alias("momentum_delta"),
    )


def fit_expression(cfg: Config = DEFAULT, yards_factor: float | None = None,
                   gap: str = "driving_dist_vs_avg", long: str = "long_approach_sg") -> Column:
    """The seven-term course-fit sum; every NULL or NaN input counts as 0."""
    w = cfg.fit
    factor = w.yards_to_strokes if yards_factor is None else yards_factor
    return (
        F.lit(w.sg_app) * _nan_zero("sg_app")
        + F.lit(w.sg_putt) * _nan_zero("sg_putt")
        + F.lit(w.sg_ott) * _nan_zero("sg_ott")
        + F.lit(w.sg_arg) * _nan_zero("sg_arg")
        + F.lit(w.driving_dist_vs_avg * factor) * _nan_zero(gap)
        + F.lit(w.long_approach_sg) * _nan_zero(long)
        + F.lit(w.driving_acc) * _nan_zero("driving_acc")
    )


def fit_score(field: DataFrame, skills: DataFrame, profile: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Course-fit score per entrant with a skill snapshot."""
    entrants = field.select(*ENTRANT).distinct()
    rated = entrants.join(skills, "player_id", "inner")
    joined = rated.join(profile.select(*ENTRANT, "driving_dist_vs_avg", "long_approach_sg"), list(ENTRANT), "left")
    return joined.select(*ENTRANT, "player_name", fit_expression(cfg).alias("fit_score"))


def manual_mu(cfg: Config = DEFAULT) -> Column:
    """Weighted sum of overall rating, event history, fit and momentum, NULLs as 0."""
    m = cfg.manual
    return (
        F.lit(m.overall) * _zero("sg_overall_rolling")
        + F.lit(m.venue_history) * _zero("venue_sg_total")
        + F.lit(m.fit) * _zero("fit_score")
        + F.lit(m.momentum) * _zero("momentum_delta")
    )


ENTRANT_FEATURE_COLUMNS = (
    "event_id", "player_id", "player_name", "country", "is_amateur", "vendor_rank", "owgr_rank",
    "sg_overall_rolling", "overall_skill", "sg_app", "sg_putt", "sg_ott", "sg_arg",
    "venue_sg_total", "venue_sg_ott", "venue_sg_app", "venue_sg_arg", "venue_sg_putt",
    "venue_rounds_played", "venue_seasons_played", "fit_score", "momentum_delta",
    "player_sigma", "sigma_rounds_available", "venue_driving_dist", "driving_dist_vs_avg",
    "long_approach_sg", "dist_data_rounds", "sg_overall_is_null", "recent_starts", "venue_mu",
)


def entrant_features(field: DataFrame, rankings: DataFrame, skills: DataFrame, career: DataFrame,
                     volatility: DataFrame, profile: DataFrame, fit: DataFrame, mom: DataFrame,
                     cfg: Config = DEFAULT) -> DataFrame:
    """One feature row per entrant, with the defaults used when a source has no row."""
    p = cfg.features
    ranks = rankings.select("player_id", F.col("sg_overall_rolling").alias("_r"), F.lit(True).alias("_rated"))
    sk = skills.select("player_id", "sg_app", "sg_putt", "sg_ott", "sg_arg")
    joined = (
        field.select("event_id", "player_id", "player_name", "country", "is_amateur", "vendor_rank", "owgr_rank")
        .join(ranks, "player_id", "left")
        .join(sk, "player_id", "left")
        .join(career, list(ENTRANT), "left")
        .join(volatility, list(ENTRANT), "left")
        .join(profile, list(ENTRANT), "left")
        .join(fit.select(*ENTRANT, "fit_score"), list(ENTRANT), "left")
        .join(mom, list(ENTRANT), "left")
    )
    unrated = F.col("_r").isNull()
    out = joined.select(
        "event_id", "player_id", "player_name", "country", "is_amateur", "vendor_rank", "owgr_rank",
        F.when(F.col("_rated"), _zero("_r")).alias("sg_overall_rolling"),
        _zero("_r").alias("overall_skill"),
        *[_zero(c).alias(c) for c in ("sg_app", "sg_putt", "sg_ott", "sg_arg")],
        "venue_sg_total", "venue_sg_ott", "venue_sg_app", "venue_sg_arg", "venue_sg_putt",
        F.coalesce(F.col("rounds_played"), F.lit(0)).cast("long").alias("venue_rounds_played"),
        F.coalesce(F.col("seasons_played"), F.lit(0)).cast("long").alias("venue_seasons_played"),
        "fit_score", "momentum_delta",
        F.coalesce(F.col("player_sigma"), F.lit(p.volatility_default)).alias("player_sigma"),
        F.coalesce(F.col("rounds_available"), F.lit(0)).cast("long").alias("sigma_rounds_available"),
        "venue_driving_dist",
        _zero("driving_dist_vs_avg").alias("driving_dist_vs_avg"),
        _zero("long_approach_sg").alias("long_approach_sg"),
        F.coalesce(F.col("dist_data_rounds"), F.lit(0)).cast("long").alias("dist_data_rounds"),
        unrated.alias("sg_overall_is_null"),
        F.when(unrated, F.lit(p.unrated_recent_starts)).otherwise(F.lit(p.rated_recent_starts))
        .cast("int").alias("recent_starts"),
    )
    return out.withColumn("venue_mu", manual_mu(cfg)).select(*ENTRANT_FEATURE_COLUMNS)


TRAINING_COLUMNS = (
    "event_id", "player_id", "season", "player_name", "sg_total",
    "sg_approach", "sg_putting", "sg_off_tee", "sg_around_green",
    "prior_venue_sg", "prior_appearances", "driving_dist_vs_avg", "long_approach_sg",
)


def training_set(means: DataFrame, prior: DataFrame, prior_dist: DataFrame, baseline: DataFrame,
                 skills: DataFrame, approach: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Regression rows per (event, player, season) from the training start season on.

    Earlier seasons feed the prior columns only; the season filter is applied
    after the history is computed.
    """
    app = history.APPEARANCE
    rows = means.where(F.col("season") >= cfg.seasons.training_from)
    sk = skills.select(
        "player_id",
        F.col("sg_app").alias("sg_approach"), F.col("sg_putt").alias("sg_putting"),
        F.col("sg_ott").alias("sg_off_tee"), F.col("sg_arg").alias("sg_around_green"),
    )
    joined = (
        rows.join(prior, list(app), "left")
        .join(prior_dist.select(*app, "prior_dist_mean"), list(app), "left")
        .join(baseline.select("event_id", "season", "field_avg_dist"), ["event_id", "season"], "left")
        .join(sk, "player_id", "left")
        .join(approach.select("player_id", "sg_over_200_fw"), "player_id", "left")
    )
    return joined.select(
        "event_id", "player_id", "season", "player_name",
        F.col("sg_mean").alias("sg_total"),
        "sg_approach", "sg_putting", "sg_off_tee", "sg_around_green",
        _zero("prior_venue_sg").alias("prior_venue_sg"),
        F.coalesce(F.col("prior_appearances"), F.lit(0)).cast("long").alias("prior_appearances"),
        _zero(F.col("prior_dist_mean") - F.col("field_avg_dist")).alias("driving_dist_vs_avg"),
        _zero("sg_over_200_fw").alias("long_approach_sg"),
    )


def complete_rows(training: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Training rows with no NULL among the target, the season and the features."""
    cols = [cfg.ridge.target, "season", *cfg.ridge.features]
    return training.dropna(subset=cols)


def season_distribution(training: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rows and complete rows per (event, season), and the event's number of seasons."""
    cols = [cfg.ridge.target, *cfg.ridge.features]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    per_season = training.groupBy("event_id", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete).alias("n_complete"),
    )
    seasons = per_season.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_seasons"))
    return per_season.join(seasons, "event_id").select("event_id", "season", "n_rows", "n_complete", "n_seasons")


def top_entrants(features: DataFrame, k: int = 10) -> DataFrame:
    """The k best entrants of each event by manual expected score, ties by player id.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only k rows per event and partition travel.
    """
    ranked = features.withColumn(
        "position", ordinal("event_id", F.col("venue_mu").desc_nulls_last(), F.col("player_id").asc())
    )
    return ranked.where(F.col("position") <= k).select(
        "event_id", "position", "player_id", "player_name", "venue_mu", "player_sigma"
    )


def score_contributions(features: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The four weighted components of the manual expected score, before any discount."""
    m = cfg.manual
    parts = F.array(
        *[
            F.struct(F.lit(name).alias("component"), F.lit(weight).alias("weight"), F.col(col).alias("value"))
            for name, weight, col in (
                ("overall", m.overall, "sg_overall_rolling"),
                ("venue_history", m.venue_history, "venue_sg_total"),
                ("fit", m.fit, "fit_score"),
                ("momentum", m.momentum, "momentum_delta"),
            )
        ]
    )
    return features.select("event_id", "player_id", F.inline(parts)).withColumn(
        "contribution", F.col("weight") * F.col("value")
    )


def feature_drift(training: DataFrame, entrants: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """How far the model features of current entrants are from those the regression was trained on, per event.

    ``distance`` is the largest gap between the two cumulative distributions: 0 for equal ones, 1 for ranges that do
    not overlap.  Only distinct values with their counts are sorted, over all tasks.
    """
    def cells(df: DataFrame, columns: list[tuple[str, str]], trained: bool) -> DataFrame:
        values = [F.struct(F.lit(feature).alias("feature"), F.col(column).cast("double").alias("value")) for feature, column in columns]
        return df.select("event_id", F.explode(F.array(*values)).alias("cell")).select("event_id", "cell.*", F.lit(trained).alias("trained"))

    pairs = cfg.ridge.serving_columns
    both = cells(training, [(f, f) for f, _ in pairs], True).union(cells(entrants, list(pairs), False))
    trained, key = F.col("trained"), ["event_id", "feature"]
    sides = {"train": trained, "serve": ~trained}
    summary = both.groupBy(*key).agg(
        *[F.count_if(side).alias(f"{name}_rows") for name, side in sides.items()],
        *[F.count_if(side & F.col("value").isNotNull()).alias(f"{name}_known") for name, side in sides.items()],
        *[F.avg(F.when(side, F.col("value"))).alias(f"{name}_mean") for name, side in sides.items()],
    ).where("train_rows > 0 AND serve_rows > 0")
    distinct = both.where("value IS NOT NULL").groupBy(*key, F.round("value", 9).alias("value")).agg(
        *[F.count_if(side).alias(name) for name, side in sides.items()])
    up_to = with_running_totals(distinct, key, "value", {"train_up_to": "train", "serve_up_to": "serve"}).join(summary, key)
    gap = F.abs(F.col("train_up_to") / F.nullif("train_known", F.lit(0)) - F.col("serve_up_to") / F.nullif("serve_known", F.lit(0)))
    distance = up_to.groupBy(*key).agg(F.max(gap).alias("distance"))
    return summary.join(distance, key, "left").select(
        *key, "train_rows", "serve_rows", *[(1 - F.col(f"{n}_known") / F.col(f"{n}_rows")).alias(f"{n}_missing") for n in sides],
        "train_mean", "serve_mean", "distance")
