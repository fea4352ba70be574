"""Per-player history at each event, built from staged rounds.

Every aggregate groups by (event, player) or (event, player, season), so the
round-level fact table is reduced with map-side partial aggregation before
any shuffle; "earlier seasons" use ordered windows over those small per-season
rows instead of an inequality self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.functions.parsing import lenient_double
from fairway.operators.staging import played_round_count

PLAYER_AT_EVENT = ("event_id", "player_id")
APPEARANCE = ("event_id", "player_id", "season")


def usable_rounds(rounds: DataFrame, measure: str = "sg_total", cfg: Config = DEFAULT) -> DataFrame:
    """Rounds outside the anomalous seasons with a non-NULL measure."""
    return rounds.where(~F.col("season").isin(list(cfg.seasons.anomalous)) & F.col(measure).isNotNull())


def participants(rounds: DataFrame) -> DataFrame:
    """Distinct (event, season, player) appearances with their number of staged rounds."""
    return rounds.groupBy("event_id", "season", "player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("rounds_recorded"),
    )


def season_means(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean strokes gained per player and edition over usable rounds."""
    return (
        usable_rounds(rounds, cfg=cfg)
        .groupBy(*APPEARANCE)
        .agg(
            F.max("player_name").alias("player_name"),
            F.avg("sg_total").alias("sg_mean"),
            F.count(F.lit(1)).alias("n_rounds"),
        )
        .select("event_id", "player_id", "season", "player_name", "sg_mean", "n_rounds")
    )


def venue_career_history(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Recency-weighted mean strokes gained per player at each event.

    Each component's denominator counts only rounds where that component is
    present, so components missing before a season do not dilute it.
    """
    s = cfg.seasons
    w = F.when(F.col("season") >= s.recent_weight_from, F.lit(s.recent_weight)).otherwise(F.lit(1.0))
    usable = usable_rounds(rounds, cfg=cfg).withColumn("_w", w)

    def weighted(c: str) -> Column:
        return F.sum(F.col(c) * F.col("_w")) / F.sum(F.when(F.col(c).isNotNull(), F.col("_w")))

    return usable.groupBy(*PLAYER_AT_EVENT).agg(
        weighted("sg_total").alias("venue_sg_total"),
        weighted("sg_ott").alias("venue_sg_ott"),
        weighted("sg_app").alias("venue_sg_app"),
        weighted("sg_arg").alias("venue_sg_arg"),
        weighted("sg_putt").alias("venue_sg_putt"),
        F.count(F.lit(1)).alias("rounds_played"),
        F.countDistinct("season").alias("seasons_played"),
    )


def player_volatility(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Sample deviation of round scores per player at each event, all seasons included.

    Below the minimum number of rounds the default deviation is used.
    """
    p = cfg.features
    scored = rounds.where(F.col("round_score").isNotNull())
    agg = scored.groupBy(*PLAYER_AT_EVENT).agg(
        F.count(F.lit(1)).alias("rounds_available"),
        F.stddev_samp("round_score").alias("_sd"),
    )
    return agg.select(
        *PLAYER_AT_EVENT,
        F.when(F.col("rounds_available") >= p.volatility_min_rounds, F.col("_sd"))
        .otherwise(F.lit(p.volatility_default))
        .alias("player_sigma"),
        "rounds_available",
    )


def earlier_volatility(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``player_volatility`` as it stood before each appearance: over strictly earlier seasons at the event."""
    p = cfg.features
    earlier = Window.partitionBy(*PLAYER_AT_EVENT).orderBy("season").rangeBetween(Window.unboundedPreceding, -1)
    known = rounds.select(
        *APPEARANCE, F.count("round_score").over(earlier).alias("_n"), F.stddev_samp("round_score").over(earlier).alias("_sd")
    )
    return known.groupBy(*APPEARANCE).agg(
        F.max(F.when(F.col("_n") >= p.volatility_min_rounds, F.col("_sd")).otherwise(F.lit(p.volatility_default)))
        .alias("player_sigma")
    )


def prior_round_mean(targets: DataFrame, rounds: DataFrame, measure: str) -> DataFrame:
    """For each target (event, player, season): sum and count of ``measure`` in earlier seasons.

    Rounds are first reduced to one row per (event, player, season); the
    targets are merged in, and a running sum over earlier rows of the same
    (event, player) gives the history.  Work is linear in the data, unlike a
    join on ``season < target season``.  Data of the target season or later
    never reaches a target's value.
    """
    per_season = rounds.groupBy(*APPEARANCE).agg(
        F.sum(measure).alias("_s"), F.count(F.col(measure)).alias("_c")
    )
    marked = targets.select(*APPEARANCE).distinct().withColumn("_target", F.lit(True))
    merged = per_season.join(marked, list(APPEARANCE), "full_outer")
    w = Window.partitionBy(*PLAYER_AT_EVENT).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    history = merged.select(
        *APPEARANCE,
        "_target",
        F.coalesce(F.sum("_s").over(w), F.lit(0.0)).alias("prior_sum"),
        F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("prior_count"),
    )
    return history.where(F.col("_target")).drop("_target")


def distance_rounds(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rounds outside the anomalous seasons that carry a driving distance."""
    return usable_rounds(rounds, measure="driving_dist", cfg=cfg)


def prior_period_mean(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean driving distance at the event over the player's strictly earlier seasons."""
    targets = usable_rounds(rounds, cfg=cfg)
    hist = prior_round_mean(targets, distance_rounds(rounds, cfg), "driving_dist")
    return hist.where(F.col("prior_count") >= 1).select(
        *APPEARANCE,
        (F.col("prior_sum") / F.col("prior_count")).alias("prior_dist_mean"),
        F.col("prior_count").cast("long").alias("prior_dist_rounds"),
    )


def distance_baseline_by_season(prior: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Field baseline of prior driving distance per event and season over qualified players."""
    n = cfg.features.baseline_min_rounds
    qualified = F.col("prior_dist_rounds") >= n
    return prior.groupBy("event_id", "season").agg(
        F.avg(F.when(qualified, F.col("prior_dist_mean"))).alias("field_avg_dist"),
        F.count_if(qualified).alias("qualified_players"),
    )


def expanding_prior(means: DataFrame) -> DataFrame:
    """Mean of the player's earlier season means at the event and the number of them."""
    w = Window.partitionBy(*PLAYER_AT_EVENT).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    return means.select(
        *APPEARANCE,
        F.coalesce(F.avg("sg_mean").over(w), F.lit(0.0)).alias("prior_venue_sg"),
        F.count("sg_mean").over(w).cast("long").alias("prior_appearances"),
    )


def period_trend(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Recent-minus-earlier mean strokes gained, clamped; 0 unless both periods exist."""
    split = cfg.seasons.trend_split
    cap = cfg.features.trend_cap
    agg = usable_rounds(rounds, cfg=cfg).groupBy(*PLAYER_AT_EVENT).agg(
        F.avg(F.when(F.col("season") >= split, F.col("sg_total"))).alias("recent_mean"),
        F.avg(F.when(F.col("season") < split, F.col("sg_total"))).alias("prior_mean"),
    )
    both = F.col("recent_mean").isNotNull() & F.col("prior_mean").isNotNull()
    clamped = F.greatest(F.lit(-cap), F.least(F.lit(cap), F.col("recent_mean") - F.col("prior_mean")))
    return agg.withColumn("trend", F.when(both, clamped).otherwise(F.lit(0.0)))


def driving_means(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean driving distance and number of distance rounds per player at each event."""
    return distance_rounds(rounds, cfg).groupBy(*PLAYER_AT_EVENT).agg(
        F.avg("driving_dist").alias("venue_driving_dist"),
        F.count(F.lit(1)).alias("dist_data_rounds"),
    )


def event_distance_baseline(means: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Unweighted mean of player means per event among players with enough distance rounds."""
    n = cfg.features.baseline_min_rounds
    return means.groupBy("event_id").agg(
        F.avg(F.when(F.col("dist_data_rounds") >= n, F.col("venue_driving_dist"))).alias("event_baseline")
    )


FORM_DAYS = 730


def form_at_start(round_feed: DataFrame, tournaments: DataFrame, cfg: Config = DEFAULT, days: int = FORM_DAYS) -> DataFrame:
    """Mean strokes gained of every entrant of past editions, as it was known when the edition started.

    Only records fetched before the start count, each in its latest version of that time, and of these the rounds of
    editions that started in the ``days`` before.  So every version of a record counts for one span of starts: from its
    fetch or its edition's start until the next version's fetch or the last of the ``days``.  A player's running total,
    to which spans add when they open and from which they are taken when they close, gives the form at every start with
    one sort of the career, which is never compared with itself.
    """
    edition, span = ["event_id", "season"], days * 86_400_000_000
    starts = tournaments.groupBy(*edition).agg(F.unix_micros(F.min("start_ts")).alias("start"))
    entrants = round_feed.select(*edition, "player_id").distinct().join(starts, edition)

    # Decimals add up to the same total in any order, and what is taken away again leaves no trace.
    gained = F.filter(F.array(*[lenient_double(F.col(f"round_{k}.sg_total")) for k in range(1, 5)]), lambda x: x.isNotNull())
    exact = F.transform(gained, lambda x: x.try_cast("decimal(38,12)"))
    total = F.aggregate(exact, F.lit(0).cast("decimal(38,12)"), lambda a, b: (a + b).cast("decimal(38,12)"))
    # The order in which staging chooses among the versions of a record.
    version = F.struct(played_round_count().alias("played"), "player_name", "fin_text")
    records = round_feed.where(~F.col("season").isin(list(cfg.seasons.anomalous)) & F.col("player_id").isNotNull()).join(starts, edition).select(
        *edition, "player_id", "start", F.unix_micros("fetched_at").alias("fetched"), version.alias("version"),
        F.struct(total.alias("sg"), F.size(gained).alias("n")).alias("rounds"),
    )
    versions = records.where("fetched IS NOT NULL").groupBy("player_id", *edition, "start", "fetched").agg(F.max_by("rounds", "version").alias("rounds"))
    replaced = F.lead("fetched").over(Window.partitionBy("player_id", *edition).orderBy("fetched"))
    spans = versions.withColumn("replaced", replaced).select(
        "player_id", "rounds", F.greatest("fetched", "start").alias("opens"), F.least("replaced", F.col("start") + span).alias("closes")
    ).where("opens < closes")
    changes = spans.select("player_id", F.inline(F.array(
        F.struct(F.col("opens").alias("at"), F.col("rounds.sg").alias("sg"), F.col("rounds.n").alias("n")),
        F.struct(F.col("closes").alias("at"), (-F.col("rounds.sg")).alias("sg"), (-F.col("rounds.n")).alias("n")),
    )))
    asked = entrants.withColumnRenamed("start", "at").withColumn("asked", F.lit(True))
    before = Window.partitionBy("player_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    known = asked.unionByName(changes, allowMissingColumns=True).withColumns({"sg": F.sum("sg").over(before), "n": F.sum("n").over(before)})
    rounds_known = F.coalesce("n", F.lit(0)).cast("long")
    return known.where("asked").select(
        *edition, "player_id", F.when(rounds_known > 0, F.col("sg").cast("double") / F.col("n")).alias("form"), rounds_known.alias("rounds_known"))
