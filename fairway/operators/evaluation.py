"""Back-testing the rankings of past editions against real results.

One grouped plan scores every event, season and model at once: signals are
ranked within (event, season, model), inner-joined to the real standings and
reduced to rank correlation, top-10 precision and the winner's predicted rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.functions.parsing import nan_to_null
from fairway.functions.ranking import ordinal, with_average_ranks, with_ordinal, with_truncated_average_rank
from fairway.operators import history

EDITION = ("event_id", "season")
EDITION_MODEL = ("event_id", "season", "model_type")

# Declared schema of the stored back-test table.
BACKTEST_SCHEMA = (
    "event_id bigint, season int, model_type string, spearman_corr double, top10_precision double, "
    "winner_rank int, n_players int, notes string"
)


def actual_standings(rounds: DataFrame) -> DataFrame:
    """Finishing order per edition from summed strokes gained, cut-makers first.

    The finish text is not used, so playoffs are ignored.  Totals are rounded to 9 decimals, so that players with
    equal totals tie whatever the order in which their rounds were added.
    """
    scored = rounds.where(F.col("sg_total").isNotNull())
    agg = scored.groupBy(*EDITION, "player_id").agg(
        F.max("player_name").alias("player_name"),
        F.round(F.sum("sg_total"), 9).alias("total_sg"),
        F.count(F.lit(1)).alias("rounds_played"),
        (F.max("round_num") >= 3).alias("made_cut"),
    )
    ranked = with_ordinal(agg, list(EDITION), [("made_cut", True), ("total_sg", True), ("player_id", False)],
                          "actual_rank")
    return ranked.select("event_id", "season", "player_id", "player_name", "total_sg", "rounds_played", "made_cut", "actual_rank")


def _zero(c: str) -> Column:
    return F.when(F.isnan(F.col(c)) | F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c))


def historical_manual_signal(rounds: DataFrame, training: DataFrame, skill_feed: DataFrame,
                             rating_feed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The manual score for past editions, from current ratings and leakage-safe history.

    From the training start season the players and history come from the
    training set; before it, every participant is scored with a round-level
    prior mean and no driving terms.  The fit proxy has no yards factor and
    the score has no momentum term.
    """
    s = cfg.seasons
    w = cfg.fit
    m = cfg.manual
    early = [y for y in s.manual_backtest if y < s.training_from]
    late = [y for y in s.manual_backtest if y >= s.training_from]
    targets = history.participants(rounds).where(F.col("season").isin(early))
    prior = history.prior_round_mean(targets, history.usable_rounds(rounds, cfg=cfg), "sg_total")
    early_rows = prior.select(
        "event_id", "season", "player_id",
        F.when(F.col("prior_count") > 0, F.col("prior_sum") / F.col("prior_count")).alias("prior"),
        F.lit(0.0).alias("gap"), F.lit(0.0).alias("long"),
    )
    late_rows = training.where(F.col("season").isin(late)).select(
        "event_id", "season", "player_id",
        F.col("prior_venue_sg").alias("prior"),
        F.col("driving_dist_vs_avg").alias("gap"),
        F.col("long_approach_sg").alias("long"),
    )
    rows = early_rows.unionByName(late_rows)
    skills = skill_feed.select("player_id", "sg_app", "sg_putt", "sg_ott", "sg_arg", "driving_acc")
    overall = rating_feed.select("player_id", F.col("skill_estimate").alias("overall"))
    joined = rows.join(skills, "player_id", "left").join(overall, "player_id", "left")
    fit = (
        F.lit(w.sg_app) * _zero("sg_app") + F.lit(w.sg_putt) * _zero("sg_putt")
        + F.lit(w.sg_ott) * _zero("sg_ott") + F.lit(w.sg_arg) * _zero("sg_arg")
        + F.lit(w.driving_dist_vs_avg) * _zero("gap") + F.lit(w.long_approach_sg) * _zero("long")
        + F.lit(w.driving_acc) * _zero("driving_acc")
    )
    scored = joined.select("event_id", "season", "player_id", fit.alias("fit_proxy"),
                           _zero("overall").alias("_overall"), _zero("prior").alias("_prior"))
    discount = F.when(F.col("_overall") == 0.0, F.lit(cfg.forecast.inactive_discount)).otherwise(F.lit(1.0))
    return scored.select(
        "event_id", "season", "player_id", "fit_proxy",
        ((F.lit(m.overall) * F.col("_overall") + F.lit(m.venue_history) * F.col("_prior")
          + F.lit(m.fit) * F.col("fit_proxy")) * discount).alias("signal"),
    )


def stack_signals(manual: DataFrame, oof: DataFrame, archive: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The three predictors in one (event, season, model, player, signal) shape."""
    s = cfg.seasons
    parts = [
        manual.where(F.col("season").isin(list(s.manual_backtest))).select(
            "event_id", "season", F.lit("manual").alias("model_type"), "player_id", "signal"),
        oof.where(F.col("season").isin(list(s.model_backtest))).select(
            "event_id", "season", F.lit("regression").alias("model_type"), "player_id",
            F.col("cv_pred_mu").alias("signal")),
        archive.where(F.col("season").isin(list(s.model_backtest))).select(
            "event_id", "season", F.lit("benchmark").alias("model_type"), "player_id",
            nan_to_null(F.col("win")).alias("signal")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("signal").isNotNull())


def prediction_ranks(signals: DataFrame) -> DataFrame:
    """Average descending rank of each signal within (event, season, model), truncated."""
    return with_truncated_average_rank(signals, list(EDITION_MODEL), "signal", "pred_rank", descending=True).select(
        "event_id", "season", "model_type", "player_id", "signal", "pred_rank"
    )


def backtest_calendar(cfg: Config = DEFAULT) -> list[tuple[str, int]]:
    """(model, season) pairs the back-test scores: the manual score over its seasons, the regression and the benchmark over theirs."""
    s = cfg.seasons
    return [("manual", y) for y in s.manual_backtest] + [
        (m, y) for m in ("regression", "benchmark") for y in s.model_backtest
    ]


def _aligned(ranks: DataFrame, standings: DataFrame, cfg: Config) -> DataFrame:
    k = cfg.backtest.top_k
    joined = ranks.join(standings.select(*EDITION, "player_id", "actual_rank"), [*EDITION, "player_id"], "inner")
    positioned = with_ordinal(joined, list(EDITION_MODEL), [("pred_rank", False), ("player_id", False)],
                              "joined_position")
    return positioned.withColumn("in_pred_top", F.col("joined_position") <= k).withColumn(
        "in_actual_top", F.col("actual_rank") <= k
    )


def top10_overlap(ranks: DataFrame, standings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Players in both the predicted top k (after joining to standings) and the real top k."""
    aligned = _aligned(ranks, standings, cfg)
    return aligned.where(F.col("in_pred_top") & F.col("in_actual_top")).select(
        "event_id", "season", "model_type", "player_id", "pred_rank", "actual_rank"
    )


def run_backtest(ranks: DataFrame, standings: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rank correlation, top-k precision and winner's predicted rank per edition and model.

    Under ``min_players`` aligned players the metrics are NULL; an edition
    with standings but no signals for a scheduled model reports 0 players.
    """
    b = cfg.backtest
    aligned = _aligned(ranks, standings, cfg)
    aligned = with_average_ranks(
        aligned, list(EDITION_MODEL), [("pred_rank", "_pr", False), ("actual_rank", "_ar", False)]
    )
    metrics = aligned.groupBy(*EDITION_MODEL).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_pr", "_ar").alias("_cov"),
        F.stddev_pop("_pr").alias("_sp"),
        F.stddev_pop("_ar").alias("_sa"),
        F.count_if(F.col("in_pred_top") & F.col("in_actual_top")).alias("_hits"),
        F.max(F.when(F.col("actual_rank") == 1, F.col("pred_rank"))).alias("_winner"),
    )
    calendar = standings.select(*EDITION).distinct().join(
        standings.sparkSession.createDataFrame(backtest_calendar(cfg), "model_type string, season int"),
        "season",
    )
    joined = calendar.join(metrics, list(EDITION_MODEL), "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    enough = n >= b.min_players
    constant = (F.col("_sp") == 0) | (F.col("_sa") == 0)
    spearman = F.when(enough & ~constant, F.col("_cov") / (F.col("_sp") * F.col("_sa")))
    notes = (
        F.when(n == 0, F.lit("no predictions"))
        .when(~enough, F.concat(F.lit("too few matched players ("), n.cast("string"), F.lit(")")))
        .when(constant, F.lit("constant ranks"))
        .otherwise(F.lit(""))
    )
    return joined.select(
        "event_id", "season", "model_type",
        spearman.alias("spearman_corr"),
        F.when(enough, F.col("_hits") / F.lit(float(b.top_k))).alias("top10_precision"),
        F.when(enough, F.col("_winner")).cast("int").alias("winner_rank"),
        n.cast("int").alias("n_players"),
        notes.alias("notes"),
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Per event and model: editions, mean/worst/best correlation and mean precision (3 decimals)."""
    return backtest.groupBy("event_id", "model_type").agg(
        F.count(F.lit(1)).alias("years"),
        F.round(F.avg("spearman_corr"), 3).alias("avg_spearman"),
        F.round(F.avg("top10_precision"), 3).alias("avg_top10"),
        F.round(F.min("spearman_corr"), 3).alias("worst_year"),
        F.round(F.max("spearman_corr"), 3).alias("best_year"),
    )


def metric_pivot(backtest: DataFrame) -> DataFrame:
    """Season-by-model correlations of manual and regression, their plain mean, and an event summary row."""
    rows = backtest.where(F.col("model_type").isin("manual", "regression"))
    per_season = rows.groupBy("event_id", "season").agg(
        F.max(F.when(F.col("model_type") == "manual", F.col("spearman_corr"))).alias("manual"),
        F.max(F.when(F.col("model_type") == "regression", F.col("spearman_corr"))).alias("regression"),
    ).withColumn("ensemble_avg", (F.col("manual") + F.col("regression")) / F.lit(2.0))
    summary = per_season.groupBy("event_id").agg(
        F.avg("manual").alias("manual"), F.avg("regression").alias("regression"),
        F.avg("ensemble_avg").alias("ensemble_avg"),
    ).select("event_id", F.lit(None).cast("int").alias("season"), "manual", "regression", "ensemble_avg")
    return per_season.select("event_id", "season", "manual", "regression", "ensemble_avg").unionByName(summary)


def backtest_report(backtest: DataFrame) -> DataFrame:
    """Rounded metrics numbered by season, then correlation (NULLs last), then model."""
    order = ordinal(
        "event_id", F.col("season").asc(), F.col("spearman_corr").desc_nulls_last(), F.col("model_type").asc()
    )
    return backtest.select(
        "event_id", order.alias("report_order"), "season", "model_type",
        F.round("spearman_corr", 3).alias("spearman"),
        F.round("top10_precision", 3).alias("top10_pct"),
        "winner_rank", "notes",
    )


CALIBRATION_BUCKETS = 10


def archive_calibration(archive: DataFrame, positions: DataFrame, cut: DataFrame,
                        buckets: int = CALIBRATION_BUCKETS) -> DataFrame:
    """How well archived pre-event probabilities match what happened.

    Each archived entrant with a real result contributes one row per market
    (win, top 10, make cut): its predicted probability as a fraction and
    whether the event happened.  Rows are grouped into equal-width
    probability buckets; a well calibrated forecast has a realised rate close
    to the mean prediction in every bucket.  One grouped aggregate, combined
    map-side.
    """
    outcomes = positions.join(cut.select(*EDITION, "player_id", "made_cut"), [*EDITION, "player_id"])
    joined = archive.join(outcomes, [*EDITION, "player_id"], "inner")
    markets = F.array(
        F.struct(F.lit("win").alias("market"), (F.col("win_pct") / 100.0).alias("p"),
                 F.col("is_winner").alias("hit")),
        F.struct(F.lit("top10").alias("market"), (F.col("top10_pct") / 100.0).alias("p"),
                 (F.col("survived") & (F.col("position") <= 10)).alias("hit")),
        F.struct(F.lit("make_cut").alias("market"), (F.col("make_cut_pct") / 100.0).alias("p"),
                 F.col("made_cut").alias("hit")),
    )
    rows = joined.select(F.inline(markets)).where(F.col("p").isNotNull() & F.col("hit").isNotNull())
    bucket = F.least(F.greatest(F.floor(F.col("p") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    out = rows.withColumn("bucket", bucket).groupBy("market", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_predicted"),
        F.avg(F.col("hit").cast("double")).alias("realized_rate"),
    )
    return out.select(
        "market", "bucket",
        (F.col("bucket") / F.lit(float(buckets))).alias("lower"),
        ((F.col("bucket") + 1) / F.lit(float(buckets))).alias("upper"),
        "n", "mean_predicted", "realized_rate",
    )


# A forecast's bucket is the number of these bounds that its probability reaches.
FORECAST_BOUNDS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
FORECAST_MODELS = ("manual", "regression", "ensemble")


def forecast_calibration(chances: DataFrame, positions: DataFrame) -> DataFrame:
    """How often entrants won or finished in the top 10, by the probability forecast for them.

    Every model, market and bucket has a row; one without forecasts has NULL rates.
    """
    markets = F.array(
        F.struct(F.lit("win").alias("market"), F.col("win_pct").alias("p"), F.col("is_winner").alias("hit")),
        F.struct(F.lit("top10").alias("market"), F.col("top10_pct").alias("p"),
                 (F.col("survived") & (F.col("position") <= 10)).alias("hit")),
    )
    rows = chances.join(positions, [*EDITION, "player_id"]).select("model_type", F.inline(markets))
    bucket = sum((F.when(F.col("p") >= bound, 1).otherwise(0) for bound in FORECAST_BOUNDS), F.lit(0))
    rates = rows.groupBy("model_type", "market", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("p").alias("mean_predicted"),
        F.avg(F.col("hit").cast("double")).alias("realised_rate"),
    )
    grid = chances.sparkSession.createDataFrame(
        [(model, market, b) for model in FORECAST_MODELS for market in ("win", "top10")
         for b in range(len(FORECAST_BOUNDS) + 1)],
        "model_type string, market string, bucket int",
    )
    return grid.join(rates, ["model_type", "market", "bucket"], "left").select(
        "model_type", "market", "bucket", F.coalesce("forecasts", F.lit(0)).alias("forecasts"),
        "mean_predicted", "realised_rate",
    )


def tune_ensemble_weight(signals: DataFrame, standings: DataFrame, least_players: int = 5) -> DataFrame:
    """Whether a tuned blend of both models ranks past editions better than equal weights, judged on held-out editions.

    For each weight of the regression, 0 to 1 in tenths, the blended signals of an edition are compared with its real
    ranking.  An edition's tuned weight is the one that does best over the event's other editions.
    """
    edition = list(EDITION)
    both = signals.where(F.col("model_type").isin("manual", "regression")).groupBy(*edition, "player_id").agg(
        *[F.max(F.when(F.col("model_type") == model, F.col("signal"))).alias(model) for model in ("manual", "regression")])
    both = both.where("manual IS NOT NULL AND regression IS NOT NULL").join(
        standings.select(*edition, "player_id", "actual_rank"), [*edition, "player_id"])
    tenth = F.explode(F.sequence(F.lit(0), F.lit(10))).alias("tenth")
    blended = both.select("*", tenth).withColumn(
        "blend", F.round(F.col("tenth") / 10 * F.col("regression") + (1 - F.col("tenth") / 10) * F.col("manual"), 9))
    ranked = with_average_ranks(blended, [*edition, "tenth"], [("blend", "_blend", True), ("actual_rank", "_actual", False)])
    spread = F.stddev_pop("_blend") * F.stddev_pop("_actual")
    scores = ranked.groupBy(*edition, "tenth").agg(
        F.count("*").alias("n_players"), F.when(spread > 0, F.covar_pop("_blend", "_actual") / spread).otherwise(0.0).alias("corr"),
    ).where(F.col("n_players") >= least_players)

    # An event has a handful of editions, each with eleven scores.
    event = Window.partitionBy("event_id", "tenth")
    others = F.count("*").over(event) - 1
    scores = scores.withColumns({"others": others, "elsewhere": (F.sum("corr").over(event) - F.col("corr")) / F.nullif(others, F.lit(0))}).where("others > 0")
    scores = scores.withColumn("best", F.max("elsewhere").over(Window.partitionBy(*edition)))
    good = F.col("elsewhere") >= F.col("best") - 1e-9
    choice = F.min(F.when(good, F.struct(F.abs(F.col("tenth") - 5).alias("off"), "tenth", "corr"))).alias("tuned")

    def at(tenth: int, name: str) -> Column:
        return F.max(F.when(F.col("tenth") == tenth, F.col("corr"))).alias(name)

    return scores.groupBy(*edition, "n_players").agg(choice, at(5, "equal_corr"), at(0, "manual_corr"), at(10, "regression_corr")).select(
        *edition, "n_players", (F.col("tuned.tenth") / 10).alias("tuned_weight"), F.col("tuned.corr").alias("tuned_corr"),
        "equal_corr", "manual_corr", "regression_corr")
