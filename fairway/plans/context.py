"""Shared inputs of the jobs: raw tables and the staged and derived views built from them.

A :class:`Lakehouse` builds each view once per job and hands the same
DataFrame to every consumer.  The views that many others read (staged
rounds, the current field, entrant features, the training set and the ridge
solutions) are materialised when first used and shared by later jobs of the
same session while the raw files are unchanged, so later plans start from
stored rows instead of the raw feeds.
"""

from __future__ import annotations

from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from fairway.config import DEFAULT, Config
from fairway.operators import evaluation, features, forecast, history, reporting, ridge, scenarios, staging
from fairway.session import materialize
from fairway.sources.tables import RAW_TABLES, read_table, table_path

# Materialised views shared by the jobs of one session, keyed by the state of
# the raw files they were built from; a changed input file gives a new key.
_SHARED: dict[tuple, DataFrame] = {}


def _input_signature(spark: SparkSession, tables_dir: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            state.append((name, None))
            continue
        total, latest = 0, 0
        for status in fs.listStatus(path):
            total += status.getLen()
            latest = max(latest, status.getModificationTime())
        state.append((name, total, latest))
    return tuple(state)


def shared(build):
    """Materialise a view once per session and input state; later jobs reuse it."""

    @wraps(build)
    def view(self: "Lakehouse") -> DataFrame:
        key = (self.spark.sparkContext.applicationId, self.tables_dir, self.cfg, build.__name__, self.signature)
        found = _SHARED.get(key)
        if found is None:
            found = materialize(build(self))
            _SHARED[key] = found
        return found

    return cached_property(view)


class Lakehouse:
    """Lazily derived views over the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg

    @cached_property
    def signature(self) -> tuple:
        return _input_signature(self.spark, self.tables_dir)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # staging -----------------------------------------------------------------
    @shared
    def rounds(self) -> DataFrame:
        return staging.stage_rounds(self.raw("round_feed"), self.cfg)

    @cached_property
    def players(self) -> DataFrame:
        return staging.stage_players(self.raw("golfers"))

    @cached_property
    def rankings(self) -> DataFrame:
        return staging.stage_rankings(self.raw("rating_feed"))

    @cached_property
    def skills(self) -> DataFrame:
        return staging.stage_skills(self.raw("skill_feed"))

    @cached_property
    def approach(self) -> DataFrame:
        return staging.stage_approach(self.raw("approach_feed"))

    @cached_property
    def decompositions(self) -> DataFrame:
        return staging.stage_decompositions(self.raw("decomposition_feed"))

    @shared
    def field(self) -> DataFrame:
        return staging.current_event_field(self.raw("field_feed"), self.raw("tournaments"))

    @cached_property
    def vendor_choice(self) -> DataFrame:
        return staging.choose_vendor_forecast(self.raw("vendor_forecast"))

    # history -----------------------------------------------------------------
    @cached_property
    def season_means(self) -> DataFrame:
        return history.season_means(self.rounds, self.cfg)

    @cached_property
    def career(self) -> DataFrame:
        return history.venue_career_history(self.rounds, self.cfg)

    @cached_property
    def volatility(self) -> DataFrame:
        return history.player_volatility(self.rounds, self.cfg)

    @cached_property
    def prior_dist(self) -> DataFrame:
        return history.prior_period_mean(self.rounds, self.cfg)

    @cached_property
    def dist_baseline(self) -> DataFrame:
        return history.distance_baseline_by_season(self.prior_dist, self.cfg)

    @cached_property
    def expanding_prior(self) -> DataFrame:
        return history.expanding_prior(self.season_means)

    @cached_property
    def trend(self) -> DataFrame:
        return history.period_trend(self.rounds, self.cfg)

    # features ----------------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return features.driving_profile(self.rounds, self.approach, self.field, self.cfg)

    @cached_property
    def momentum(self) -> DataFrame:
        return features.momentum(self.field, self.skills, self.decompositions, self.trend, self.cfg)

    @cached_property
    def fit(self) -> DataFrame:
        return features.fit_score(self.field, self.skills, self.profile, self.cfg)

    @shared
    def entrant_features(self) -> DataFrame:
        return features.entrant_features(
            self.field, self.rankings, self.skills, self.career, self.volatility,
            self.profile, self.fit, self.momentum, self.cfg,
        )

    @shared
    def training(self) -> DataFrame:
        return features.training_set(
            self.season_means, self.expanding_prior, self.prior_dist, self.dist_baseline,
            self.skills, self.approach, self.cfg,
        )

    # model -------------------------------------------------------------------
    @shared
    def solutions(self) -> DataFrame:
        return ridge.ridge_solutions(self.training, self.cfg)

    @cached_property
    def models(self) -> DataFrame:
        return ridge.train_models(self.solutions, self.training, self.cfg)

    @cached_property
    def oof(self) -> DataFrame:
        return ridge.out_of_fold_predictions(self.solutions, self.models, self.training, self.cfg)

    @cached_property
    def regression_mu(self) -> DataFrame:
        return ridge.linear_score(self.entrant_features, self.models, self.cfg)

    @cached_property
    def parameters(self) -> DataFrame:
        return forecast.forecast_parameters(self.entrant_features, self.regression_mu, self.cfg)

    # evaluation --------------------------------------------------------------
    @cached_property
    def standings(self) -> DataFrame:
        return evaluation.actual_standings(self.rounds)

    @cached_property
    def manual_signal(self) -> DataFrame:
        return evaluation.historical_manual_signal(
            self.rounds, self.training, self.raw("skill_feed"), self.raw("rating_feed"), self.cfg
        )

    @shared
    def signals(self) -> DataFrame:
        return evaluation.stack_signals(self.manual_signal, self.oof, self.raw("forecast_archive"), self.cfg)

    @cached_property
    def prediction_ranks(self) -> DataFrame:
        return evaluation.prediction_ranks(self.signals)

    @shared
    def backtest(self) -> DataFrame:
        return evaluation.run_backtest(self.prediction_ranks, self.standings, self.cfg)

    # scenarios on real results ------------------------------------------------
    @cached_property
    def cut(self) -> DataFrame:
        return scenarios.apply_cut(self.rounds, self.cfg)

    @cached_property
    def positions(self) -> DataFrame:
        return scenarios.finish_positions(self.rounds, self.cut, self.cfg)

    @shared
    def past_parameters(self) -> DataFrame:
        return forecast.past_parameters(
            self.positions, self.manual_signal, self.oof, history.earlier_volatility(self.rounds, self.cfg), self.cfg
        )

    # reporting ---------------------------------------------------------------
    @cached_property
    def extract(self) -> DataFrame:
        results = reporting.results_from_vendor(self.raw("vendor_forecast"))
        return reporting.rankings_extract(results, self.raw("golfers"), self.entrant_features, self.vendor_choice)

    @cached_property
    def grades(self) -> DataFrame:
        return reporting.percentile_grades(
            self.entrant_features.select("event_id", "player_id", "fit_score"), "fit_score"
        )
