"""Jobs producing the typed staging views and simple history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway.operators import history, identity, staging
from fairway.plans.context import Lakehouse
from fairway.sources.feeds import FEEDS


def stage_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rounds, one row per event, season, player and round, from the latest fetch."""
    return Lakehouse(spark, tables_dir).rounds


def stage_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed player list."""
    return Lakehouse(spark, tables_dir).players


def stage_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vendor ratings."""
    return Lakehouse(spark, tables_dir).rankings


def stage_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current skill snapshot."""
    return Lakehouse(spark, tables_dir).skills


def stage_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed approach skill by distance and lie."""
    return Lakehouse(spark, tables_dir).approach


def stage_decompositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vendor forecast breakdown of upcoming editions."""
    return Lakehouse(spark, tables_dir).decompositions


def stage_forecast_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed archive of vendor forecasts for past editions."""
    lake = Lakehouse(spark, tables_dir)
    return staging.stage_forecast_archive(lake.raw("forecast_archive"))


def current_event_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current roster of each upcoming edition."""
    return Lakehouse(spark, tables_dir).field


def participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player appearances per edition with their number of staged rounds."""
    return history.participants(Lakehouse(spark, tables_dir).rounds)


def season_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strokes gained per player and edition at each event."""
    return Lakehouse(spark, tables_dir).season_means


def venue_career_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency-weighted career strokes gained per player at each event."""
    return Lakehouse(spark, tables_dir).career


def player_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-score deviation per player at each event, with a default for short histories."""
    return Lakehouse(spark, tables_dir).volatility


def prior_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean driving distance at the event over each appearance's earlier seasons."""
    return Lakehouse(spark, tables_dir).prior_dist


def distance_baseline_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field baseline of prior driving distance per event and season."""
    return Lakehouse(spark, tables_dir).dist_baseline


def expanding_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of earlier season means and number of earlier appearances per appearance."""
    return Lakehouse(spark, tables_dir).expanding_prior


def period_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-versus-earlier strokes gained trend per player at each event, clamped."""
    return Lakehouse(spark, tables_dir).trend


def form_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past entrant's mean strokes gained over two years, as known when the edition started."""
    lake = Lakehouse(spark, tables_dir)
    return history.form_at_start(lake.raw("round_feed"), lake.raw("tournaments"), lake.cfg)


def roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every player joined, left and returned to the roster of each upcoming edition."""
    lake = Lakehouse(spark, tables_dir)
    return staging.roster_history(lake.raw("field_feed"), lake.raw("tournaments"))


def match_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with similar names in any feed, who may be one person under two ids."""
    lake = Lakehouse(spark, tables_dir)
    return identity.match_player_names({name: lake.raw(name) for name in FEEDS}, lake.raw("round_feed"))
