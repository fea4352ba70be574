"""Data-quality jobs over every layer, and the combined report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fairway.operators import quality, reporting, staging
from fairway.operators.features import top_entrants
from fairway.plans.context import Lakehouse
from fairway.plans.scenarios import stored_forecast
from fairway.plans.storage import dataset_warehouse, publish
from fairway.session import materialize
from fairway.sources.tables import REQUIRED_COLUMNS, read_table, table_path, try_read


class QualityCheckFailed(RuntimeError):
    """At least one data-quality check failed."""


# Raw tables each check reads; a check whose tables are missing or lack a
# required column is reported as not run (and failed), never as passed.
_FEATURE_INPUTS = ("field_feed", "tournaments", "rating_feed", "skill_feed", "approach_feed", "round_feed",
                   "decomposition_feed")
CHECK_INPUTS = {
    "check_keys": ("golfers", *_FEATURE_INPUTS),
    "check_accepted_values": ("round_feed", "vendor_forecast"),
    "check_row_counts": ("golfers", "forecast_archive", *_FEATURE_INPUTS),
    "check_season_coverage": ("round_feed", "forecast_archive"),
    "check_anomaly_flag": ("round_feed", "tournaments"),
    "check_feature_ranges": _FEATURE_INPUTS,
    "check_forecast_plausibility": ("vendor_forecast", *_FEATURE_INPUTS),
    "check_required_members": _FEATURE_INPUTS,
}


def _usable_tables(spark: SparkSession, tables_dir: str) -> set[str]:
    usable = set()
    for name, cols in REQUIRED_COLUMNS.items():
        df = try_read(spark, table_path(tables_dir, name))
        if df is not None and all(c in df.columns for c in cols):
            usable.add(name)
    return usable


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each required raw table exists and how many required columns it lacks."""
    present = {}
    for name in REQUIRED_COLUMNS:
        df = try_read(spark, table_path(tables_dir, name))
        present[name] = None if df is None else df.columns
    return quality.check_schema(spark, present, REQUIRED_COLUMNS)


def _lake(spark: SparkSession, tables_dir: str, lake: Lakehouse | None) -> Lakehouse:
    return lake if lake is not None else Lakehouse(spark, tables_dir)


def check_keys(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """NULL and repeated keys of every staged and derived table."""
    lake = _lake(spark, tables_dir, lake)
    subjects = [
        ("stage_players", lake.players, ("player_id",)),
        ("stage_rankings", lake.rankings, ("player_id",)),
        ("stage_skills", lake.skills, ("player_id",)),
        ("stage_approach", lake.approach, ("player_id",)),
        ("stage_decompositions", lake.decompositions, ("event_id", "player_id")),
        ("stage_rounds", lake.rounds, ("event_id", "season", "player_id", "round_num")),
        ("current_event_field", lake.field, ("event_id", "player_id")),
        ("build_entrant_features", lake.entrant_features, ("event_id", "player_id")),
        ("build_training_set", lake.training, ("event_id", "player_id", "season")),
    ]
    return quality.union_all(quality.check_keys(df, name, keys) for name, df, keys in subjects)


def check_accepted_values(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Values outside the accepted lists: anomaly flag, round number, model key."""
    lake = _lake(spark, tables_dir, lake)
    return quality.union_all([
        quality.check_accepted_values(lake.rounds, "stage_rounds.is_anomalous", "is_anomalous", [True, False]),
        quality.check_accepted_values(lake.rounds, "stage_rounds.round_num", "round_num", [1, 2, 3, 4]),
        quality.check_accepted_values(lake.raw("vendor_forecast"), "vendor_forecast.model_key", "model_key",
                                      [staging.PREFERRED_MODEL, staging.FALLBACK_MODEL]),
    ])


# Expected sizes: whole tables, then per event.
TABLE_BOUNDS = {
    "golfers": (1000, None),
    "rating_feed": (400, 600),
    "skill_feed": (300, 600),
    "approach_feed": (300, 600),
}
EVENT_BOUNDS = {
    "ingest_historical_rounds": (1500, None),
    "forecast_archive": (400, None),
    "decomposition_feed": (85, 150),
    "current_event_field": (85, 100),
}


def check_row_counts(spark: SparkSession, tables_dir: str, table_bounds: dict | None = None,
                     event_bounds: dict | None = None, lake: Lakehouse | None = None) -> DataFrame:
    """Table sizes, whole and per event, against inclusive bounds."""
    lake = _lake(spark, tables_dir, lake)
    tb = TABLE_BOUNDS if table_bounds is None else table_bounds
    eb = EVENT_BOUNDS if event_bounds is None else event_bounds
    per_event = {
        "ingest_historical_rounds": staging.land_rounds(lake.raw("round_feed")),
        "forecast_archive": lake.raw("forecast_archive"),
        "decomposition_feed": lake.raw("decomposition_feed"),
        "current_event_field": lake.field,
    }
    frames = [quality.check_row_count(lake.raw(name), name, lo, hi) for name, (lo, hi) in tb.items()]
    frames += [quality.check_row_count(per_event[name], name, lo, hi, per="event_id")
               for name, (lo, hi) in eb.items()]
    return quality.union_all(frames)


def check_season_coverage(spark: SparkSession, tables_dir: str,
                          round_seasons: Sequence[int] = (2019, 2021, 2022, 2023, 2024, 2025),
                          archive_seasons: Sequence[int] = (2020, 2021, 2022, 2023, 2024, 2025)) -> DataFrame:
    """Rows per required season of every event in the rounds and the forecast archive."""
    return quality.check_season_coverage(read_table(spark, tables_dir, "round_feed"), "round_feed",
                                         round_seasons).unionByName(
        quality.check_season_coverage(read_table(spark, tables_dir, "forecast_archive"), "forecast_archive",
                                      archive_seasons))


def check_anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose anomalous-season flag disagrees with the season, each direction separately."""
    landed = staging.land_rounds(read_table(spark, tables_dir, "round_feed"))
    return quality.check_flag_season(landed, "landed_rounds").unionByName(
        quality.check_flag_season(read_table(spark, tables_dir, "tournaments"), "tournaments"))


def check_feature_ranges(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per event: expected score and deviation ranges, default deviation use, missing values."""
    return quality.check_feature_ranges(_lake(spark, tables_dir, lake).entrant_features)


def check_forecast_plausibility(spark: SparkSession, tables_dir: str, results: DataFrame | None = None,
                                lake: Lakehouse | None = None) -> DataFrame:
    """Plausibility of forecast results; by default the vendor forecasts stand in for them."""
    lake = _lake(spark, tables_dir, lake)
    if results is None:
        results = reporting.results_from_vendor(lake.raw("vendor_forecast"))
    return quality.check_forecast_plausibility(results, lake.entrant_features)


def check_required_members(spark: SparkSession, tables_dir: str, fragments: Sequence[str] = (), k: int = 10,
                           at_least: int = 3, lake: Lakehouse | None = None) -> DataFrame:
    """Named players present in each field, and how many of them rank among the top entrants."""
    lake = _lake(spark, tables_dir, lake)
    return quality.check_required_members(lake.field, top_entrants(lake.entrant_features, k), fragments, at_least)


def check_favourites(spark: SparkSession, tables_dir: str, n_trials: int = 100_000, seed: int = 2026,
                     warehouse: str | None = None) -> DataFrame:
    """Each event's favourite must rank near the top and rarely miss the cut in the forecast."""
    results = stored_forecast(spark, tables_dir, n_trials, seed, warehouse)
    return quality.check_favourites(Lakehouse(spark, tables_dir).entrant_features, results)


TYPED_FEEDS = ("round_feed", "rating_feed", "skill_feed", "approach_feed", "forecast_archive", "decomposition_feed", "vendor_forecast")


def unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered value that typing turns into NULL, with how often it occurs and for how many players."""
    return quality.union_all(quality.unreadable_values(name, read_table(spark, tables_dir, name)) for name in TYPED_FEEDS)


def run_quality_checks(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                       fragments: Sequence[str] = (), results: DataFrame | None = None,
                       fail: bool = False) -> DataFrame:
    """Every check over every layer plus an overall verdict, stored as the quality report.

    Key and value tests on staged tables come first.  With ``fail=True`` a
    failed check raises :class:`QualityCheckFailed` after the report is stored.
    """
    warehouse = dataset_warehouse(spark, tables_dir, warehouse)
    lake = Lakehouse(spark, tables_dir)
    usable = _usable_tables(spark, tables_dir)
    checks = [
        ("check_keys", lambda: check_keys(spark, tables_dir, lake)),
        ("check_accepted_values", lambda: check_accepted_values(spark, tables_dir, lake)),
        ("check_row_counts", lambda: check_row_counts(spark, tables_dir, lake=lake)),
        ("check_season_coverage", lambda: check_season_coverage(spark, tables_dir)),
        ("check_anomaly_flag", lambda: check_anomaly_flag(spark, tables_dir)),
        ("check_feature_ranges", lambda: check_feature_ranges(spark, tables_dir, lake)),
        ("check_forecast_plausibility", lambda: check_forecast_plausibility(spark, tables_dir, results, lake)),
        ("check_required_members", lambda: check_required_members(spark, tables_dir, fragments, lake=lake)),
    ]
    frames = [check_schema(spark, tables_dir)]
    skipped = []
    for name, run in checks:
        if set(CHECK_INPUTS[name]) <= usable:
            frames.append(run())
        else:
            skipped.append(("not_run", name, None, False))
    if skipped:
        frames.append(spark.createDataFrame(skipped, quality.CHECK_SCHEMA))
    report = publish(spark, quality.overall(materialize(quality.union_all(frames))), "quality_report", warehouse)
    if fail:
        failed = report.where("check = 'overall' and not passed").count()
        if failed:
            raise QualityCheckFailed("data-quality checks failed; see the quality report")
    return report
