"""Back-test jobs: real standings, historical signals and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairway.operators import evaluation
from fairway.plans.context import Lakehouse
from fairway.plans.storage import dataset_warehouse, publish, table_location
from fairway.sources.sinks import read_current, table_exists
from fairway.sources.tables import require_rows


def actual_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real finishing order of each past edition from summed strokes gained, cut-makers first."""
    return Lakehouse(spark, tables_dir).standings


def historical_manual_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual expected score rebuilt for past editions from current ratings and prior history."""
    return Lakehouse(spark, tables_dir).manual_signal


def stack_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual, out-of-fold regression and vendor signals of past editions in one shape."""
    return Lakehouse(spark, tables_dir).signals


def prediction_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rank per edition and model: average descending rank of the signal, truncated."""
    return Lakehouse(spark, tables_dir).prediction_ranks


def top10_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players in both a model's predicted top 10 and the real top 10 of each past edition."""
    lake = Lakehouse(spark, tables_dir)
    return evaluation.top10_overlap(lake.prediction_ranks, lake.standings, lake.cfg)


def run_backtest(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Back-test every past edition and model and write the result table.

    The regression signal comes from the saved out-of-fold predictions when
    they are stored, so the back-test does not refit the models.
    """
    warehouse = dataset_warehouse(spark, tables_dir, warehouse)
    lake = Lakehouse(spark, tables_dir)
    require_rows(lake.rounds, "staged rounds")
    oof_location = table_location(spark, "ridge_out_of_fold", warehouse)
    oof = read_current(spark, oof_location) if table_exists(spark, oof_location) else lake.oof
    signals = evaluation.stack_signals(lake.manual_signal, oof, lake.raw("forecast_archive"), lake.cfg)
    result = evaluation.run_backtest(evaluation.prediction_ranks(signals), lake.standings, lake.cfg)
    typed = result.to(StructType.fromDDL(evaluation.BACKTEST_SCHEMA))
    return publish(spark, typed, "backtest", warehouse)


def _backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Lakehouse(spark, tables_dir).backtest


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event and model: editions scored, mean, worst and best rank correlation, mean precision."""
    return evaluation.backtest_summary(_backtest(spark, tables_dir))


def metric_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-by-model rank correlations of the manual and regression scores with their plain mean."""
    return evaluation.metric_pivot(_backtest(spark, tables_dir))


def backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-test rows with rounded metrics, numbered by season and then correlation."""
    return evaluation.backtest_report(_backtest(spark, tables_dir))


def archive_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the vendor's archived probabilities against real results, by market and bucket."""
    from fairway.operators.staging import stage_forecast_archive

    lake = Lakehouse(spark, tables_dir)
    archive = stage_forecast_archive(lake.raw("forecast_archive"))
    return evaluation.archive_calibration(archive, lake.positions, lake.cut)


def tune_ensemble_weight(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rank correlations of past editions under a tuned blend, equal weights and each model alone.

    The rows are stored, and their means over all editions as ``ensemble_weight_report``.
    """
    warehouse = dataset_warehouse(spark, tables_dir, warehouse)
    lake = Lakehouse(spark, tables_dir)
    rows = publish(spark, evaluation.tune_ensemble_weight(lake.signals, lake.standings), "ensemble_weights", warehouse, keep_empty=True)
    means = rows.agg(F.count("*").alias("editions"), *[F.avg(c).alias(c) for c in rows.columns if c.endswith("_corr")])
    publish(spark, means, "ensemble_weight_report", warehouse)
    return rows
