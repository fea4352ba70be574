"""Jobs producing entrant features and the regression training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairway.operators import features
from fairway.plans.context import Lakehouse
from fairway.plans.storage import dataset_warehouse, publish
from fairway.sources.tables import require_rows


def driving_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entrant: mean driving distance at the event, gap to the event baseline, long-approach skill."""
    return Lakehouse(spark, tables_dir).profile


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated entrant: weighted vendor timing adjustment plus the player's trend at the event."""
    return Lakehouse(spark, tables_dir).momentum


def fit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course-fit score per entrant with a skill snapshot."""
    return Lakehouse(spark, tables_dir).fit


def build_entrant_features(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Entrant feature table of every upcoming edition, written to the warehouse.

    Fails when the current field or the staged rounds are empty.
    """
    warehouse = dataset_warehouse(spark, tables_dir, warehouse)
    lake = Lakehouse(spark, tables_dir)
    require_rows(lake.field, "current event field")
    require_rows(lake.rounds, "staged rounds")
    return publish(spark, lake.entrant_features, "entrant_features", warehouse)


def build_training_set(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Regression training rows of every event, written to the warehouse.

    Fails when the staged rounds are empty.
    """
    warehouse = dataset_warehouse(spark, tables_dir, warehouse)
    lake = Lakehouse(spark, tables_dir)
    require_rows(lake.rounds, "staged rounds")
    return publish(spark, lake.training, "training_set", warehouse)


def season_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows and complete rows per event and season, and each event's number of seasons."""
    return features.season_distribution(Lakehouse(spark, tables_dir).training)


def top_entrants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best entrants of each upcoming edition by manual expected score."""
    return features.top_entrants(Lakehouse(spark, tables_dir).entrant_features, k)


def score_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four weighted components of each entrant's manual expected score."""
    return features.score_contributions(Lakehouse(spark, tables_dir).entrant_features)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event and model feature, how far current entrants differ from the training rows."""
    lake = Lakehouse(spark, tables_dir)
    return features.feature_drift(lake.training, lake.entrant_features, lake.cfg)
