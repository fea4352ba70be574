"""Forecast parameters: expected score and round deviation per entrant and model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.functions.display import signed_fixed, unsigned_fixed

PARAMETER_COLUMNS = ("event_id", "model_type", "player_id", "base_mu", "discount", "mu", "sigma")


def _shrunk_sigma(cfg: Config) -> Column:
    """The player's deviation drawn toward the field's mean, never below the floor."""
    p = cfg.forecast
    return F.greatest(
        F.lit(p.sigma_weight) * F.col("player_sigma") + F.lit(1.0 - p.sigma_weight) * F.col("_field_sigma"),
        F.lit(p.sigma_floor),
    )


def forecast_parameters(features: DataFrame, regression: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Manual, regression and ensemble ``mu`` per entrant, discounted, with a shrunk ``sigma``.

    The event-wide mean deviation comes from a grouped aggregate joined back,
    not from a window over the whole field, so a very large field is still
    reduced in parallel.
    """
    p = cfg.forecast
    event_sigma = features.groupBy("event_id").agg(F.avg("player_sigma").alias("_field_sigma"))
    base = features.select(
        "event_id", "player_id", "venue_mu", "player_sigma", "sg_overall_is_null", "recent_starts"
    ).join(regression.select("event_id", "player_id", "regression_mu"), ["event_id", "player_id"], "left")
    models = F.array(
        F.struct(F.lit("manual").alias("model_type"), F.col("venue_mu").alias("base_mu")),
        F.struct(F.lit("regression").alias("model_type"), F.col("regression_mu").alias("base_mu")),
        F.struct(
            F.lit("ensemble").alias("model_type"),
            ((F.col("venue_mu") + F.col("regression_mu")) / F.lit(2.0)).alias("base_mu"),
        ),
    )
    has_model = F.col("regression_mu").isNotNull()
    rows = base.select(
        "event_id", "player_id", "player_sigma", "sg_overall_is_null", "recent_starts", has_model.alias("_has"),
        F.inline(models),
    ).where((F.col("model_type") == "manual") | F.col("_has"))
    discount = (
        F.when(F.col("sg_overall_is_null") | (F.col("recent_starts") < p.inactive_below_starts),
               F.lit(p.inactive_discount))
        .when(F.col("recent_starts") < p.partial_below_starts, F.lit(p.partial_discount))
        .otherwise(F.lit(1.0))
    )
    out = rows.join(event_sigma, "event_id").select(
        "event_id", "model_type", "player_id", "base_mu",
        discount.alias("discount"),
        _shrunk_sigma(cfg).alias("sigma"),
    )
    return out.withColumn("mu", F.col("base_mu") * F.col("discount")).select(*PARAMETER_COLUMNS)


def past_parameters(positions: DataFrame, manual: DataFrame, oof: DataFrame, volatility: DataFrame,
                    cfg: Config = DEFAULT) -> DataFrame:
    """``mu`` and ``sigma`` of every entrant of past editions per model, from what was known before each.

    The manual and regression models cover the editions that they have a
    signal for, the ensemble those that both cover.  An entrant without a
    signal in a covered edition counts as average (0).
    """
    edition = ["event_id", "season"]
    entrant = [*edition, "player_id"]
    signals = manual.select(*entrant, F.col("signal").alias("manual")).join(
        oof.select(*entrant, F.col("cv_pred_mu").alias("regression")), entrant, "full_outer"
    )
    covered = signals.groupBy(*edition).agg(
        *[F.when(F.count(m) > 0, F.lit(0.0)).alias(f"_{m}") for m in ("manual", "regression")]
    )
    field = positions.select(*entrant).join(volatility, entrant, "left").withColumn(
        "player_sigma", F.coalesce("player_sigma", F.lit(cfg.features.volatility_default))
    )
    field_sigma = field.groupBy(*edition).agg(F.avg("player_sigma").alias("_field_sigma"))
    known = field.join(field_sigma, edition).join(covered, edition).join(signals, entrant, "left")
    # NULL where the model does not cover the edition.
    mu = {m: F.when(F.col(f"_{m}").isNotNull(), F.coalesce(F.col(m), F.col(f"_{m}"))) for m in ("manual", "regression")}
    mu["ensemble"] = (mu["manual"] + mu["regression"]) / F.lit(2.0)
    models = F.array(*[F.struct(F.lit(m).alias("model_type"), value.alias("mu")) for m, value in mu.items()])
    return known.select(*entrant, _shrunk_sigma(cfg).alias("sigma"), F.inline(models)).where(F.col("mu").isNotNull())


def format_forecast_report(params: DataFrame) -> DataFrame:
    """Signed three-decimal expected scores and two-decimal deviations as text."""
    return params.select(
        "event_id", "model_type", "player_id",
        signed_fixed(F.col("base_mu"), 3).alias("base_mu_text"),
        signed_fixed(F.col("mu"), 3).alias("mu_text"),
        unsigned_fixed(F.col("sigma"), 2).alias("sigma_text"),
    )
