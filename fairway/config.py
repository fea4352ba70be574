"""Parameters of the forecasting jobs.

Every weight, threshold and season list lives here as a frozen dataclass so a
job can be rerun for another event or another calendar by passing a different
instance.  The defaults are the published model's constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Seasons:
    """Which seasons count for what."""

    # Seasons whose editions were played under unusual conditions; their rounds
    # are excluded from history features but kept for volatility.
    anomalous: tuple[int, ...] = (2020,)
    # Rounds from this season on weigh double in career means.
    recent_weight_from: int = 2023
    recent_weight: float = 2.0
    # Trend compares rounds from this season on with the rounds before it.
    trend_split: int = 2024
    # Training rows start with this season (earlier seasons only feed priors).
    training_from: int = 2021
    # Back-test calendar: manual score for these seasons ...
    manual_backtest: tuple[int, ...] = (2019, 2021, 2022, 2023, 2024, 2025)
    # ... regression and vendor benchmark for these.
    model_backtest: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)


@dataclass(frozen=True)
class FitWeights:
    """Course-fit score: a weighted sum of skills and the driving profile."""

    sg_app: float = 0.28
    sg_putt: float = 0.20
    sg_ott: float = 0.04
    sg_arg: float = 0.18
    driving_dist_vs_avg: float = 0.16
    long_approach_sg: float = 0.10
    driving_acc: float = 0.04
    # Converts a distance gap in yards into strokes.
    yards_to_strokes: float = 0.004


@dataclass(frozen=True)
class ManualWeights:
    """Manual expected score: weights of its four components (not renormalised)."""

    overall: float = 0.40
    venue_history: float = 0.30
    fit: float = 0.20
    momentum: float = 0.10


@dataclass(frozen=True)
class FeatureParams:
    """Thresholds and defaults of the history features."""

    volatility_min_rounds: int = 8
    volatility_default: float = 3.0
    baseline_min_rounds: int = 4
    trend_cap: float = 0.8
    momentum_timing_weight: float = 0.6
    momentum_trend_weight: float = 0.4
    rated_recent_starts: int = 15
    unrated_recent_starts: int = 2


@dataclass(frozen=True)
class ForecastParams:
    """Turning features into per-entrant round-score distributions."""

    inactive_discount: float = 0.60
    inactive_below_starts: int = 4
    partial_discount: float = 0.82
    partial_below_starts: int = 8
    sigma_weight: float = 0.6
    sigma_floor: float = 2.5
    shared_round_sd: float = 1.2
    rounds: int = 4
    cut_after: int = 2
    cut_top_n: int = 50
    cut_within: float = 10.0
    top_ks: tuple[int, ...] = (5, 10, 25)
    n_trials: int = 100_000
    seed: int = 2026
    # Trials that share one stream of random draws and run in one task group.
    block_trials: int = 10_000
    # Trial-by-entrant cells held in memory at once, about 25 bytes each.  This
    # only bounds memory: the draws, and so the results, do not depend on it.
    cells_per_task: int = 1_000_000


@dataclass(frozen=True)
class RidgeParams:
    """Ridge regression with leave-one-season-out penalty selection."""

    alphas: tuple[float, ...] = (0.1, 1.0, 10.0, 100.0)
    default_alpha: float = 100.0
    features: tuple[str, ...] = (
        "sg_approach",
        "sg_putting",
        "sg_off_tee",
        "sg_around_green",
        "prior_venue_sg",
        "prior_appearances",
        "driving_dist_vs_avg",
        "long_approach_sg",
    )
    target: str = "sg_total"
    # Training feature -> entrant feature column used when scoring entrants.
    serving_columns: tuple[tuple[str, str], ...] = (
        ("sg_approach", "sg_app"),
        ("sg_putting", "sg_putt"),
        ("sg_off_tee", "sg_ott"),
        ("sg_around_green", "sg_arg"),
        ("prior_venue_sg", "venue_sg_total"),
        ("prior_appearances", "venue_seasons_played"),
        ("driving_dist_vs_avg", "driving_dist_vs_avg"),
        ("long_approach_sg", "long_approach_sg"),
    )


@dataclass(frozen=True)
class BacktestParams:
    min_players: int = 5
    top_k: int = 10


@dataclass(frozen=True)
class Config:
    seasons: Seasons = field(default_factory=Seasons)
    fit: FitWeights = field(default_factory=FitWeights)
    manual: ManualWeights = field(default_factory=ManualWeights)
    features: FeatureParams = field(default_factory=FeatureParams)
    forecast: ForecastParams = field(default_factory=ForecastParams)
    ridge: RidgeParams = field(default_factory=RidgeParams)
    backtest: BacktestParams = field(default_factory=BacktestParams)


DEFAULT = Config()
