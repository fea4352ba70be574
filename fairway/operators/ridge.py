"""Ridge regression per event with leave-one-season-out penalty selection.

Row work stays in Spark.  One grouped aggregate reduces the complete training
rows to additive moments per (event, season): the row count, the sums of the
event-centred variables and their cross-products.  A fold's training moments
are the event totals minus the held-out season, so every fit the selection
needs (penalties x folds, plus the refit) comes from those few rows per event
without another pass over the data.  The 8x8 solves happen in one
``applyInPandas`` call per event, on at most one row per season.

Conventions: features are standardised with the event's mean and population
deviation over all complete rows (deviation 0 gives scale 1); the intercept
is not penalised; R-squared on a fold is measured against the held-out
season's own mean and is 0 when that season's targets do not vary.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairway.config import DEFAULT, Config
from fairway.operators.features import complete_rows

SOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("held_out_season", T.IntegerType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("b0", T.DoubleType()),
        T.StructField("b", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("feat_mean", T.ArrayType(T.DoubleType())),
        T.StructField("feat_scale", T.ArrayType(T.DoubleType())),
    ]
)


def _variables(cfg: Config) -> list[str]:
    return [*cfg.ridge.features, cfg.ridge.target]


def event_moments(complete: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per (event, season): count, sums and cross-product sums of event-centred variables.

    Centring on the event mean first keeps the later subtraction of
    cross-products well conditioned.  Both aggregates combine map-side.
    """
    vs = _variables(cfg)
    feats = cfg.ridge.features
    means = complete.groupBy("event_id").agg(
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(vs)],
        *[F.min(f).alias(f"lo{i}") for i, f in enumerate(feats)],
        *[F.max(f).alias(f"hi{i}") for i, f in enumerate(feats)],
    )
    centred = complete.join(means.select("event_id", *[f"m{i}" for i in range(len(vs))]), "event_id").select(
        "event_id", "season", *[(F.col(v) - F.col(f"m{i}")).alias(f"u{i}") for i, v in enumerate(vs)]
    )
    pairs = list(combinations_with_replacement(range(len(vs)), 2))
    moments = centred.groupBy("event_id", "season").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"u{i}").alias(f"s{i}") for i in range(len(vs))],
        *[F.sum(F.col(f"u{i}") * F.col(f"u{j}")).alias(f"p{i}_{j}") for i, j in pairs],
    )
    return moments.join(means, "event_id")


def _solver(n_feat: int, alphas: list[float]):
    nv = n_feat + 1
    pairs = list(combinations_with_replacement(range(nv), 2))

    at = np.array(pairs).T
    columns = SOLUTION_SCHEMA.names
    penalties = np.array(alphas)[:, None, None, None] * np.eye(n_feat)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("season")
        event_id = int(pdf["event_id"].iloc[0])
        seasons = [int(season) for season in pdf["season"]]

        def values(*names: str) -> np.ndarray:
            return pdf[list(names)].to_numpy(dtype=float)

        n_s = values("n")[:, 0]
        s1 = values(*[f"s{i}" for i in range(nv)])
        s2 = np.zeros((len(pdf), nv, nv))
        s2[:, at[0], at[1]] = s2[:, at[1], at[0]] = values(*[f"p{i}_{j}" for i, j in pairs])
        m = values(*[f"m{i}" for i in range(nv)])[0]
        constant = values(*[f"lo{i}" for i in range(n_feat)])[0] == values(*[f"hi{i}" for i in range(n_feat)])[0]

        total_n = n_s.sum()
        t1 = s1.sum(axis=0)
        t2 = s2.sum(axis=0)
        shift = (t1 / total_n)[:n_feat]
        var = np.diag(t2)[:n_feat] / total_n - shift**2
        scale = np.sqrt(np.clip(var, 0.0, None))
        scale[constant | (scale == 0.0)] = 1.0
        feat_mean = m[:n_feat] + shift

        # Training moments of the refit on all seasons, then of each fold; all are solved at once for every penalty.
        folds = len(seasons) if len(seasons) > 1 else 0
        n = np.concatenate([[total_n], total_n - n_s[:folds]])
        a1 = np.concatenate([t1[None], t1 - s1[:folds]])
        a2 = np.concatenate([t2[None], t2 - s2[:folds]])
        mu = a1 / n[:, None]
        cov = a2 - n[:, None, None] * mu[:, :, None] * mu[:, None, :]
        cxx = cov[:, :n_feat, :n_feat] / np.outer(scale, scale)
        cxy = cov[:, :n_feat, n_feat] / scale
        b = np.linalg.solve(cxx + penalties, np.broadcast_to(cxy[..., None], (len(alphas), *cxy.shape, 1)))[..., 0]
        b0 = mu[:, n_feat] + m[n_feat] - (b * ((mu[:, :n_feat] - shift) / scale)).sum(axis=-1)
        coef = b / scale
        intercept = b0 - coef @ feat_mean

        # Squared errors on each held-out season, from its own moments.
        beta = coef[:, 1:]
        level = b0[:, 1:] - beta @ shift - m[n_feat]
        held = s1[:folds] / n_s[:folds, None]
        left = s2[:folds] - n_s[:folds, None, None] * held[:, :, None] * held[:, None, :]
        resid_mean = held[:, n_feat] - (beta * held[:, :n_feat]).sum(axis=-1) - level
        sst = left[:, n_feat, n_feat]
        sse = sst - 2 * (beta * left[:, :n_feat, n_feat]).sum(axis=-1)
        sse = sse + ((beta[:, :, None, :] @ left[:, :n_feat, :n_feat])[:, :, 0] * beta).sum(axis=-1) + n_s[:folds] * resid_mean**2
        varies = ~(sst <= 1e-12 * np.maximum(1.0, s2[:folds, n_feat, n_feat]))
        r2 = np.where(varies, 1.0 - sse / np.where(varies, sst, 1.0), 0.0)

        means, scales = feat_mean.tolist(), scale.tolist()
        rows = []
        for i, alpha in enumerate(alphas):
            for k in range(folds + 1):
                tested = (seasons[k - 1], int(n[k]), int(n_s[k - 1]), float(r2[i, k - 1])) if k else (None, int(total_n), None, None)
                rows.append((event_id, alpha, *tested, float(b0[i, k]), b[i, k].tolist(),
                             float(intercept[i, k]), coef[i, k].tolist(), means, scales))
        return pd.DataFrame(rows, columns=columns)

    return solve


def ridge_solutions(training: DataFrame, cfg: Config = DEFAULT, extra_alphas: tuple[float, ...] = ()) -> DataFrame:
    """Every fit per event: the refit on all rows and each leave-one-season-out fold, per penalty."""
    alphas = sorted(set(cfg.ridge.alphas) | set(extra_alphas) | {cfg.ridge.default_alpha})
    # An event's few moments are small but take many solves, so size-based coalescing would put all events in one task.
    # An explicit partition count, kept by adaptive execution, spreads them; the grouping reuses this partitioning.
    slots = training.sparkSession.sparkContext.defaultParallelism
    moments = event_moments(complete_rows(training, cfg), cfg).repartition(4 * slots, "event_id")
    return moments.groupBy("event_id").applyInPandas(_solver(len(cfg.ridge.features), alphas), SOLUTION_SCHEMA)


def standardize_features(solutions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean and scale of each feature per event."""
    feats = F.array(*[F.lit(f) for f in cfg.ridge.features])
    one = solutions.where(F.col("held_out_season").isNull() & (F.col("alpha") == cfg.ridge.default_alpha))
    return one.select(
        "event_id", F.inline(F.arrays_zip(feats.alias("feature"), F.col("feat_mean").alias("mean"),
                                          F.col("feat_scale").alias("scale")))
    )


def ridge_fit(solutions: DataFrame, alpha: float | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Standardised-scale coefficients and intercept of the refit with penalty ``alpha``."""
    a = cfg.ridge.default_alpha if alpha is None else float(alpha)
    feats = F.array(*[F.lit(f) for f in cfg.ridge.features])
    full = solutions.where(F.col("held_out_season").isNull() & (F.col("alpha") == a) & (F.col("n_train") >= 2))
    terms = F.concat(
        F.arrays_zip(feats.alias("term"), F.col("b").alias("coef")),
        F.array(F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("coef"))),
    )
    return full.select("event_id", F.inline(terms))


def grouped_cv_scores(solutions: DataFrame) -> DataFrame:
    """Held-out R-squared per event, penalty and season."""
    return solutions.where(F.col("held_out_season").isNotNull()).select(
        "event_id", "alpha", "held_out_season", "r2", "n_train", "n_test"
    )


def select_alpha(solutions: DataFrame) -> DataFrame:
    """Per event: mean and population deviation of fold R-squared per penalty; best mean wins.

    Ties go to the smaller penalty.
    """
    folds = grouped_cv_scores(solutions)
    per_alpha = folds.groupBy("event_id", "alpha").agg(
        F.avg("r2").alias("cv_r2_mean"), F.stddev_pop("r2").alias("cv_r2_std")
    )
    best = per_alpha.groupBy("event_id").agg(
        F.min_by(F.struct("alpha", "cv_r2_mean", "cv_r2_std"),
                 F.struct(-F.col("cv_r2_mean"), F.col("alpha"))).alias("best")
    )
    return best.select(
        "event_id",
        F.col("best.alpha").alias("model_alpha"),
        F.col("best.cv_r2_mean").alias("cv_r2_mean"),
        F.col("best.cv_r2_std").alias("cv_r2_std"),
    )


def train_models(solutions: DataFrame, training: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One model row per event with at least two seasons: coefficients, penalty and CV statistics."""
    chosen = select_alpha(solutions)
    full = solutions.where(F.col("held_out_season").isNull()).select(
        "event_id", F.col("alpha").alias("model_alpha"), "intercept", "coef", "n_train"
    )
    seasons = complete_rows(training, cfg).groupBy("event_id").agg(
        F.array_sort(F.collect_set("season")).alias("training_seasons")
    )
    names = F.array(*[F.lit(f) for f in cfg.ridge.features])
    return chosen.join(full, ["event_id", "model_alpha"]).join(seasons, "event_id").select(
        "event_id", "intercept",
        F.map_from_arrays(names, F.col("coef")).alias("coefficients"),
        "model_alpha", "cv_r2_mean", "cv_r2_std",
        F.col("n_train").cast("int").alias("n_training_samples"),
        "training_seasons",
        names.alias("features"),
    )


def out_of_fold_predictions(solutions: DataFrame, models: DataFrame, training: DataFrame,
                            cfg: Config = DEFAULT) -> DataFrame:
    """Each complete row scored by the chosen-penalty fold model that left its season out."""
    folds = solutions.where(F.col("held_out_season").isNotNull()).join(
        models.select("event_id", F.col("model_alpha").alias("alpha")), ["event_id", "alpha"], "left_semi"
    ).select("event_id", F.col("held_out_season").alias("season"), "intercept", "coef")
    rows = complete_rows(training, cfg).join(folds, ["event_id", "season"])
    pred = F.col("intercept")
    for i, f in enumerate(cfg.ridge.features):
        pred = pred + F.col("coef")[i] * F.col(f)
    return rows.select("event_id", "player_id", "season", pred.alias("cv_pred_mu"))


def rank_coefficients(models: DataFrame) -> DataFrame:
    """Original-scale coefficients per event ordered by absolute size (1 = largest)."""
    from fairway.functions.ranking import ordinal

    coefs = models.select("event_id", F.explode("coefficients").alias("feature", "coefficient"))
    return coefs.withColumn(
        "abs_rank", ordinal("event_id", F.abs(F.col("coefficient")).desc(), F.col("feature").asc())
    )


def linear_score(features: DataFrame, models: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Intercept plus coefficient times serving column, NULL serving values as 0."""
    joined = features.join(models.select("event_id", "intercept", "coefficients"), "event_id")
    score = F.col("intercept")
    for train_name, serve_name in cfg.ridge.serving_columns:
        score = score + F.element_at("coefficients", F.lit(train_name)) * F.coalesce(
            F.col(serve_name).cast("double"), F.lit(0.0)
        )
    return joined.select("event_id", "player_id", score.alias("regression_mu"))
