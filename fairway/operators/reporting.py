"""Serving extract, leaderboard rows and per-entrant profiles.

Field-wide figures (positions, grades, bar widths) are windows or grouped
aggregates over one event's entrants; maxima and counts use grouped
aggregates joined back so a very large field is reduced in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairway.functions.display import display_name, flag_of_iso2, iso2_code
from fairway.functions.parsing import nan_to_null
from fairway.functions.ranking import with_average_rank, with_min_ranks, with_ordinal, with_percent_rank

ENTRANT = ("event_id", "player_id")

EXTRACT_COLUMNS = (
    "event_id", "model_type", "player_id", "player_name", "country", "country_code", "vendor_rank",
    "win_pct", "top5_pct", "top10_pct", "miss_cut_pct", "fit_score", "benchmark_win_pct",
)


def results_from_vendor(vendor_forecast: DataFrame) -> DataFrame:
    """Forecast results in the extract's shape, taken from vendor forecasts (percent to fractions)."""
    return vendor_forecast.select(
        "event_id", F.col("model_key").alias("model_type"), "player_id", "player_name",
        (nan_to_null(F.col("win")) / F.lit(100.0)).alias("win_pct"),
        (nan_to_null(F.col("top_5")) / F.lit(100.0)).alias("top5_pct"),
        (nan_to_null(F.col("top_10")) / F.lit(100.0)).alias("top10_pct"),
        (F.lit(1.0) - nan_to_null(F.col("make_cut")) / F.lit(100.0)).alias("miss_cut_pct"),
    )


def rankings_extract(results: DataFrame, players: DataFrame, features: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Results joined with country, vendor rank, fit score and the vendor's win probability."""
    bench = benchmark.select(*ENTRANT, (F.col("win_pct") / F.lit(100.0)).alias("benchmark_win_pct")).dropDuplicates(
        list(ENTRANT)
    )
    return (
        results.join(players.select("player_id", "country", "country_code"), "player_id", "left")
        .join(features.select(*ENTRANT, "vendor_rank", "fit_score"), list(ENTRANT), "left")
        .join(bench, list(ENTRANT), "left")
        .select(*EXTRACT_COLUMNS)
    )


def _sign(c: Column) -> Column:
    return F.when(c.isNotNull(), F.signum(c).cast("int"))


def benchmark_edge(extract: DataFrame) -> DataFrame:
    """Model minus vendor win probability in percentage points, with its sign."""
    edge = F.lit(100.0) * F.col("win_pct") - F.lit(100.0) * F.col("benchmark_win_pct")
    return extract.select("event_id", "model_type", "player_id", edge.alias("edge_pp")).withColumn(
        "edge_sign", _sign(F.col("edge_pp"))
    )


def model_types(extract: DataFrame) -> list[str]:
    """Model types present in the extract (a handful of values), in a stable order."""
    found = [r[0] for r in extract.select("model_type").distinct().collect() if r[0] is not None]
    preferred = ["manual", "regression", "ensemble", "baseline_history_fit", "baseline"]
    return [m for m in preferred if m in found] + sorted(m for m in found if m not in preferred)


def model_comparison(extract: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Win probability per entrant under each model side by side, and the vendor's figure.

    An entrant without a row for a model gets 0 for it.  Conditional
    aggregation in one grouped pass replaces a pivot.
    """
    models = list(models) if models is not None else model_types(extract)
    cols = []
    for m in models:
        has = F.max(F.when(F.col("model_type") == m, F.lit(1)))
        value = F.max(F.when(F.col("model_type") == m, F.col("win_pct")))
        cols.append(F.when(has.isNull(), F.lit(0.0)).otherwise(value).alias(f"win_{m}"))
    return extract.groupBy(*ENTRANT).agg(*cols, F.max("benchmark_win_pct").alias("benchmark"))


GRADE_BOUNDS = ((0.10, "A+"), (0.25, "A"), (0.45, "B+"), (0.65, "B"), (0.80, "C+"))


def grade_of(p: Column) -> Column:
    """Letter grade of a percentile: A+ up to 0.10, A 0.25, B+ 0.45, B 0.65, C+ 0.80, else C."""
    expr = None
    for bound, grade in GRADE_BOUNDS:
        expr = F.when(p <= bound, F.lit(grade)) if expr is None else expr.when(p <= bound, F.lit(grade))
    return expr.otherwise(F.lit("C"))


def percentile_grades(df: DataFrame, value: str = "fit_score", by: Sequence[str] = ("event_id",)) -> DataFrame:
    """Average descending rank over the number of non-NULL values, and its letter grade."""
    by = list(by)
    counts = df.groupBy(*by).agg(F.count(value).alias("_n"))
    ranked = with_average_rank(df, by, value, "_r", descending=True).join(counts, by)
    return ranked.withColumn("p", F.col("_r") / F.col("_n")).withColumn("grade", grade_of(F.col("p"))).drop(
        "_r", "_n"
    )


def fit_percent_rank(features: DataFrame) -> DataFrame:
    """SQL percent rank of each entrant's fit score within its event, highest first."""
    return with_percent_rank(
        features.select("event_id", "player_id", "fit_score"), "event_id", "fit_score", "pct_rank"
    )


CATEGORY_COLUMNS = ("sg_app", "sg_putt", "sg_ott", "sg_arg", "sg_overall_rolling")


def category_ranks(features: DataFrame) -> DataFrame:
    """Minimum descending rank per event of four skills and the overall rating."""
    base = features.select("event_id", "player_id", *CATEGORY_COLUMNS)
    out = with_min_ranks(base, "event_id", [(c, f"{c}_rank", True) for c in CATEGORY_COLUMNS])
    return out.select("event_id", "player_id", *[f"{c}_rank" for c in CATEGORY_COLUMNS])


def render_leaderboard(extract: DataFrame, model_type: str, view: str = "all") -> DataFrame:
    """Leaderboard rows of one model: positions, percentages, grade, bar width and edge."""
    rows = extract.where(F.col("model_type") == model_type)
    graded = percentile_grades(rows, "fit_score", ("event_id",)).withColumnRenamed("grade", "fit_grade")
    graded = with_ordinal(graded, "event_id", [("win_pct", True), ("player_id", False)], "position")
    board = graded.select(
        "event_id",
        "position",
        "player_id",
        display_name(F.col("player_name")).alias("display_name"),
        (F.col("win_pct") * F.lit(100.0)).alias("win"),
        (F.col("top5_pct") * F.lit(100.0)).alias("top5"),
        (F.col("top10_pct") * F.lit(100.0)).alias("top10"),
        (F.col("miss_cut_pct") * F.lit(100.0)).alias("miss_cut"),
        "fit_grade",
        "benchmark_win_pct",
    )
    if view == "top20":
        board = board.where(F.col("position") <= 20)
    elif view == "contenders":
        board = board.where(F.col("win") > 3.0)
    elif view != "all":
        raise ValueError(f"unknown view {view!r}")
    top = board.groupBy("event_id").agg(F.max("win").alias("_max"))
    bar = F.when(F.col("_max").isNull() | (F.col("_max") <= 0), F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("win") / F.col("_max")
    )
    edge = F.col("win") - F.lit(100.0) * F.col("benchmark_win_pct")
    return board.join(top, "event_id").select(
        "event_id", "position", "player_id", "display_name", "win", "top5", "top10", "miss_cut", "fit_grade",
        bar.alias("win_bar"), edge.alias("edge"), _sign(edge).alias("edge_sign"),
    )


def simulated_leaderboard(results: DataFrame, field: DataFrame, grades: DataFrame, vendor: DataFrame,
                          view: str = "all") -> DataFrame:
    """Leaderboard rows of simulated results, per event and model, with bars relative to the rows kept."""
    keys = ["event_id", "model_type"]
    shares = {"win": "win_pct", "top5": "top5_pct", "top10": "top10_pct", "miss_cut": "miss_cut_pct"}
    board = results.select(*keys, "player_id", "player_name", *[(F.lit(100.0) * F.col(c)).alias(k) for k, c in shares.items()])
    board = with_ordinal(board, keys, [("win", True), ("player_id", False)], "position")
    views = {"all": F.lit(True), "top20": F.col("position") <= 20, "contenders": F.col("win") > 3.0}
    if view not in views:
        raise ValueError(f"unknown view {view!r}")
    board = board.where(views[view])
    top = board.groupBy(*keys).agg(*[F.max(c).alias(f"_{c}") for c in ("win", "top5", "top10")])
    player = ["event_id", "player_id"]
    board = (
        board.join(top, keys)
        .join(field.select(*player, "vendor_rank"), player, "left")
        .join(grades.select(*player, F.col("grade").alias("fit_grade")), player, "left")
        .join(vendor.select(*player, F.col("win_pct").alias("_vendor")), player, "left")
    )
    edge = F.col("win") - F.col("_vendor")
    bars = [F.when(F.col(f"_{c}") > 0, F.lit(100.0) * F.col(c) / F.col(f"_{c}")).otherwise(0.0).alias(f"{c}_bar")
            for c in ("win", "top5", "top10")]
    return board.select(
        *keys, "position", "player_id", display_name(F.col("player_name")).alias("display_name"), "vendor_rank",
        *shares, "fit_grade", *bars, edge.alias("edge"), _sign(edge).alias("edge_sign"),
    )


def player_profiles(features: DataFrame, ranks: DataFrame, grades: DataFrame, params: DataFrame,
                    comparison: DataFrame) -> DataFrame:
    """One row per entrant: features, category ranks, grade, manual score and win probabilities."""
    manual = params.where(F.col("model_type") == "manual").select(*ENTRANT, "base_mu", "mu")
    comp_cols = [c for c in comparison.columns if c not in ENTRANT]
    return (
        features.select(*ENTRANT, display_name(F.col("player_name")).alias("display_name"), "venue_mu", "fit_score")
        .join(manual, list(ENTRANT), "left")
        .join(ranks, list(ENTRANT), "left")
        .join(grades.select(*ENTRANT, "grade"), list(ENTRANT), "left")
        .join(comparison, list(ENTRANT), "left")
        .select(
            *ENTRANT, "display_name", "venue_mu", "fit_score", "base_mu", "mu",
            *[f"{c}_rank" for c in CATEGORY_COLUMNS], "grade", *comp_cols,
        )
    )


def display_names(players: DataFrame) -> DataFrame:
    """Each player's display name ('First Last')."""
    return players.select("player_id", "player_name", display_name(F.col("player_name")).alias("display_name"))


def enrich_country(players: DataFrame) -> DataFrame:
    """Two-letter country code and flag symbol of each player, '' when the code is unknown."""
    iso2 = iso2_code(F.col("country_code"))
    return players.select("player_id", "country_code", iso2.alias("iso2")).withColumn(
        "flag", flag_of_iso2(F.col("iso2"))
    )


def lookup_player(players: DataFrame, q: str) -> DataFrame:
    """Rows whose id reads as ``q``, whose name equals ``q`` or contains it (case-sensitive)."""
    text = F.lit(q)
    hit = (F.col("player_id").cast("string") == text) | (F.col("player_name") == text) | F.col(
        "player_name"
    ).contains(text)
    return players.where(hit)
