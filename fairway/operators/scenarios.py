"""Scenario tables: the halfway cut, finishing positions and outcome probabilities.

The same rules apply to real results (each edition is one scenario) and to
simulated tournaments (each trial is one).  For real results everything is
native Spark: windows over one edition's field, partitioned by
(event, season).

For simulated tournaments the scenario table is the product of entrants and
trials (a field of 100 under 100,000 trials is 10 million rows per model).
``expand_scenarios`` materialises it with key-hashed draws for inspection.
``simulate_outcomes`` never materialises it: the work is split into groups of
a few tournaments and a block of trials.  Each task draws a block with NumPy
once for all its tournaments, applies cut and ranking to whole trials at once
and returns one row of counts per entrant and model; a grouped sum then reduces
the blocks.  A task holds a bounded number of trial-by-entrant cells, and the
blocks split the largest event into many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairway.config import DEFAULT, Config
from fairway.functions.draws import standard_normal
from fairway.functions.ranking import with_ordinal

EDITION = ("event_id", "season")


def apply_cut(rounds: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Halfway cut per edition: the top ``cut_top_n`` and ties, or within ``cut_within`` of the lead.

    Fields smaller than ``cut_top_n`` all pass.  Entrants without both opening
    rounds have no total and miss the cut.
    """
    p = cfg.forecast
    per_player = rounds.groupBy(*EDITION, "player_id").agg(
        F.sum(F.when(F.col("round_num") <= p.cut_after, F.col("round_score"))).alias("_sum"),
        F.count(F.when((F.col("round_num") <= p.cut_after) & F.col("round_score").isNotNull(), F.lit(1))).alias("_n"),
    )
    totals = per_player.select(
        *EDITION, "player_id",
        F.when(F.col("_n") == p.cut_after, F.col("_sum")).alias("two_round_total"),
    )
    # The cut line needs the n-th lowest total of each edition.  Keeping the n
    # lowest per edition is planned as a per-partition group limit before the
    # shuffle, so no task ever sorts a whole edition.
    lowest = Window.partitionBy(*EDITION).orderBy(F.col("two_round_total").asc())
    nth = (
        totals.where(F.col("two_round_total").isNotNull())
        .withColumn("_pos", F.row_number().over(lowest))
        .where(F.col("_pos") <= p.cut_top_n)
        .groupBy(*EDITION)
        .agg(F.max(F.when(F.col("_pos") == p.cut_top_n, F.col("two_round_total"))).alias("_nth"))
    )
    stats = totals.groupBy(*EDITION).agg(
        F.min("two_round_total").alias("_lead"), F.count("two_round_total").alias("_count")
    ).join(nth, list(EDITION), "left")
    joined = totals.join(stats, list(EDITION))
    line = F.when(
        F.col("_count") >= p.cut_top_n, F.greatest(F.col("_nth"), F.col("_lead") + F.lit(p.cut_within))
    )
    made = F.when(F.col("two_round_total").isNull(), F.lit(False)).when(
        F.col("_count") >= p.cut_top_n, F.col("two_round_total") <= F.col("cut_line")
    ).otherwise(F.lit(True))
    return joined.withColumn("cut_line", line).select(
        *EDITION, "player_id", "two_round_total", "cut_line", made.alias("made_cut")
    )


def finish_positions(rounds: DataFrame, cut: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Positions per edition: survivors by total, then everyone else; tied leaders all win."""
    n_rounds = cfg.forecast.rounds
    totals = rounds.groupBy(*EDITION, "player_id").agg(
        F.sum("round_score").alias("_sum"),
        F.count_distinct(F.when(F.col("round_score").isNotNull(), F.col("round_num"))).alias("_n"),
    )
    joined = cut.select(*EDITION, "player_id", "made_cut").join(totals, [*EDITION, "player_id"], "left")
    survived = F.col("made_cut") & (F.coalesce(F.col("_n"), F.lit(0)) == n_rounds)
    with_total = joined.select(
        *EDITION, "player_id",
        F.when(survived, F.col("_sum")).alias("total_score"),
        survived.alias("survived"),
    )
    best = with_total.groupBy(*EDITION).agg(F.min(F.when(F.col("survived"), F.col("total_score"))).alias("_best"))
    ranked = with_ordinal(
        with_total, list(EDITION), [("survived", True), ("total_score", False), ("player_id", False)], "position"
    ).join(best, list(EDITION))
    return ranked.select(
        *EDITION, "player_id", "total_score", "survived", "position",
        (F.col("survived") & (F.col("total_score") == F.col("_best"))).alias("is_winner"),
    )


def outcome_rates(positions: DataFrame, cut: DataFrame) -> DataFrame:
    """Per player and event, the share of editions won, in the top 5/10/25 and cut."""
    joined = positions.join(cut.select(*EDITION, "player_id", "made_cut"), [*EDITION, "player_id"])

    def share(cond):
        return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))

    return joined.groupBy("event_id", "player_id").agg(
        F.count(F.lit(1)).alias("editions"),
        share(F.col("is_winner")).alias("win_rate"),
        share(F.col("survived") & (F.col("position") <= 5)).alias("top5_rate"),
        share(F.col("survived") & (F.col("position") <= 10)).alias("top10_rate"),
        share(F.col("survived") & (F.col("position") <= 25)).alias("top25_rate"),
        share(~F.col("made_cut")).alias("miss_cut_rate"),
    )


def expand_scenarios(params: DataFrame, n_trials: int, seed: int, cfg: Config = DEFAULT) -> DataFrame:
    """One row per (event, model, trial, entrant) with four simulated round scores.

    Round score = -mu + D_r + sigma * Z_r.  D_r (deviation ``shared_round_sd``)
    is shared by the event's entrants in a trial; Z_r is independent per
    trial, entrant and round.  Draws hash (seed, event, trial, player, round),
    so the table is the same on any partitioning, and the model is left out
    of the key so models are compared on the same draws: an entrant's draws
    are made once for all models.  The few parameter rows are dealt out in
    blocks of trials before they grow, so every task of the cluster expands a
    like share.
    """
    p = cfg.forecast
    n_trials, per_block = int(n_trials), 100
    entrants = params.groupBy("event_id", "player_id").agg(F.collect_list(F.struct("model_type", "mu", "sigma")).alias("models"))
    blocks = entrants.withColumn("first", F.explode(F.sequence(F.lit(1), F.lit(n_trials), F.lit(per_block))))
    slots = params.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.repartition(4 * slots, "event_id", "player_id", "first")
    last = F.least(F.col("first") + F.lit(per_block - 1), F.lit(n_trials))
    trials = blocks.select("event_id", "player_id", "models", F.explode(F.sequence("first", last)).alias("trial"))
    s = F.lit(int(seed))
    played = range(1, p.rounds + 1)
    shared = {f"shared_{r}": F.lit(p.shared_round_sd) * standard_normal(s, F.col("event_id"), F.col("trial"), F.lit(-1), F.lit(r))
              for r in played}
    own = {f"own_{r}": standard_normal(s, F.col("event_id"), F.col("trial"), F.col("player_id"), F.lit(r)) for r in played}
    draws = trials.withColumns(shared | own)
    return draws.select("*", F.inline("models")).select(
        "event_id", "model_type", "trial", "player_id",
        F.array(*[-F.col("mu") + F.col(f"shared_{r}") + F.col("sigma") * F.col(f"own_{r}") for r in played]).alias("round_scores"),
    )


COUNTS = ("wins", "top5", "top10", "top25", "missed_cut")


def _simulate_block_fn(keys: tuple[str, ...], columns: list[str], n_trials: int, seed: int, cfg: Config):
    # Only plain values enter the closure, so Python workers need nothing but NumPy and pandas.
    rounds = int(cfg.forecast.rounds)
    cut_after = int(cfg.forecast.cut_after)
    cut_top_n = int(cfg.forecast.cut_top_n)
    cut_within = np.float32(cfg.forecast.cut_within)
    ks = (1, 5, 10, 25)
    per_block = int(cfg.forecast.block_trials)
    cells = int(cfg.forecast.cells_per_task)
    # Trials whose draws are held at once, and those evaluated at once: their arrays stay in a core's cache, and a
    # byte counts an entrant's hits.
    drawn_at_once, most_at_once = 1000, 250
    # Added to the total of an entrant who missed the cut: more strokes than any survivor takes.
    eliminated = np.float32(1e30)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # In the order of the draws' columns, a model that covers the whole field reads them without copying.
        pdf = pdf.sort_values("player_id", kind="stable")
        block = int(pdf["block"].iloc[0])
        n_here = min(per_block, n_trials - block * per_block)
        fields = []
        for _, field in pdf.groupby(list(keys), sort=True):
            players = np.sort(field["player_id"].unique())
            situations = [(rows, np.zeros((len(COUNTS), len(rows)), dtype=np.int64))
                          for _, rows in field.groupby(["model_type", "after_round"], sort=True)]
            fields.append((len(players), situations, [counter(rows, players, hits) for rows, hits in situations]))
        # Working space for all trials: new arrays for every few of them would cost as much as the sums in them.
        largest = max(n * min(max(1, cells // n), most_at_once) for n, _, _ in fields)
        space = [np.empty(largest, dtype=np.float32) for _ in range(7)]
        hit = np.empty(largest, dtype=bool)
        for first in range(0, n_here, drawn_at_once):
            trials = min(drawn_at_once, n_here - first)

            def streams(first: int = first) -> list[np.random.Generator]:
                return [np.random.default_rng([int(seed), block, first, part]) for part in (0, 1)]

            # Each trial of a field of n takes the next n values of two streams, whichever task runs it and however
            # many values are held.  Tournaments do not meet, so they share the streams; a field too large for the
            # values held draws them again, piece by piece.
            held = max((trials * n for n, _, _ in fields if trials * n <= cells), default=0)
            shared = [stream.standard_normal(held, dtype=np.float32) for stream in streams()]
            for n, _, counters in fields:
                if trials * n <= held:
                    pieces = [[part[:trials * n].reshape(trials, n) for part in shared]]
                else:
                    own, step = streams(), max(1, cells // n)
                    pieces = ([stream.standard_normal((min(step, trials - done), n), dtype=np.float32) for stream in own]
                              for done in range(0, trials, step))
                for draws in pieces:
                    for count in counters:
                        count(*draws, space, hit)
        out = [rows[[*keys, "model_type", "after_round", "player_id"]].assign(trials=n_here, **dict(zip(COUNTS, hits, strict=True)))
               for _, situations, _ in fields for rows, hits in situations]
        return pd.concat(out, ignore_index=True)[columns]

    def per_entrant(hits: np.ndarray) -> np.ndarray:
        """Trials in which each entrant was hit; a byte holds the sum, as no more trials are evaluated at once."""
        return hits.view(np.uint8).sum(axis=0, dtype=np.uint8)

    def counter(rows: pd.DataFrame, players: np.ndarray, out: np.ndarray):
        """A function that adds the wins, top finishes and missed cuts of every entrant over the drawn trials to ``out``."""
        after_round = int(rows["after_round"].iloc[0])
        to_cut = max(cut_after - after_round, 0)
        to_end = rounds - max(cut_after, after_round)
        score = rows["score"].to_numpy(dtype=np.float64)
        made_cut = rows["made_cut"].to_numpy(dtype=bool)
        live = np.flatnonzero(~np.isnan(score) & (made_cut | (to_cut > 0)))
        # Those who are out, or past a cut that they missed, miss it in every trial.
        never = np.ones(len(rows), dtype=bool) if to_cut else ~made_cut
        if to_cut:
            never[live] = False
        # Cut and finish depend on the sums of rounds before and after the cut only.
        # A sum of m independent standard normals is sqrt(m) times one, so two
        # draws per entrant and trial carry the whole distribution.  The shared
        # round difficulty moves every entrant equally, so it changes no cut,
        # rank or probability and is left out here, like the leader's score.
        mu = rows["mu"].to_numpy(dtype=np.float64)[live]
        sigma = rows["sigma"].to_numpy(dtype=np.float64)[live]
        start = score[live] - (score[live].min() if len(live) else 0.0) - to_cut * mu
        of_entrants = [sigma * np.sqrt(to_end), start - to_end * mu]
        if to_cut:
            of_entrants = [sigma * np.sqrt(to_end), -to_end * mu, sigma * np.sqrt(to_cut), start]
        columns_of = np.searchsorted(players, rows["player_id"].to_numpy()[live])
        everyone = np.array_equal(columns_of, np.arange(len(players)))

        def scaled(draws: np.ndarray, scale: np.ndarray, shift: np.ndarray, result: np.ndarray) -> None:
            if everyone:
                np.multiply(draws, scale, out=result)
            else:
                np.take(draws, columns_of, axis=1, out=result, mode="clip")
                result *= scale
            result += shift

        def count(early: np.ndarray, late: np.ndarray, space: list[np.ndarray], hit: np.ndarray) -> None:
            out[-1, never] += len(early)
            if not len(live):
                return
            step = min(len(late), most_at_once)
            total, first, ordered, *known = (part[:step * len(live)].reshape(step, -1) for part in space)
            hit = hit[:step * len(live)].reshape(step, -1)
            # Repeated for every trial, as whole arrays combine faster than an array and a row.
            for values, row in zip(known, of_entrants, strict=False):
                values[...] = row
            hits = np.zeros((len(COUNTS), len(live)), dtype=np.int64)
            for done in range(0, len(late), step):
                n = min(step, len(late) - done)
                if n < step:
                    total, first, ordered, hit, *known = (part[:n] for part in (total, first, ordered, hit, *known))
                scaled(late[done:done + n], known[0], known[1], total)
                if to_cut:
                    scaled(early[done:done + n], known[2], known[3], first)
                    total += first
                    if len(live) >= cut_top_n:
                        ordered[...] = first
                        ordered.sort(axis=1)
                        line = np.maximum(ordered[:, cut_top_n - 1], ordered[:, 0] + cut_within)
                        np.greater(first, line[:, None], out=hit)
                        total += np.multiply(hit, eliminated, out=first)
                        hits[-1] += per_entrant(hit)
                # Continuous draws do not tie, so "within the first k" is "at most the
                # k-th smallest survivor total".  One sort of every trial gives all k; for
                # rows as short as a field it is faster than a partial one.
                ordered[...] = total
                ordered.sort(axis=1)
                for i, k in enumerate(ks):
                    limit = np.minimum(ordered[:, min(k, len(live)) - 1], eliminated / 2)
                    hits[i] += per_entrant(np.less_equal(total, limit[:, None], out=hit))
            out[:, live] += hits

        return count

    return run


def simulate_chances(params: DataFrame, keys: tuple[str, ...], n_trials: int, seed: int,
                     cfg: Config = DEFAULT) -> DataFrame:
    """Each entrant's chances in simulated tournaments, from the start or from the scores so far.

    ``keys`` name a tournament.  ``params`` has them with (model_type,
    after_round, player_id, mu, sigma, score, made_cut): the strokes taken in
    the ``after_round`` rounds played, NULL for an entrant who is out, and,
    once the cut has been made, who passed it.  Models and rounds of a
    tournament are compared on the same draws.
    """
    p = cfg.forecast
    situation = [*keys, "model_type", "after_round", "player_id"]
    # Every tournament has the same fixed blocks of trials, so the rows dealt out grow in line with the field.
    # About sixteen tournaments share a block's draws; with few tournaments each task still gets its own.
    blocks = -(-n_trials // p.block_trials)
    slots = params.sparkSession.sparkContext.defaultParallelism
    tournaments = params.select(*keys).distinct().count()
    shares = max(1, -(-tournaments // 16), min(tournaments, -(-4 * slots // blocks)))
    work = params.select(*situation, "mu", "sigma", "score", "made_cut").withColumns({
        "share": F.pmod(F.xxhash64(*keys), F.lit(shares)),
        "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
    })
    # The input rows are few and small while the work per group is heavy, so
    # size-based partition coalescing would put every block in one task.  An
    # explicit partition count (kept by adaptive execution) spreads the
    # blocks over the cluster; the grouping below reuses this partitioning.
    work = work.repartition(int(max(1, min(blocks * shares, max(4 * slots, blocks * shares // 8)))), "share", "block")
    schema = T.StructType([params.schema[c] for c in situation]
                          + [T.StructField(c, T.LongType()) for c in ("trials", *COUNTS)])
    counts = work.groupBy("share", "block").applyInPandas(
        _simulate_block_fn(tuple(keys), schema.names, n_trials, seed, cfg), schema
    )
    totals = counts.groupBy(*situation).agg(*[F.sum(c).alias(c) for c in ("trials", *COUNTS)])
    chances = ("win_pct", "top5_pct", "top10_pct", "top25_pct", "miss_cut_pct")
    return totals.select(*situation, *[(F.col(c) / F.col("trials")).alias(s) for c, s in zip(COUNTS, chances, strict=True)])


def before_start(params: DataFrame) -> DataFrame:
    """``params`` of tournaments that have not begun, as ``simulate_chances`` takes them."""
    return params.withColumns({"after_round": F.lit(0), "score": F.lit(0.0), "made_cut": F.lit(False)})


def simulate_outcomes(params: DataFrame, names: DataFrame, n_trials: int | None = None, seed: int | None = None,
                      cfg: Config = DEFAULT) -> DataFrame:
    """Probabilities of winning, top-5/10/25 finishes and missing the cut per entrant and model.

    ``params`` has (event_id, model_type, player_id, mu, sigma); ``names`` maps
    (event_id, player_id) to player_name.
    """
    p = cfg.forecast
    n_trials = p.n_trials if n_trials is None else int(n_trials)
    seed = p.seed if seed is None else int(seed)
    chances = simulate_chances(before_start(params), ("event_id",), n_trials, seed, cfg)
    return (
        chances.join(params.select("event_id", "model_type", "player_id", "mu", "sigma"),
                     ["event_id", "model_type", "player_id"])
        .join(names.select("event_id", "player_id", "player_name").dropDuplicates(["event_id", "player_id"]),
              ["event_id", "player_id"], "left")
        .select(
            "event_id", "model_type", "player_id", "player_name",
            "win_pct", "top5_pct", "top10_pct", "top25_pct", "miss_cut_pct", "mu", "sigma",
        )
    )


def situations_in_play(params: DataFrame, rounds: DataFrame, cut: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Past editions as they stood after every round but the last, as ``simulate_chances`` takes them.

    An entrant without a score in one of the rounds played is out and has a NULL score.
    """
    played = range(1, cfg.forecast.rounds)
    scores = rounds.groupBy(*EDITION, "player_id").agg(
        *[F.max(F.when(F.col("round_num") == r, F.col("round_score"))).alias(f"_{r}") for r in played]
    )
    standing = F.array(*[
        F.struct(F.lit(k).alias("after_round"), sum((F.col(f"_{r}") for r in range(2, k + 1)), F.col("_1")).alias("score"))
        for k in played
    ])
    entrants = params.join(scores, [*EDITION, "player_id"], "left").join(
        cut.select(*EDITION, "player_id", "made_cut"), [*EDITION, "player_id"]
    )
    return entrants.select(*params.columns, "made_cut", F.inline(standing))
