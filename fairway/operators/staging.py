"""Staging: typed, cleaned views of the raw feeds.

Keys are taken as delivered; measures are parsed leniently, so unreadable text
and NaN become NULL.  Nothing here shuffles except the de-duplication of
re-fetched round records, which shuffles once on the record key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairway.config import DEFAULT, Config
from fairway.functions.parsing import flag_is_one, lenient_double, nan_to_null, strip_space, whole_number
from fairway.sources.tables import ROUND_MEASURES

RECORD_KEY = ("event_id", "season", "player_id")
ROUND_KEY = RECORD_KEY + ("round_num",)

STAGED_ROUND_COLUMNS = (
    "event_id", "season", "player_id", "round_num", "player_name", "fin_text",
    "round_score", "sg_total", "sg_ott", "sg_app", "sg_arg", "sg_putt", "driving_acc", "driving_dist",
    "is_anomalous", "fetched_at",
)


def _anomalous(season: Column, cfg: Config) -> Column:
    return season.isin(list(cfg.seasons.anomalous))


def _played_rounds(records: DataFrame, n_rounds: int = 4) -> DataFrame:
    """One row per non-null ``round_k`` struct of each record, with ``round_num = k``.

    ``inline`` over a fixed four-element array is a generator, so the step is
    narrow: no shuffle, one pass over the records.
    """
    rounds = F.array(
        *[F.struct(F.lit(k).alias("round_num"), F.col(f"round_{k}").alias("r")) for k in range(1, n_rounds + 1)]
    )
    keep = [c for c in records.columns if not c.startswith("round_")]
    return records.select(*keep, F.inline(rounds)).where(F.col("r").isNotNull())


def land_rounds(round_feed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Raw landing of the nested scores feed: one text row per played round.

    Repeated and re-fetched records are all kept; values are copied as text.
    """
    flat = _played_rounds(round_feed)
    return flat.select(
        "event_id", "season", "player_id", "player_name", "fin_text",
        F.col("round_num").cast("int").alias("round_num"),
        *[F.col(f"r.{m}").alias(m) for m in ROUND_MEASURES],
        _anomalous(F.col("season"), cfg).alias("is_anomalous"),
        "fetched_at",
    )


def played_round_count(n_rounds: int = 4) -> Column:
    """Number of non-null round structs of a record."""
    total = F.lit(0)
    for k in range(1, n_rounds + 1):
        total = total + F.col(f"round_{k}").isNotNull().cast("int")
    return total


def latest_records(round_feed: DataFrame) -> DataFrame:
    """Keep the latest fetch of each (event, season, player) record.

    Records fetched at the same instant should be repeats; when they are not,
    the one with more played rounds wins, then the greater name and finish
    text, so the choice never depends on partitioning.  ``row_number() = 1``
    is planned with a partial per-partition top-1 before the shuffle, so
    repeats and stale fetches are dropped map-side.
    """
    w = Window.partitionBy(*RECORD_KEY).orderBy(
        F.col("fetched_at").desc(), played_round_count().desc(),
        F.col("player_name").desc_nulls_last(), F.col("fin_text").desc_nulls_last(),
    )
    return round_feed.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def type_rounds(flat: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Parse the round structs of flattened records into typed columns."""
    measures = {"round_score": "score", **{m: m for m in ROUND_MEASURES if m != "score"}}
    return flat.select(
        "event_id", "season", "player_id",
        F.col("round_num").cast("int").alias("round_num"),
        "player_name", "fin_text",
        *[lenient_double(F.col(f"r.{src}")).alias(dst) for dst, src in measures.items()],
        _anomalous(F.col("season"), cfg).alias("is_anomalous"),
        "fetched_at",
    )


def stage_rounds(round_feed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Typed, de-duplicated rounds: latest fetch per record, one row per played round."""
    return type_rounds(_played_rounds(latest_records(round_feed)), cfg)


def stage_players(golfers: DataFrame) -> DataFrame:
    """Player list with a boolean amateur flag; other columns as delivered."""
    return golfers.select(
        "player_id", "player_name", "country", "country_code",
        flag_is_one(F.col("amateur")).alias("is_amateur"),
    )


def stage_rankings(rating_feed: DataFrame) -> DataFrame:
    """Vendor ratings: strict vendor rank, lenient world rank, NaN-free overall rating, amateur flag."""
    return rating_feed.select(
        "player_id", "player_name", "country", "primary_tour",
        F.col("vendor_rank").cast("int").alias("vendor_rank"),
        whole_number(F.col("owgr_rank")).alias("owgr_rank"),
        nan_to_null(F.col("skill_estimate")).alias("sg_overall_rolling"),
        flag_is_one(F.col("am")).alias("is_amateur"),
    )


SKILL_MEASURES = ("sg_ott", "sg_app", "sg_arg", "sg_putt", "sg_total", "driving_acc", "driving_dist")


def stage_skills(skill_feed: DataFrame) -> DataFrame:
    """Current skill snapshot with NaN measures as NULL; nothing defaulted or recomputed."""
    return skill_feed.select(
        "player_id", "player_name", *[nan_to_null(F.col(c)).alias(c) for c in SKILL_MEASURES]
    )


APPROACH_BUCKETS = ("50_100_fw", "100_150_fw", "150_200_fw", "over_200_fw", "under_150_rgh", "over_150_rgh")


def stage_approach(approach_feed: DataFrame) -> DataFrame:
    """Approach skill with the six distance-and-lie buckets under short names, NaN as NULL."""
    return approach_feed.select(
        "player_id", "player_name",
        *[nan_to_null(F.col(f"app_{b}_sg_per_shot")).alias(f"sg_{b}") for b in APPROACH_BUCKETS],
    )


def stage_decompositions(decomposition_feed: DataFrame) -> DataFrame:
    """Vendor forecast breakdown per event and player, NaN as NULL."""
    return decomposition_feed.select(
        "event_id", "event_name", "player_id", "player_name",
        *[nan_to_null(F.col(c)).alias(c) for c in ("timing_adjustment", "baseline_pred", "final_pred")],
    )


ARCHIVE_PROBABILITIES = (
    ("win", "win_pct"), ("top_3", "top3_pct"), ("top_5", "top5_pct"), ("top_10", "top10_pct"),
    ("top_20", "top20_pct"), ("top_30", "top30_pct"), ("make_cut", "make_cut_pct"),
    ("first_round_leader", "first_round_leader_pct"),
)


def stage_forecast_archive(forecast_archive: DataFrame) -> DataFrame:
    """Archived pre-event probabilities (percent) per entrant and edition, NaN as NULL."""
    return forecast_archive.select(
        "event_id", "season", "player_id", "player_name", "fin_text",
        *[nan_to_null(F.col(src)).alias(dst) for src, dst in ARCHIVE_PROBABILITIES],
    )


PREFERRED_MODEL = "baseline_history_fit"
FALLBACK_MODEL = "baseline"


def choose_vendor_forecast(vendor_forecast: DataFrame) -> DataFrame:
    """Per event, the history-fit forecast when it has rows, else the baseline forecast.

    An anti-join against the events that have history-fit rows replaces a
    per-event window, so the flagship event never lands in a single task.
    """
    preferred = vendor_forecast.where(F.col("model_key") == PREFERRED_MODEL)
    fallback = vendor_forecast.where(F.col("model_key") == FALLBACK_MODEL).join(
        preferred.select("event_id").distinct(), "event_id", "left_anti"
    )
    chosen = preferred.unionByName(fallback)
    return chosen.select(
        "event_id", "season", "player_id", "player_name",
        nan_to_null(F.col("win")).alias("win_pct"),
        nan_to_null(F.col("top_5")).alias("top5_pct"),
        nan_to_null(F.col("top_10")).alias("top10_pct"),
        nan_to_null(F.col("make_cut")).alias("make_cut_pct"),
        F.col("model_key").alias("source_model"),
    )


def matching_snapshots(field_feed: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Roster rows whose snapshot names the event the calendar says it is for.

    A snapshot is the rows sharing (event_id, fetched_at).  It matches when its
    event name, lower-cased, contains the calendar's lower-cased name for that
    event and season.
    """
    calendar = tournaments.select(
        "event_id", "season", F.lower(F.col("event_name")).alias("_calendar_name")
    ).dropDuplicates(["event_id", "season", "_calendar_name"])
    joined = field_feed.join(calendar, ["event_id", "season"], "inner")
    return joined.where(F.lower(F.col("event_name")).contains(F.col("_calendar_name"))).drop("_calendar_name")


def snapshot_order(matching: DataFrame) -> DataFrame:
    """Matching snapshots per event numbered from the latest (1) backwards.

    The window runs over distinct (event, fetched_at) pairs, a few per event.
    """
    snaps = matching.select("event_id", "fetched_at").distinct()
    w = Window.partitionBy("event_id").orderBy(F.col("fetched_at").desc())
    return snaps.withColumn("snapshot_age", F.row_number().over(w))


def _typed_roster(rows: DataFrame) -> DataFrame:
    return rows.select(
        "event_id", "season",
        strip_space(F.col("event_name")).alias("event_name"),
        "player_id", "player_name", "country",
        flag_is_one(F.col("am")).alias("is_amateur"),
        F.col("vendor_rank").cast("int").alias("vendor_rank"),
        F.col("owgr_rank").cast("int").alias("owgr_rank"),
        F.col("fetched_at").alias("snapshot_at"),
    )


def current_event_field(field_feed: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Roster of each upcoming edition: its latest matching snapshot."""
    matching = matching_snapshots(field_feed, tournaments)
    latest = snapshot_order(matching).where("snapshot_age = 1").drop("snapshot_age")
    rows = matching.join(latest, ["event_id", "fetched_at"], "left_semi")
    return _typed_roster(rows).dropDuplicates(["event_id", "player_id"])


def roster_changes(field_feed: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Players added or removed between each event's two latest matching snapshots.

    Players are compared by id, so a changed spelling is not a change.  With a
    single snapshot the previous roster is empty.
    """
    matching = matching_snapshots(field_feed, tournaments)
    order = snapshot_order(matching).where("snapshot_age <= 2")
    rows = matching.join(order, ["event_id", "fetched_at"], "inner").select(
        "event_id", "player_id", "player_name", "fetched_at", "snapshot_age"
    )
    latest_at = order.where("snapshot_age = 1").select("event_id", F.col("fetched_at").alias("snapshot_at"))
    latest = rows.where("snapshot_age = 1").dropDuplicates(["event_id", "player_id"]).select(
        "event_id", "player_id", F.col("player_name").alias("latest_name"), F.lit(True).alias("in_latest")
    )
    previous = rows.where("snapshot_age = 2").dropDuplicates(["event_id", "player_id"]).select(
        "event_id", "player_id", F.col("player_name").alias("previous_name"), F.lit(True).alias("in_previous")
    )
    diff = latest.join(previous, ["event_id", "player_id"], "full_outer").where(
        F.col("in_latest").isNull() | F.col("in_previous").isNull()
    )
    return diff.join(latest_at, "event_id", "inner").select(
        "event_id", "player_id",
        F.when(F.col("in_latest"), F.col("latest_name")).otherwise(F.col("previous_name")).alias("player_name"),
        F.when(F.col("in_latest"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        "snapshot_at",
    )


def roster_history(field_feed: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Every unbroken stay of a player in the roster of an upcoming edition, from all of its matching snapshots.

    Snapshots are numbered per edition.  A player's snapshot number minus the count of the player's snapshots so far
    stays the same as long as no snapshot lacks the player, so it names the stay.  ``left_at`` is the first snapshot
    without the player, and ``at_start`` tells whether the last snapshot at or before the edition's start has them.
    """
    edition = ["event_id", "season"]
    matching = matching_snapshots(field_feed, tournaments)
    # One row per edition and snapshot, a few each.
    in_time = Window.partitionBy(*edition).orderBy("fetched_at")
    snapshots = matching.select(*edition, "fetched_at").distinct().withColumn("number", F.row_number().over(in_time))
    starts = tournaments.groupBy(*edition).agg(F.min("start_ts").alias("start_ts"))
    known = snapshots.join(starts, edition).where("fetched_at <= start_ts").groupBy(*edition).agg(F.max("number").alias("start_number"))

    seen = matching.groupBy(*edition, "player_id", "fetched_at").agg(F.max("player_name").alias("player_name"))
    seen = seen.join(snapshots, [*edition, "fetched_at"])
    so_far = F.row_number().over(Window.partitionBy(*edition, "player_id").orderBy("number"))
    stays = seen.withColumn("stay", F.col("number") - so_far).groupBy(*edition, "player_id", "stay").agg(
        F.max_by("player_name", "number").alias("player_name"),
        F.min("fetched_at").alias("joined_at"), F.max("fetched_at").alias("last_seen_at"),
        F.min("number").alias("first_number"), F.max("number").alias("last_number"),
    )
    following = snapshots.select(*edition, F.col("fetched_at").alias("left_at"), (F.col("number") - 1).alias("last_number"))
    at_start = F.coalesce(F.col("start_number").between(F.col("first_number"), F.col("last_number")), F.lit(False))
    return stays.join(following, [*edition, "last_number"], "left").join(known, edition, "left").select(
        *edition, "player_id", "player_name", "joined_at", "last_seen_at", "left_at", at_start.alias("at_start"))
