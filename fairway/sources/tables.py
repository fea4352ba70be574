"""Raw tables as landed by the feeds, and their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Round measures arrive as text inside one nullable struct per round.
ROUND_MEASURES = ("score", "sg_total", "sg_ott", "sg_app", "sg_arg", "sg_putt", "driving_acc", "driving_dist")
ROUND_STRUCT = T.StructType([T.StructField(name, T.StringType()) for name in ROUND_MEASURES])

# Declared schema of one record of the nested historical scores feed.
ROUND_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("fin_text", T.StringType()),
        T.StructField("round_1", ROUND_STRUCT),
        T.StructField("round_2", ROUND_STRUCT),
        T.StructField("round_3", ROUND_STRUCT),
        T.StructField("round_4", ROUND_STRUCT),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Columns every raw table must carry for the jobs to run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "golfers": ("player_id", "player_name", "country", "country_code", "amateur"),
    "rating_feed": (
        "player_id", "player_name", "country", "primary_tour", "vendor_rank", "owgr_rank", "skill_estimate", "am",
    ),
    "skill_feed": (
        "player_id", "player_name", "sg_ott", "sg_app", "sg_arg", "sg_putt", "sg_total", "driving_acc", "driving_dist",
    ),
    "approach_feed": (
        "player_id", "player_name",
        "app_50_100_fw_sg_per_shot", "app_100_150_fw_sg_per_shot", "app_150_200_fw_sg_per_shot",
        "app_over_200_fw_sg_per_shot", "app_under_150_rgh_sg_per_shot", "app_over_150_rgh_sg_per_shot",
    ),
    "tournaments": ("event_id", "season", "event_name", "course_name", "tour", "start_ts", "is_anomalous"),
    "round_feed": (
        "event_id", "season", "player_id", "player_name", "fin_text",
        "round_1", "round_2", "round_3", "round_4", "fetched_at",
    ),
    "forecast_archive": (
        "event_id", "season", "player_id", "player_name", "fin_text",
        "win", "top_3", "top_5", "top_10", "top_20", "top_30", "make_cut", "first_round_leader",
    ),
    "field_feed": (
        "event_id", "season", "event_name", "player_id", "player_name", "country", "am",
        "vendor_rank", "owgr_rank", "fetched_at",
    ),
    "decomposition_feed": (
        "event_id", "event_name", "player_id", "player_name", "timing_adjustment", "baseline_pred", "final_pred",
    ),
    "vendor_forecast": (
        "event_id", "season", "model_key", "player_id", "player_name",
        "win", "top_5", "top_10", "make_cut", "fetched_at",
    ),
}

RAW_TABLES = tuple(REQUIRED_COLUMNS)


class MissingTableError(RuntimeError):
    """A job's required input table is missing or empty."""


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` in ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table; filters and projections push down to the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a table, or ``None`` when it does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_required(spark: SparkSession, path: str, what: str | None = None) -> DataFrame:
    """Scan a table and raise when it is missing or holds no rows."""
    df = try_read(spark, path)
    if df is None:
        raise MissingTableError(f"{what or path} is missing")
    if df.isEmpty():
        raise MissingTableError(f"{what or path} is empty")
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when an input DataFrame holds no rows; return it unchanged otherwise."""
    if df.isEmpty():
        raise MissingTableError(f"{what} is empty")
    return df
