"""Jobs that load, clean and store the feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.dates import date_status, parse_date
from panelcast.functions.names import GAME_COLUMNS, SLATE_COLUMNS, STATS
from panelcast.operators import maintenance
from panelcast.operators.normalize import normalize_logs, split_invalid_dates
from panelcast.operators.schedule import games_in_plays
from panelcast.plans.defaults import LOAD_CUTOFF, SEASON, loaded_before
from panelcast.sources import seasons, slate_files
from panelcast.sources.stored import BatchTable, KeyedTable
from panelcast.sources.tables import read_table
from panelcast.workspace import make_unique_path

logger = logging.getLogger(__name__)

SCHEDULE_NUMERIC_COLUMNS = (
    "total",
    "spread",
    "pace",
    "plays",
    "weather_wind",
    "team_implied_total",
)
LOG_COLUMNS = ("row_id", "season", *SLATE_COLUMNS, *STATS, "loaded_at")


def load_season_stats(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Write player stats partitioned by season, then read only the requested partition."""
    return _store_and_load(spark, data_dir, "player_stats", season)


def load_season_plays(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Write play-by-play data partitioned by season, then read only the requested partition."""
    return _store_and_load(spark, data_dir, "play_by_play", season)


def load_schedule_or_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each season's published schedule, falling back to games derived from play-by-play data."""
    schedule, plays = (
        read_table(spark, data_dir, name) for name in ("game_schedule", "play_by_play")
    )
    games = seasons.build_full_schedule(schedule, plays)
    return games.select("season", "source", *GAME_COLUMNS, *SCHEDULE_NUMERIC_COLUMNS)


def schedule_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct games in the play-by-play data."""
    return games_in_plays(read_table(spark, data_dir, "play_by_play"))


def read_slate_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from valid slate files and write the list of rejected files to the shared directory."""
    submitted_files = read_table(spark, data_dir, "slate_files")
    _write_quarantine(
        slate_files.find_rejected_files(submitted_files), "rejected-slate-files"
    )
    return slate_files.parse_valid_records(submitted_files)


def rejected_slate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid slate files, each with a rejection reason for its sender."""
    return slate_files.find_rejected_files(read_table(spark, data_dir, "slate_files"))


def parse_game_dates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each scout record's raw date, parsed date and parse status. If ``strict``, invalid dates fail the job."""
    raw_date = col("game_date")
    return read_table(spark, data_dir, "scout_stats").select(
        "line_id",
        raw_date.alias("raw_date"),
        parse_date(raw_date, strict).alias("game_date"),
        date_status(raw_date).alias("status"),
    )


def normalize_stat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the scout feed to the game log schema, quarantining rows with invalid dates in the shared directory."""
    valid_df, invalid_df = split_invalid_dates(
        read_table(spark, data_dir, "scout_stats")
    )
    _write_quarantine(invalid_df, "quarantined-scout-lines")
    return normalize_logs(valid_df).select(
        "line_id", *SLATE_COLUMNS, *STATS, "scout_note"
    )


def merge_scout_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main feed, then insert scout records whose (player, game) key is not already present."""
    base_dir = make_unique_path(spark, "merged-logs")
    table = BatchTable(spark, f"{base_dir}/logs")
    table.append(
        maintenance.normalize_with_source(
            read_table(spark, data_dir, "player_stats"), "main", "row_id"
        )
    )
    quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["line_id"])
    maintenance.insert_missing_lines(
        table,
        read_table(spark, data_dir, "scout_stats"),
        "scout",
        "line_id",
        quarantine,
    )
    return table.read()


def upsert_latest_stats(
    spark: SparkSession, data_dir: str, cutoff: str = LOAD_CUTOFF
) -> DataFrame:
    """Upsert the initial load, then the incremental batch, and return the latest record per player and game."""
    base_dir = make_unique_path(spark, "current-lines")
    table = maintenance.open_current_lines_table(spark, f"{base_dir}/lines")
    quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["row_id"])
    stats = read_table(spark, data_dir, "player_stats")
    for batch_filter in (loaded_before(cutoff), f"NOT {loaded_before(cutoff)}"):
        maintenance.upsert_lines(table, stats.filter(batch_filter), quarantine)
    return table.read().select(*LOG_COLUMNS)


def reload_one_season(
    spark: SparkSession, data_dir: str, season: int = SEASON, cutoff: str = LOAD_CUTOFF
) -> DataFrame:
    """Write the initial load partitioned by season, then overwrite one partition with all of its source rows."""
    path = make_unique_path(spark, "player_stats")
    stats = read_table(spark, data_dir, "player_stats")
    seasons.write_partitioned_by_season(stats.filter(loaded_before(cutoff)), path)
    seasons.overwrite_season_partition(stats, path, season)
    stored_df = spark.read.schema(stats.schema).parquet(path)
    return stored_df.select(
        "row_id",
        "season",
        "player_id",
        "game_id",
        "game_date",
        "targets",
        "receptions",
        "receiving_yards",
        "loaded_at",
    )


def _store_and_load(
    spark: SparkSession, data_dir: str, table_name: str, season: int
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    path = make_unique_path(spark, table_name)
    seasons.write_partitioned_by_season(df, path)
    return seasons.read_season(spark, path, season, df.schema)


def _write_quarantine(df: DataFrame, path_prefix: str) -> None:
    path = make_unique_path(df.sparkSession, path_prefix)
    df.write.parquet(path)
    logger.info("Unusable input is listed in %s", path)
