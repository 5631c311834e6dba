"""Readers for the input tables, stored as Parquet files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.numbers import nan_to_null
from panelcast.operators.normalize import normalize_logs

# Explicit schemas for feeds that can also be read as streams, which do not use schema inference.
FEED_SCHEMAS = {
    "player_stats": """
        row_id BIGINT, season INT, week_no INT, player_id STRING, player_name STRING, pos STRING,
        game_id STRING, game_date TIMESTAMP_NTZ, team STRING, opp STRING, targets DOUBLE, receptions DOUBLE,
        receiving_yards DOUBLE, receiving_tds DOUBLE, carries DOUBLE, rushing_yards DOUBLE, snap_count DOUBLE,
        snap_pct DOUBLE, routes DOUBLE, is_starter INT, loaded_at TIMESTAMP_NTZ""",
    "play_by_play": """
        game_id STRING, play_no INT, season INT, game_date TIMESTAMP_NTZ, home_team STRING, away_team STRING,
        def_team STRING, play_type STRING, yards_gained DOUBLE, yards_after_catch DOUBLE, epa DOUBLE,
        play_text STRING""",
    "next_games": """
        slate_id BIGINT, player_id STRING, player_name STRING, game_id STRING, game_date TIMESTAMP_NTZ,
        team STRING, opp STRING""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its source column names, converting NaN to null."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all seasons of ``player_stats`` as normalized game logs."""
    return normalize_logs(spark.read.parquet(table_path(data_dir, "player_stats")))
