"""Read and write tables by season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelcast.functions.dates import with_game_date
from panelcast.functions.names import GAME_COLUMNS, require_columns
from panelcast.functions.numbers import nan_to_null
from panelcast.operators.joins import broadcast_if_small
from panelcast.operators.normalize import normalize_logs
from panelcast.operators.schedule import games_in_plays
from panelcast.sources import files
from panelcast.sources.tables import read_table, table_path


def write_partitioned_by_season(df: DataFrame, path: str) -> None:
    """Write a new table partitioned by season.

    Each task writes its own rows. Repartitioning by season first would limit parallelism to one task per season.
    """
    df.write.partitionBy("season").parquet(path)


def overwrite_season_partition(df: DataFrame, path: str, season: int) -> None:
    """Overwrite a table's ``season`` partition with the matching rows of ``df``.

    Other partitions are unaffected. The old files are kept until the new ones are written, and an
    interrupted run is safe to retry.
    """
    df = df.filter(col("season") == _season_partition_value(season))
    if df.isEmpty():
        df.drop("season").write.parquet(f"{path}/season={season}", mode="overwrite")
    else:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy="season"
        )


def read_season(
    spark: SparkSession, path: str, season: int, schema: StructType | None = None
) -> DataFrame:
    """Read one season of the table at ``path``, with partition pruning if it is partitioned by season."""
    season_filter = col("season") == _season_partition_value(season)
    if schema is None:
        return nan_to_null(spark.read.parquet(path).filter(season_filter))
    return nan_to_null(
        spark.read.schema(schema)
        .parquet(path)
        .filter(season_filter)
        .select(*schema.names)
    )


def load_season(
    spark: SparkSession, data_dir: str, table: str, season: int
) -> DataFrame:
    """Load one season from ``<table>_<season>.parquet`` if it exists, otherwise from the full table."""
    season_table = f"{table}_{_season_partition_value(season)}"
    if files.exists(spark, table_path(data_dir, season_table)):
        return read_table(spark, data_dir, season_table).withColumn(
            "season", lit(season)
        )
    return read_season(spark, table_path(data_dir, table), season)


def load_logs(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """Load one season of ``player_stats`` as normalized game logs."""
    return normalize_logs(load_season(spark, data_dir, "player_stats", season))


def load_schedule(
    spark: SparkSession, data_dir: str, season: int, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load a season's published schedule, or derive one from play-by-play data if there is none."""
    candidates = (f"game_schedule_{_season_partition_value(season)}", "game_schedule")
    if any(files.exists(spark, table_path(data_dir, name)) for name in candidates):
        published = load_season(spark, data_dir, "game_schedule", season)
        if not published.isEmpty():
            return with_game_date(published, date_formats)
    plays = load_season(spark, data_dir, "play_by_play", season)
    _require_game_columns(plays, season)
    return games_in_plays(with_game_date(plays, date_formats))


def build_full_schedule(schedule: DataFrame, plays: DataFrame) -> DataFrame:
    """Union the published games with games derived from plays for unscheduled seasons, tagged by ``source``."""
    published = with_game_date(schedule).withColumn("source", lit("schedule"))
    unmatched_plays = plays.join(
        broadcast_if_small(schedule.select("season").distinct()), "season", "left_anti"
    )
    if set(GAME_COLUMNS) <= set(plays.columns):
        derived = games_in_plays(unmatched_plays, by=["season"]).withColumn(
            "source", lit("plays")
        )
        return published.unionByName(derived, allowMissingColumns=True)
    season = unmatched_plays.agg(F.min("season")).first()[0]
    if season is not None:
        _require_game_columns(plays, season)
    return published


def _require_game_columns(plays: DataFrame, season: int) -> None:
    require_columns(
        plays.columns,
        GAME_COLUMNS,
        f"Season {season} has no schedule, and its plays lack columns",
    )


def _season_partition_value(season: int | None) -> int:
    if season is None:
        raise ValueError("Name the season to load")
    return int(season)
