"""Jobs that select the games and players to forecast and compute their features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.names import GAME_COLUMNS, SLATE_COLUMNS, STATS
from panelcast.operators.schedule import (
    games_in_plays,
    games_to_forecast,
    last_date_rows,
)
from panelcast.operators.slate import (
    DEFAULT_SEED,
    build_slate,
    build_two_sided_slate,
    fallback_players,
    first_future_games,
)
from panelcast.operators.upcoming import (
    SOURCE_KEYS,
    append_slate,
    features_for_slate,
    history_depth,
)
from panelcast.plans.defaults import SEASON, UNSCHEDULED_SEASON
from panelcast.sources.seasons import load_logs, load_season
from panelcast.sources.tables import read_logs, read_table
from panelcast.workspace import materialize

logger = logging.getLogger(__name__)


def upcoming_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's games after its latest stats, falling back to its opening-day games if there are none."""
    games = games_to_forecast(
        read_table(spark, data_dir, "game_schedule"),
        read_logs(spark, data_dir),
        by=["season"],
    )
    return games.select("season", *GAME_COLUMNS, "reason")


def recent_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stat rows from each season's latest game date."""
    roster = last_date_rows(read_logs(spark, data_dir), by=["season"])
    return roster.select(
        "row_id", "season", "player_id", "player_name", "game_date", "team"
    )


def build_next_slate(
    spark: SparkSession, data_dir: str, season: int = SEASON, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a season's slate, pairing each game to forecast with one team's recent players or a fallback sample."""
    schedule = load_season(spark, data_dir, "game_schedule", season)
    slate = materialize(build_slate(load_logs(spark, data_dir, season), schedule, seed))
    logger.info("The slate has %d rows", slate.count())
    return slate


def slate_from_plays(
    spark: SparkSession, data_dir: str, season: int = UNSCHEDULED_SEASON
) -> DataFrame:
    """Build the slate from play-by-play data for a season with no published schedule."""
    games = games_in_plays(load_season(spark, data_dir, "play_by_play", season))
    return build_slate(load_logs(spark, data_dir, season), games)


def sample_fallback_players(
    spark: SparkSession, data_dir: str, season: int = SEASON, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample three recent players, using ``seed``, for each game to forecast where neither team has any."""
    schedule = load_season(spark, data_dir, "game_schedule", season)
    sampled_players = fallback_players(
        load_logs(spark, data_dir, season), schedule, seed
    )
    return sampled_players.select(
        "game_id", "draw_no", "row_id", "player_id", "player_name"
    )


def slate_both_sides(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Build a slate covering both teams in every future game, using each team's latest roster."""
    schedule = load_season(spark, data_dir, "game_schedule", season)
    return build_two_sided_slate(load_logs(spark, data_dir, season), schedule)


def slate_next_game_only(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Filter the input slate to each player's first future game."""
    return first_future_games(
        read_table(spark, data_dir, "next_games"), load_logs(spark, data_dir, season)
    )


def append_slate_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all game logs with the input slate."""
    combined = append_slate(
        read_table(spark, data_dir, "player_stats"),
        read_table(spark, data_dir, "next_games"),
    )
    return combined.select(*SOURCE_KEYS, "season", *SLATE_COLUMNS, *STATS)


def slate_features(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Compute the 46 default features for every row of the input slate's games, using one season of history."""
    stats = load_season(spark, data_dir, "player_stats", season)
    return features_for_slate(stats, read_table(spark, data_dir, "next_games")).rows


def slate_history_depth(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Count the historical games used in each slate row's features, to flag new players and far-future games."""
    stats = load_season(spark, data_dir, "player_stats", season)
    depth = history_depth(stats, read_table(spark, data_dir, "next_games"))
    return depth.drop("player_name", "game_date", "team", "opp")
