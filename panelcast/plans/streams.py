"""Backfills that replay a table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.models.store import ModelStore
from panelcast.models.training import train_models
from panelcast.operators.baselines import player_averages
from panelcast.operators.features import CONTEXT_FEATURES
from panelcast.operators.normalize import normalize_logs
from panelcast.operators.windows import get_feature_names, build_window_features
from panelcast.plans.defaults import SEASON
from panelcast.plans.ingest import LOG_COLUMNS
from panelcast.sources.seasons import load_season
from panelcast.sources.stored import BatchTable, KeyedTable
from panelcast.sources.tables import read_logs, read_table
from panelcast.streaming import jobs
from panelcast.streaming.feeds import run_available_now, replay_table
from panelcast.workspace import materialize, make_unique_path

TRACKED_FORM = tuple(
    build_window_features(widths=[5], stats=("targets", "receptions", "rec_yards"))
)


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed stat rows into the canonical game-log table, partitioned by season."""
    work_dir = make_unique_path(spark, "stream-logs")
    feed = replay_table(spark, data_dir, "player_stats")
    run_available_now(
        jobs.ingest_stats(feed, f"{work_dir}/logs"), f"{work_dir}/checkpoint"
    )
    return (
        spark.read.schema(normalize_logs(feed).schema)
        .parquet(f"{work_dir}/logs")
        .select(*LOG_COLUMNS)
    )


def stream_context_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed stat rows with opponent ratings and game context."""
    work_dir = make_unique_path(spark, "stream-context")
    table = BatchTable(spark, f"{work_dir}/rows")
    context_tables = (
        read_table(spark, data_dir, name)
        for name in ("defense_ratings", "game_schedule")
    )
    feed = replay_table(spark, data_dir, "player_stats")
    columns = ("row_id", "player_id", "game_id", "opp")
    run_available_now(
        jobs.attach_context(feed, *context_tables, columns + CONTEXT_FEATURES, table),
        f"{work_dir}/checkpoint",
    )
    return table.read()


def stream_schedule_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated schedule from the games in a play-by-play stream."""
    work_dir = make_unique_path(spark, "stream-schedule")
    schedule = BatchTable(spark, f"{work_dir}/schedule", cluster_by=jobs.SCHEDULE_ORDER)
    run_available_now(
        jobs.append_new_games(replay_table(spark, data_dir, "play_by_play"), schedule),
        f"{work_dir}/checkpoint",
    )
    return schedule.read()


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each player's five-game form from streamed stat rows, which may arrive out of order."""
    work_dir = make_unique_path(spark, "stream-form")
    history = BatchTable(spark, f"{work_dir}/history", cluster_by=jobs.HISTORY_ORDER)
    form = KeyedTable(spark, f"{work_dir}/form", ["player_id"])
    feed = replay_table(spark, data_dir, "player_stats")
    run_available_now(
        jobs.update_player_form(feed, TRACKED_FORM, history, form),
        f"{work_dir}/checkpoint",
    )
    return form.read().select(
        "player_id", "n_rows", "last_game_date", *get_feature_names(TRACKED_FORM)
    )


def stream_score_slate(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Train and save a receptions model, then use it to score streamed slate rows."""
    work_dir = make_unique_path(spark, "stream-scores")
    stats = load_season(spark, data_dir, "player_stats", season)
    store = ModelStore(spark, f"{work_dir}/models")
    train_models(stats, ["receptions"], store, n_folds=0)
    predictions = BatchTable(spark, f"{work_dir}/predictions")
    slate = replay_table(spark, data_dir, "next_games")
    run_available_now(
        jobs.score_slate_stream(slate, stats, store.load(), predictions),
        f"{work_dir}/checkpoint",
    )
    return predictions.read()


def stream_forecast_error(
    spark: SparkSession, data_dir: str, season: int = SEASON
) -> DataFrame:
    """Track the weekly error of a baseline that forecasts receptions as each player's mean over prior seasons."""
    work_dir = make_unique_path(spark, "stream-error")
    prior_logs = read_logs(spark, data_dir).filter(col("season") < season)
    forecasts = materialize(player_averages(prior_logs, "receptions", "forecast"))
    actuals = replay_table(spark, data_dir, "player_stats").filter(
        col("season") == season
    )
    weekly_errors = BatchTable(spark, f"{work_dir}/weekly")
    run_available_now(
        jobs.track_forecast_error(actuals, forecasts, "receptions", weekly_errors),
        f"{work_dir}/checkpoint",
    )
    return weekly_errors.read()
