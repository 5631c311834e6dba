"""Structured Streaming jobs. Each returns a writer; the caller sets the checkpoint location and trigger.

No watermarks are used, because a stat record may arrive years late and must still be counted. Writes
are exactly-once across restarts: Spark's file sink keeps a commit log, and the stored tables skip
batches that are already committed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from panelcast.functions.names import GAME_COLUMNS, GAME_ORDER, STATS
from panelcast.functions.numbers import fill_missing_numeric, with_null_doubles
from panelcast.models.scoring import model_inputs, score
from panelcast.models.store import TrainedModel
from panelcast.operators.context import add_context
from panelcast.operators.features import select_features, get_required_window_features
from panelcast.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    build_key_filter,
)
from panelcast.operators.normalize import normalize_logs
from panelcast.operators.running_form import (
    update_form_state,
    find_players_with_late_data,
)
from panelcast.operators.schedule import games_in_plays
from panelcast.operators.upcoming import attach_form_as_of, form_after_each_game
from panelcast.operators.windows import WindowFeature
from panelcast.sources.stored import BatchTable, KeyedTable
from panelcast.workspace import materialize_features, scratch_scope

# Recommended clustering columns for the append_new_games and update_player_form tables, to speed up per-batch lookups.
SCHEDULE_ORDER = ("game_date", "game_id")
HISTORY_ORDER = ("player_id", *GAME_ORDER)


def ingest_stats(stats_stream: DataFrame, path: str) -> DataStreamWriter:
    """Normalize stat rows and append them to a Parquet table partitioned by season."""
    return (
        normalize_logs(stats_stream)
        .writeStream.format("parquet")
        .partitionBy("season")
        .option("path", path)
    )


def attach_context(
    stats_stream: DataFrame,
    defense: DataFrame | None,
    games: DataFrame | None,
    columns: Sequence[str],
    table: BatchTable,
) -> DataStreamWriter:
    """Enrich stat rows with opponent and game context, fill missing numerics with 0, and append ``columns``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = add_context(batch_df, defense, games)
        table.append(fill_missing_numeric(enriched_df.select(*columns)), batch_id)

    return normalize_logs(stats_stream).writeStream.foreachBatch(append_batch)


def append_new_games(plays_stream: DataFrame, schedule: BatchTable) -> DataStreamWriter:
    """Append each game to ``schedule`` when its first play arrives.

    A streaming ``dropDuplicates`` would shuffle every play and skew on games with many plays. Instead,
    each task deduplicates its plays to games first, and only stored games on those dates are looked up.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        games = games_in_plays(batch_df)
        if schedule.exists():
            games = join_null_safe(
                games,
                schedule.read(build_key_filter(games, "game_date")),
                GAME_COLUMNS,
                "left_anti",
            )
        schedule.append(games, batch_id)

    return plays_stream.select(*GAME_COLUMNS).writeStream.foreachBatch(append_batch)


def update_player_form(
    stats_stream: DataFrame,
    features: Sequence[WindowFeature],
    history: BatchTable,
    form: KeyedTable,
) -> DataStreamWriter:
    """Upsert each player's current ``features``, ``n_rows`` and ``last_game_date`` into ``form``.

    In-order rows incrementally update the compact state also stored in ``form``. A late row can fall
    anywhere in a player's history and changes all subsequent weighted means, so every row is retained
    in ``history``, from which only the players with late data are recomputed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        updates_df, state_df = batch_df, None
        if form.exists():
            state_df = form.read(build_key_filter(batch_df, "player_id"))
            late_players = broadcast_if_small(
                find_players_with_late_data(batch_df, state_df)
            )
            updates_df, state_df = (
                join_null_safe(df, late_players, ["player_id"], "left_anti")
                for df in (batch_df, state_df)
            )
            updates_df = updates_df.unionByName(
                history.read(build_key_filter(late_players, "player_id"))
            )
        form.upsert(update_form_state(updates_df, features, state_df), batch_id)

    stat_cols = dict.fromkeys(feature.stat for feature in features)
    logs_df = (
        normalize_logs(stats_stream)
        .filter("player_id IS NOT NULL")
        .select("player_id", *GAME_ORDER, *stat_cols)
    )
    return logs_df.writeStream.foreachBatch(upsert_batch)


def score_slate_stream(
    slate_stream: DataFrame,
    stats_df: DataFrame,
    models: Mapping[str, TrainedModel],
    predictions: BatchTable,
    defense: DataFrame | None = None,
    games: DataFrame | None = None,
) -> DataStreamWriter:
    """Append a prediction for each slate row, using the player's games in ``stats_df`` as of the row's date.

    Player form after each game is precomputed once; each micro-batch looks up only its own players.
    """
    feature_names, settings = model_inputs(models, defense, games)
    if settings.group_col != "player_id":
        raise ValueError(
            f"Slate rows can be scored one by one only on windows by player_id, not {settings.group_col}"
        )
    form_df = form_after_each_game(
        normalize_logs(stats_df), get_required_window_features(feature_names, settings)
    )
    form_df = materialize_features(form_df.sortWithinPartitions("player_id"))

    @scratch_scope()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_null_doubles(attach_form_as_of(batch_df, form_df), STATS)
        feature_table = select_features(
            add_context(enriched_df, defense, games), feature_names, keep=["slate_id"]
        )
        predictions.append(
            score(feature_table.rows, models, keep=["slate_id"]), batch_id
        )

    return slate_stream.writeStream.foreachBatch(score_batch)


def track_forecast_error(
    stats_stream: DataFrame, forecasts: DataFrame, stat: str, weekly_metrics: BatchTable
) -> DataStreamWriter:
    """Maintain the weekly (Monday to Sunday) ``mae`` and ``bias`` of the static per-player ``forecast`` of ``stat``.

    The join runs inside ``foreachBatch`` because stateful streams have no adaptive query execution to
    split a skewed player key. Each micro-batch is then merged into the stored metrics.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        error_expr = f"forecast - coalesce({stat}, 0D)"
        metrics_df = join_null_safe(
            batch_df, forecasts, ["player_id"], "inner"
        ).selectExpr(
            "trunc(date(game_date), 'week') AS week_start",
            "1L AS n_rows",
            f"abs({error_expr}) AS mae",
            f"{error_expr} AS bias",
        )
        if weekly_metrics.exists():
            metrics_df = metrics_df.unionByName(weekly_metrics.read())
        weighted_means = (
            expr(f"sum(n_rows * {metric}) / sum(n_rows) AS {metric}")
            for metric in ("mae", "bias")
        )
        weekly_metrics.replace(
            metrics_df.groupBy("week_start").agg(
                F.sum("n_rows").alias("n_rows"), *weighted_means
            ),
            batch_id,
        )

    actuals_df = normalize_logs(stats_stream).select("player_id", "game_date", stat)
    return actuals_df.dropna(
        subset=["player_id", "game_date"]
    ).writeStream.foreachBatch(merge_batch)
