"""Test streaming job recovery from a crash between writing a batch and committing its checkpoint."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from panelcast.operators.baselines import player_averages
from panelcast.operators.features import CONTEXT_FEATURES
from panelcast.operators.running_form import update_form_state
from panelcast.operators.windows import (
    latest_window_features,
    get_feature_names,
    build_window_features,
)
from panelcast.plans import ingest_sql, streams, streams_sql
from panelcast.plans.ingest import LOG_COLUMNS
from panelcast.sources.stored import BatchTable, KeyedTable
from panelcast.sources.tables import read_logs, read_table
from panelcast.streaming import jobs
from panelcast.streaming.feeds import run_available_now, read_feed_stream, replay_table
from panelcast.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_game_logs,
    run_sql,
    spark_settings,
    values,
)


@pytest.fixture
def run_with_crash(spark, small_dir, tmp_path: Path):
    """Run a job on half of a table, delete its checkpoint commits, then restart it with the other half."""

    def run(table: str, job) -> None:
        source_df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        input_dir = f"{tmp_path}/inbox"
        for bucket in (1, 0):
            source_df.filter(f"pmod(hash(*), 2) = {bucket}").coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            run_available_now(
                job(read_feed_stream(spark, input_dir, table, 1)),
                f"{tmp_path}/checkpoint",
            )
            if bucket:
                for commit_file in (tmp_path / "checkpoint/commits").iterdir():
                    commit_file.unlink()

    return run


def test_ingest_recovers_from_crash(spark, small_dir, tmp_path, run_with_crash):
    run_with_crash(
        "player_stats", lambda feed: jobs.ingest_stats(feed, f"{tmp_path}/logs")
    )
    stored_df = spark.read.parquet(f"{tmp_path}/logs").select(*LOG_COLUMNS)
    assert_same_rows(stored_df, run_sql(small_dir, streams_sql.INGESTED_LOGS))
    assert (tmp_path / "logs/season=2021").is_dir()


def test_context_join_recovers_from_crash(spark, small_dir, tmp_path, run_with_crash):
    table = BatchTable(spark, f"{tmp_path}/rows")
    columns = ("row_id", "player_id", "game_id", "opp", *CONTEXT_FEATURES)
    context_dfs = [
        read_table(spark, small_dir, name)
        for name in ("defense_ratings", "game_schedule")
    ]
    run_with_crash(
        "player_stats",
        lambda feed: jobs.attach_context(feed, *context_dfs, columns, table),
    )
    assert_same_rows(table.read(), run_sql(small_dir, streams_sql.ROWS_WITH_CONTEXT))


def test_schedule_append_recovers_from_crash(
    spark, small_dir, tmp_path, run_with_crash
):
    schedule = BatchTable(spark, f"{tmp_path}/schedule")
    run_with_crash("play_by_play", lambda plays: jobs.append_new_games(plays, schedule))
    assert_same_rows(schedule.read(), run_sql(small_dir, ingest_sql.GAMES_IN_PLAYS))


def test_form_update_recovers_from_crash(spark, small_dir, tmp_path, run_with_crash):
    history = BatchTable(spark, f"{tmp_path}/history")
    form = KeyedTable(spark, f"{tmp_path}/form", ["player_id"])
    run_with_crash(
        "player_stats",
        lambda feed: jobs.update_player_form(feed, streams.TRACKED_FORM, history, form),
    )
    expected = run_sql(small_dir, streams_sql.CURRENT_FORM)
    assert_same_rows(form.read().select(expected.column_names), expected)


def test_incremental_state_matches_full_recompute(spark, short_slices):
    rng = random.Random(1)
    players = ["hot", "hot", "hot", "steady", "blank", "paused"] * 200
    players[10::97] = [f"rare{i % 5}" for i in range(13)]

    def random_stat(row_index: int, player: str) -> float | None:
        is_missing = (
            player == "blank"
            or (player == "paused" and 30 < row_index < 1190)
            or rng.random() < 0.4
        )
        return None if is_missing else rng.uniform(0, 50)

    stats = {
        name: [random_stat(*row) for row in enumerate(players)] for name in ("x", "y")
    }
    logs = make_game_logs(spark, player_id=players, **stats)
    state = None
    features = build_window_features(("mean", "std", "ewm"), [2, 40], list(stats))
    for start, end in ((1, 500), (501, 1180), (1181, 1195), (1196, 1200)):
        state = materialize(
            update_form_state(
                logs.filter(col("row_id").between(start, end)), features, state
            )
        )
    columns = ("player_id", "n_rows", *get_feature_names(features))
    assert_same_rows(
        state.select(*columns), latest_window_features(logs, features).select(*columns)
    )


def bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    history = BatchTable(spark, f"{tmp_path}/history", cluster_by=jobs.HISTORY_ORDER)
    form = KeyedTable(spark, f"{tmp_path}/form", ["player_id"])

    def process_batch(first_id: int, last_id: int) -> int:
        batch_df = spark.range(first_id, last_id + 1, 1, 1).selectExpr(
            "id AS row_id",
            "string(pmod(id, 100)) AS player_id",
            "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2021-01-01') AS game_date",
            *(
                f"rand() AS {stat}"
                for stat in ("targets", "receptions", "receiving_yards")
            ),
        )
        batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        feed = read_feed_stream(spark, f"{tmp_path}/inbox", "player_stats", 1)
        bytes_before = bytes_read(spark)
        run_available_now(
            jobs.update_player_form(feed, streams.TRACKED_FORM, history, form),
            f"{tmp_path}/checkpoint",
        )
        return bytes_read(spark) - bytes_before

    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    with spark_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        process_batch(1, 400_000)
        bytes_before = bytes_read(spark)
        history.read().write.format("noop").mode("append").save()
        full_scan_bytes = bytes_read(spark) - bytes_before
        in_order_bytes = process_batch(400_001, 400_010)
        late_bytes = process_batch(-5, -5)
    assert in_order_bytes < full_scan_bytes / 10 and late_bytes < full_scan_bytes / 3
    assert form.read().agg(F.sum("n_rows")).first()[0] == 400_011


def test_forecast_error_tracking_recovers_from_crash(
    spark, small_dir, tmp_path, run_with_crash
):
    forecasts = player_averages(
        read_logs(spark, small_dir).filter("season < 2023"), "receptions", "forecast"
    )
    weekly_errors = BatchTable(spark, f"{tmp_path}/weekly")

    def build_job(feed):
        return jobs.track_forecast_error(
            feed.filter("season = 2023"), forecasts, "receptions", weekly_errors
        )

    run_with_crash("player_stats", build_job)
    assert_same_rows(weekly_errors.read(), run_sql(small_dir, streams_sql.WEEKLY_ERROR))


def test_replay_batch_count_is_independent_of_file_count(spark, small_dir, tmp_path):
    games_df = read_table(spark, small_dir, "next_games")
    games_df.repartition(6).write.parquet(f"{tmp_path}/next_games.parquet")

    def replay_and_count(data_dir, checkpoint):
        sizes = []
        stream = replay_table(spark, data_dir, "next_games")
        run_available_now(
            stream.writeStream.foreachBatch(
                lambda batch, _: sizes.append(batch.count())
            ),
            checkpoint,
        )
        return len(sizes), sum(sizes)

    assert (
        replay_and_count(small_dir, f"{tmp_path}/one")
        == replay_and_count(tmp_path, f"{tmp_path}/six")
        == (3, games_df.count())
    )
