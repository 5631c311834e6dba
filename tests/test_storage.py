"""Tests for season, batch, keyed and scratch tables, including recovery from failed writes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from panelcast.operators import maintenance
from panelcast.sources import seasons
from panelcast.sources.stored import BatchTable, KeyedTable
from panelcast.sources.tables import read_table
from panelcast.workspace import materialize, make_scratch_path, scratch_scope
from tests.support import (
    assert_same_rows,
    day,
    make_game_logs,
    get_physical_plan,
    values,
)

TASK_FAILURE = (PySparkException, Py4JJavaError)


def inject_failure(df):
    """Return a version of ``df`` that raises an error when evaluated."""
    return df.repartition(2).withColumn(
        "row_id", expr("if(rand() < 2, raise_error('lost'), row_id)")
    )


def get_file_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_read_season_prunes_partitions(spark, tmp_path):
    seasons.write_partitioned_by_season(
        make_game_logs(spark, season=[2022, 2023]), f"{tmp_path}/stats"
    )
    df = seasons.read_season(spark, f"{tmp_path}/stats", 2023)
    assert values(df, "row_id") == [2]
    assert (
        "= 2023)]"
        in get_physical_plan(df, "formatted")
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


def test_load_season_requires_season(spark, small_dir):
    with pytest.raises(ValueError, match="Name the season"):
        seasons.load_season(spark, small_dir, "player_stats", None)


def test_load_season_reads_per_season_file(spark, tmp_path):
    make_game_logs(spark, x=[1]).drop("season").write.parquet(
        f"{tmp_path}/player_stats_2019.parquet"
    )
    assert values(
        seasons.load_season(spark, str(tmp_path), "player_stats", 2019), "season"
    ) == [2019]


def test_partition_overwrite_preserves_other_seasons_and_recovers_from_failure(
    spark, tmp_path
):
    path = f"{tmp_path}/stats"
    reloaded = make_game_logs(spark, row_id=[7, 8, 9], season=[2022, 2023, 2023])
    seasons.write_partitioned_by_season(
        make_game_logs(spark, season=[2022, 2023]), path
    )
    original_mtimes = get_file_mtimes(tmp_path / "stats/season=2022")
    with pytest.raises(TASK_FAILURE):
        seasons.overwrite_season_partition(inject_failure(reloaded), path, 2023)
    assert values(spark.read.parquet(path), "row_id") == [1, 2]
    for _ in range(2):
        seasons.overwrite_season_partition(reloaded, path, 2023)
    assert values(spark.read.parquet(path), "row_id") == [1, 8, 9]
    seasons.overwrite_season_partition(reloaded.limit(0), path, 2023)
    assert values(spark.read.parquet(path), "row_id") == [1]
    assert get_file_mtimes(tmp_path / "stats/season=2022") == original_mtimes


def test_schedule_is_derived_only_when_not_published(spark, small_dir):
    assert "total" in seasons.load_schedule(spark, small_dir, 2023).columns
    derived = seasons.load_schedule(spark, small_dir, 2021)
    assert (
        derived.columns == ["game_id", "game_date", "home_team", "away_team"]
        and not derived.isEmpty()
    )


def test_missing_team_column_raises_only_when_schedule_must_be_derived(
    spark, small_dir
):
    schedule = read_table(spark, small_dir, "game_schedule")
    plays = read_table(spark, small_dir, "play_by_play")
    with pytest.raises(ValueError, match="Season 2021 .* home_team"):
        seasons.build_full_schedule(schedule, plays.drop("home_team"))
    plays_with_schedule = plays.drop("home_team").filter("season > 2021")
    assert (
        seasons.build_full_schedule(schedule, plays_with_schedule).count()
        == schedule.count()
    )


def test_failed_and_replayed_batches_add_no_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), max_batches=2)
    df = make_game_logs(spark, x=[1])
    table.append(df, batch_id=0)
    with pytest.raises(TASK_FAILURE):
        table.append(inject_failure(df), batch_id=1)
    for batch_id in (1, 1, 2, 2, 0):
        table.append(df, batch_id)
    assert table.read().count() == 3
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.unused_folders()) == 4


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    first = make_game_logs(
        spark,
        game_id=["a", "b", None],
        loaded_at=[day(1), day(9), day(1)],
        rec=[1, 2, 3],
    )
    second = make_game_logs(
        spark,
        row_id=[4, 5, 6],
        game_id=["a", "a", "b"],
        loaded_at=[day(2)] * 3,
        rec=[4, None, 6],
    )
    for name, batches in {
        "forward": (first, second),
        "mixed": (second, first, second),
    }.items():
        table = maintenance.open_current_lines_table(spark, f"{tmp_path}/{name}")
        quarantine = KeyedTable(spark, f"{tmp_path}/{name}-quarantine", ["row_id"])
        for batch in batches:
            maintenance.upsert_lines(table, batch, quarantine)
        assert sorted(table.read().select("row_id", "receptions").collect()) == [
            (2, 2),
            (5, None),
        ]
        assert values(quarantine.read(), "row_id") == [3]
    before_compaction = table.read()
    table.compact()
    assert_same_rows(table.read(), before_compaction)


def test_feed_merge_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/logs")
    quarantine = KeyedTable(spark, f"{tmp_path}/bad", ["row_id"])
    table.append(
        maintenance.normalize_with_source(
            make_game_logs(spark, x=[1]), "main", "row_id"
        )
    )
    feed = make_game_logs(spark, game_id=["g1", "new", "new", None, "late"])
    feed = feed.withColumn("game_date", expr("if(row_id = 5, 'soon', '10/01/2023')"))
    for _ in range(2):
        maintenance.insert_missing_lines(table, feed, "scout", "row_id", quarantine)
    assert sorted(table.read().select("source", "source_id").collect()) == [
        ("main", 1),
        ("scout", 3),
    ]
    assert values(quarantine.read(), "reason") == ["null key", "invalid game_date"]


def test_feature_refresh_is_incremental_and_idempotent(spark, tmp_path):
    logs = make_game_logs(spark, player_id=["a", "a", "a", "b"], targets=[2, 4, 12, 7])
    history = logs.filter("row_id <> 2")
    late_logs = logs.filter("row_id = 2")
    table = KeyedTable(spark, str(tmp_path), ["row_id"])
    feature_cols = ["targets_roll3_mean"]
    maintenance.store_features(table, history, feature_cols)
    for existing_logs in (history, logs):
        maintenance.refresh_features(table, existing_logs, late_logs, feature_cols)
        assert values(table.read(), "targets_roll3_mean") == [2, 3, 6, 7]
        assert values(table.read(), "status") == ["kept", "new", "revised", "kept"]
    assert values(spark.read.parquet(f"{tmp_path}/00000001-*"), "row_id") == [2, 3]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    path = make_scratch_path(spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        result = materialize(materialize(existing_df.filter("id > 0")), path)
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert (existing_df.count(), result.count()) == (3, 2)
