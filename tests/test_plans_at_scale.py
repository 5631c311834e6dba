"""Physical plan tests, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from panelcast.operators import joins
from panelcast.operators.context import add_defense_context
from panelcast.operators.defense import adjusted_defense_effects
from panelcast.operators.features import build_feature_table
from panelcast.operators.joins import (
    broadcast_if_small,
    join_many_to_many,
    join_null_safe,
    build_key_filter,
)
from panelcast.operators.labels import Labels
from panelcast.plans import context, form, ingest, slates, validation
from panelcast.sources.tables import read_logs, read_table
from tests.support import (
    assert_same_rows,
    make_game_logs,
    get_physical_plan,
    spark_settings,
)

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def nothing_looks_small(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "job", [form.rolling_features_by_team, form.latest_player_form]
)
def test_all_form_features_share_one_shuffle_and_one_sort(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("job", [form.rolling_means, ingest.read_slate_csv])
def test_jobs_without_ewm_avoid_python_udfs(spark, small_dir, job):
    assert not re.search("Arrow|Python", get_physical_plan(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        slates.slate_from_plays,
        slates.slate_both_sides,
        slates.upcoming_games,
        validation.time_series_folds,
        validation.approx_time_folds,
        context.defense_from_plays,
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, small_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, small_dir))
    )


def test_hot_opponent_key_triggers_skew_join_against_aggregate(spark):
    logs = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS row_id", "string(if(id % 3 = 0, 0, id % 997)) AS opp"
    )
    ratings = (
        spark.range(997)
        .selectExpr("string(id) AS team", "id")
        .groupBy("team")
        .sum("id")
    )
    with spark_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined = add_defense_context(logs, ratings)
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined)


def test_broadcasts_only_tables_within_row_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "Broadcast" in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


@pytest.mark.parametrize(
    "threshold, small", [("10MB", True), ("99999", True), ("9b", False), ("-1", False)]
)
def test_only_file_sources_within_threshold_are_broadcastable(
    spark, tmp_path, threshold, small
):
    spark.range(10).write.parquet(f"{tmp_path}/two words")
    with spark_settings(spark, {joins.BROADCAST_SETTING: threshold}):
        assert (
            joins.is_broadcastable(spark.read.parquet(f"{tmp_path}/two words")) == small
        )
        assert not joins.is_broadcastable(spark.range(10))


def test_prefilters_only_when_keys_are_broadcastable(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert [
        joins.prefilter_by_keys(df, keys_df, "id", max_keys).count()
        for max_keys in (10, 9)
    ] == [10, 100]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_many_to_many_join_preserves_all_pairs(spark, how):
    left = spark.range(300).selectExpr("id AS a", "if(id % 3 = 0, NULL, id) AS key")
    right = left.filter("a > 9").withColumnRenamed("a", "b")
    salted = join_many_to_many(left, right, ["key"], how, matches_per_salt=30)
    assert_same_rows(salted, join_null_safe(left, right, ["key"], how))
    partition_sizes = [
        row["count"] for row in salted.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_window_features_are_computed_once_with_skewed_context_tables(spark):
    logs = make_game_logs(spark, opp=["BBB", "CCC"], targets=[1, 2])
    defense = spark.range(1001).selectExpr("'BBB' AS team", "id AS def_epa")
    games = spark.range(1001).selectExpr("'g2' AS game_id", "id AS pace")
    features_df = build_feature_table(logs, defense, games).rows
    assert get_physical_plan(features_df).count("MapInArrow") == 1
    totals = features_df.groupBy("row_id").agg(
        count("*"), F.sum("opp_def_epa_per_play"), F.sum("pace")
    )
    assert sorted(totals.collect()) == [(1, 1001, 500_500, 0), (2, 1001, 0, 500_500)]


@pytest.mark.parametrize("few_keys", [1, 128])
def test_key_filter_returns_same_rows_with_pushdown_or_join(
    spark, messy_dir, monkeypatch, few_keys
):
    monkeypatch.setattr(joins, "LOOKUP_KEYS", few_keys)
    logs = spark.read.parquet(f"{messy_dir}/player_stats.parquet").select(
        "row_id", "game_date"
    )
    batch = logs.filter("game_date IS NULL OR hour(game_date) > 0")
    matched_df = build_key_filter(batch, "game_date")(logs)
    assert_same_rows(matched_df, batch)
    assert (
        "PushedFilters: [Or("
        in get_physical_plan(matched_df, "formatted").partition("ReadSchema")[0]
    ) == (few_keys > 1)


def test_defense_effects_match_with_and_without_broadcast(spark, small_dir):
    logs = read_logs(spark, small_dir)
    shuffled = adjusted_defense_effects(logs, sweeps=2, max_broadcast_teams=3)
    assert "Broadcast" not in get_physical_plan(shuffled)
    assert_same_rows(shuffled, adjusted_defense_effects(logs, sweeps=2))


def test_label_aggregation_reuses_window_shuffle(spark, small_dir):
    labels = Labels.of(read_logs(spark, small_dir), ["receptions"])
    plan = get_physical_plan(
        build_feature_table(labels.logs, same_date=labels.totals).rows
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
