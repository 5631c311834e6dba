"""Unit tests for column names, date parsing, context joins and feature selection."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from panelcast.functions.dates import date_status, parse_date
from panelcast.functions.names import canonical_name, defense_metric_name
from panelcast.functions.numbers import clip_negative
from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.context import add_defense_context, add_game_context
from panelcast.operators.features import (
    CONTEXT_FEATURES,
    FeatureSettings,
    build_feature_table,
    get_default_features,
)
from panelcast.operators.normalize import normalize_logs
from panelcast.plans import context
from tests.support import assert_same_rows, day, make_game_logs, values

DATES = {
    "2023-10-08": datetime(2023, 10, 8),
    "  2023-10-08T23:59:59 ": datetime(2023, 10, 8, 23, 59, 59),
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "02/29/2024": datetime(2024, 2, 29),
    "1678-01-01": datetime(1678, 1, 1),
    "12/31/2261": datetime(2261, 12, 31),
    None: "missing",
    "  ": "missing",
    "\t": "invalid",
    "02/29/2023": "invalid",
    "2023-11-31": "invalid",
    "2023-1-05": "invalid",
    "2023-10-08\n": "invalid",
    "2023-10-08 24:00:00": "invalid",
    "2023-10-08 12:00:60": "invalid",
    "2023-10-08 12:00:00.5": "invalid",
    "10/08/2023 12:00:00": "invalid",
    "2023-10-08 (moved)": "invalid",
    "1677-12-31": "invalid",
    "2262-01-01": "invalid",
    "２０２３-10-08": "invalid",
}


def test_parses_only_exact_date_formats(spark):
    df = create_small_dataframe(
        spark, list(enumerate(DATES)), "row_id INT, text STRING"
    )
    df = df.withColumns(
        {"date": parse_date(col("text")), "status": date_status(col("text"))}
    )
    assert values(df, "date") == [
        None if isinstance(value, str) else value for value in DATES.values()
    ]
    assert values(df, "status") == [
        value if isinstance(value, str) else "ok" for value in DATES.values()
    ]


def test_normalize_logs_raises_on_invalid_date(spark):
    with pytest.raises(SparkRuntimeException, match="Invalid game_date: TBD"):
        normalize_logs(
            create_small_dataframe(spark, [("",), ("TBD",)], "game_date STRING")
        ).collect()


def test_aliases_match_full_names_case_insensitively():
    names = ["GSIS_ID", "Player", "REC", "Routes_Run", "record"]
    assert list(map(canonical_name, names)) == [
        "player_id",
        "player_name",
        "receptions",
        "routes",
        "record",
    ]


def test_rejects_columns_with_same_canonical_name(spark):
    with pytest.raises(ValueError, match="'rec_yards' and 'Receiving_Yards'"):
        normalize_logs(make_game_logs(spark, rec_yards=[1], Receiving_Yards=[2]))


def test_missing_stat_columns_default_to_zero_and_missing_values_stay_null(spark):
    feed = create_small_dataframe(
        spark,
        [(None, float("nan"), "kept")],
        "rec INT, snap_percent FLOAT, `odd.name` STRING",
    )
    row = normalize_logs(feed).first()
    assert (
        row.receptions,
        row.snap_pct,
        row.routes,
        row.game_date,
        row["odd.name"],
    ) == (None, None, 0, None, "kept")


def test_defense_metric_name_uses_last_matching_rule():
    assert list(map(defense_metric_name, ["Def_EPA_yac", "rush_rank"])) == [
        "opp_yac_allowed",
        "rush_rank",
    ]


def test_defense_join_matches_exact_date_and_is_null_safe(spark):
    logs = make_game_logs(spark, opp=["B", "B", None], own_yac=[1, 2, 3])
    ratings = [
        ("B", "10/01/2023", 5.0),
        ("B", "10/01/2023", 6.0),
        (None, "2023-10-03", 7.0),
    ]
    joined = add_defense_context(
        logs,
        create_small_dataframe(
            spark, ratings, "team STRING, game_date STRING, yac DOUBLE"
        ),
    )
    assert sorted(joined.select("own_yac", "opp_yac_allowed").collect()) == [
        (1, 5),
        (1, 6),
        (2, None),
        (3, 7),
    ]


def test_rejects_defense_columns_mapped_to_same_metric(spark):
    with pytest.raises(ValueError, match="'yac' and 'yac_total'"):
        add_defense_context(
            make_game_logs(spark, x=[1]),
            create_small_dataframe(spark, [], "team STRING, yac INT, yac_total INT"),
        )


def test_pace_falls_back_to_plays_only_when_column_is_missing(spark):
    logs = make_game_logs(spark, x=[1])
    games = create_small_dataframe(
        spark, [("g1", None, 120)], "game_id STRING, pace INT, plays INT"
    )
    assert add_game_context(logs, games).first().pace is None
    assert add_game_context(logs, games.drop("pace")).first().pace == 120


def test_default_features_depend_on_input_schemas(spark):
    logs = make_game_logs(spark, x=[1])
    names = get_default_features(logs)
    assert (
        names[:3] == ["targets_roll3_mean", "targets_ewm3", "receptions_roll3_mean"]
        and len(names) == 46
    )
    assert (
        len(get_default_features(logs, games=logs.select("game_id", "game_date"))) == 44
    )
    assert get_default_features(logs.withColumnRenamed("x", "own_ewm")) == [
        "own_ewm",
        *names,
    ]
    assert (
        len(
            get_default_features(
                make_game_logs(spark, **{f"ewm{i}": [0] for i in range(190)})
            )
        )
        == 236
    )


def test_feature_list_is_not_truncated_with_many_window_widths(spark, small_dir):
    tables = [
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("team_defense", "game_schedule")
    ]
    table = build_feature_table(
        make_game_logs(spark, x=[1]),
        *tables,
        settings=FeatureSettings(widths=tuple(range(2, 17))),
    )
    assert len(table.names) == 215 and table.names[-5:] == list(CONTEXT_FEATURES)
    assert table.rows.columns[1:-4] == table.names


def test_unknown_feature_is_reported_in_error(spark):
    with pytest.raises(ValueError, match="No such features: targets_ewm4"):
        build_feature_table(
            make_game_logs(spark, x=[1]), feature_cols=["x", "targets_ewm4"]
        )


def test_features_are_order_independent_without_row_ids(spark):
    logs = make_game_logs(spark, targets=[1, 5, 9], game_date=[day(1)] * 3).drop(
        "row_id"
    )
    assert_same_rows(
        build_feature_table(logs).rows,
        build_feature_table(logs.orderBy(desc("targets"))).rows,
    )


def test_feature_table_accepts_defense_derived_from_plays(spark, small_dir):
    stats = spark.read.parquet(f"{small_dir}/player_stats.parquet")
    metrics = [
        "opp_def_epa_per_play",
        "opp_yac_allowed",
        "opp_pass_def_rank",
        "opp_run_def_rank",
    ]
    features_df = build_feature_table(
        stats, context.defense_from_plays(spark, small_dir), feature_cols=metrics
    ).rows
    assert all(features_df.agg(*map(F.max, metrics)).first())


def test_clip_negative_preserves_nulls(spark):
    df = make_game_logs(spark, x=[-2.5, 0, 3, None])
    assert values(df.withColumn("x", clip_negative(col("x"))), "x") == [0, 0, 3, None]
