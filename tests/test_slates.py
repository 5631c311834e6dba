"""Tests for game and player selection, including fallback sampling for games with no players."""

import pytest
from pyspark.sql.functions import col, when
from panelcast.plans import slates, slates_sql
from tests.support import assert_same_rows, to_pandas, run_sql, values

GAMES_SCHEMA = (
    "game_id STRING, game_date TIMESTAMP_NTZ, home_team STRING, away_team STRING"
)


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            slates.build_next_slate,
            slates_sql.SLATE_WITHOUT_SAMPLED_NAMES,
            id="published",
        ),
        pytest.param(
            slates.slate_from_plays,
            slates_sql.PLAYS_SLATE_WITHOUT_SAMPLED_NAMES,
            id="derived",
        ),
    ],
)
def test_slate_matches_sql_except_for_sampled_players(spark, data_dir, job, statement):
    masked_cols = {
        name: when(col("source") != "sample", col(name))
        for name in ("player_id", "player_name")
    }
    assert_same_rows(
        job(spark, data_dir).withColumns(masked_cols), run_sql(data_dir, statement)
    )


def test_samples_three_roster_rows_for_games_without_players(spark, data_dir):
    sampled_df = to_pandas(slates.sample_fallback_players(spark, data_dir))
    expected = run_sql(
        data_dir,
        f"FROM ({slates_sql.SLATE_WITHOUT_SAMPLED_NAMES}) WHERE source = 'sample'",
    )
    roster = run_sql(
        data_dir, f"FROM ({slates_sql.RECENT_ROSTER}) WHERE season = 2023"
    ).to_pandas()
    assert sorted(sampled_df.game_id) == sorted(expected["game_id"].to_pylist())
    assert len(
        sampled_df.merge(roster, on=["row_id", "player_id", "player_name"])
    ) == len(sampled_df)
    for _, game in sampled_df.groupby("game_id"):
        assert sorted(game.draw_no) == [1, 2, 3] and game.row_id.is_unique
