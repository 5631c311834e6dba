"""Test that the approximate jobs stay within their documented error bounds."""

import pytest

from panelcast.operators.folds import compute_date_aligned_folds
from panelcast.operators.metrics import approximate_area_under_curve
from panelcast.operators.profiles import QUANTILES, estimate_panel_size
from panelcast.plans import baselines, baselines_sql, reports, validation
from panelcast.plans.shared_sql import LOGS, WINDOW_STATS, comma_separated
from tests.support import make_game_logs, run_sql


def assert_is_quantile(value, probability, population):
    assert value in population
    assert (
        sum(x < value for x in population)
        <= (probability + 0.005) * len(population) + 1
    )
    assert (
        sum(x <= value for x in population)
        >= (probability - 0.005) * len(population) - 1
    )


def test_stat_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""SELECT season, pos, name, list(value) AS seen
                    FROM (UNPIVOT {LOGS} ON {comma_separated(WINDOW_STATS)}) GROUP BY ALL"""
    groups = {
        (row["season"], row["pos"], row["name"]): row["seen"]
        for row in run_sql(data_dir, query).to_pylist()
    }
    result = reports.approx_stat_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.n_values for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        for name, probability in QUANTILES.items():
            assert_is_quantile(row[name], probability, groups[row[:3]])


def test_time_folds_have_approximate_cutoffs_and_exact_counts(spark, data_dir):
    dates = run_sql(data_dir, "FROM player_stats")["game_date"].drop_null().to_pylist()
    result = sorted(validation.approx_time_folds(spark, data_dir).collect())
    assert [row.fold for row in result] == list(range(5))
    for row in result:
        assert_is_quantile(row.cut_date, (row.fold + 1) / 6, dates)
        assert row.n_train == sum(date <= row.cut_date for date in dates)
    assert [row.n_train + row.n_valid for row in result] == [
        row.n_train for row in result[1:]
    ] + [len(dates)]


def test_all_null_dates_produce_no_folds(spark):
    assert (
        compute_date_aligned_folds(
            make_game_logs(spark, game_date=[None, None])
        ).count()
        == 0
    )


def test_panel_size_estimates_are_within_tolerance(spark, data_dir):
    query = """SELECT season, count(*), count(DISTINCT player_id), count(DISTINCT game_id), count(DISTINCT team)
                   FROM player_stats GROUP BY ROLLUP (season)"""
    exact = {
        row["season"]: list(row.values())
        for row in run_sql(data_dir, query).to_pylist()
    }
    result = reports.approx_panel_size(spark, data_dir).collect()
    assert {row.season: row.n_rows for row in result} == {
        season: row[1] for season, row in exact.items()
    }
    for row in result:
        assert row[2:] == pytest.approx(exact[row.season][2:], rel=0.05)


def test_large_panel_estimates_are_invariant_to_partitioning_and_duplicates(spark):
    columns = (
        "int(id % 2) AS season",
        "string(id) AS player_id",
        "'' AS game_id",
        "'T' AS team",
    )
    logs = spark.range(300_000).selectExpr(*columns)
    variants = (logs, logs.union(logs).repartition(5), logs.coalesce(1))
    baseline, duplicated, coalesced = (
        set(estimate_panel_size(df).drop("n_rows").collect()) for df in variants
    )
    assert baseline == duplicated == coalesced
    for row in baseline:
        assert row[1:] == (
            pytest.approx(300_000 if row.season is None else 150_000, rel=0.05),
            1,
            1,
        )


def test_season_auc_is_within_tolerance(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, baselines_sql.EXACT_SEASON_AUC).to_pylist()
    )
    result = sorted(map(tuple, baselines.approx_auc(spark, data_dir).collect()))
    assert result == [(*row[:3], pytest.approx(row[3], rel=0.01)) for row in exact]


def test_auc_is_exact_when_scores_are_too_close_to_bin(spark):
    df = spark.range(100).selectExpr(
        "0 AS season", "id / 1e9 AS score", "int(id >= 50) AS label"
    )
    assert (
        approximate_area_under_curve(df, "score", "label", ["season"]).first().auc
        == 1.0
    )
