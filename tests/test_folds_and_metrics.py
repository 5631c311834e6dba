"""Tests for labels, folds and metrics, including a hot key with too many pairs to materialize."""

import pytest

from panelcast.functions.names import LABEL_KEYS
from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.diagnostics import measure_leakage, measure_feature_shift
from panelcast.operators.folds import FoldLayout, assign_folds, build_numbered_pairs
from panelcast.operators.labels import Examples, Labels, join_label_pairs
from panelcast.operators.metrics import (
    area_under_curve,
    mean_absolute_errors,
    summarize_folds,
)
from panelcast.operators.windows import add_window_features
from tests.support import day, make_game_logs, values


def make_examples(logs, *columns):
    labels = Labels.of(logs, ["y"])
    features_df = add_window_features(labels.logs, [], same_date=labels.totals)
    return Examples.of(
        features_df.selectExpr("row_id", *LABEL_KEYS, *labels.totals, *columns), labels
    )


def test_remainder_rows_go_to_first_training_block():
    assert FoldLayout(20, 5).starts == [5, 8, 11, 14, 17]


def test_requires_more_rows_than_folds(spark):
    with pytest.raises(ValueError, match="5 folds need more than 5 rows"):
        build_numbered_pairs(make_game_logs(spark, y=range(5)))


def test_label_join_is_null_safe_on_game_date(spark):
    logs = make_game_logs(spark, game_date=[None, None], y=[1, None])
    pairs = join_label_pairs(
        logs.select("row_id", *LABEL_KEYS), Labels.of(logs, ["y"]).rows
    )
    assert values(pairs, "label_y", ["row_id", "label_row_id"]) == [1, 0, 1, 0]


def test_resolves_target_aliases_and_warns_on_missing_targets(spark, caplog):
    labels = Labels.of(
        make_game_logs(spark, rush_att=[4]), ["Rush_Attempts", "routes"]
    ).rows.first()
    assert (labels.label_Rush_Attempts, labels.label_routes) == (4, 0)
    assert [record.args for record in caplog.records] == [("routes",)]


def test_fold_boundary_can_split_duplicates_of_one_feature_row(spark):
    logs = make_game_logs(spark, game_date=[day(1)] * 2, y=[1, 10])
    folds_df = assign_folds(
        make_examples(logs, "explode(array(1, 2, 3)) AS context"), 2
    ).rows
    assert values(folds_df, "label_y", ["fold", "label_y"]) == [1, 1, 1, 10] + [
        1,
        1,
        10,
        10,
    ] + [1, 10, 10, 10]


def test_fold_sizes_and_mae_are_exact_for_ten_billion_pairs(spark):
    size = 100_000
    key_exprs = ("'p' AS player_id", "TIMESTAMP_NTZ '2023-10-01' AS game_date")
    logs = spark.range(size).selectExpr("id AS row_id", *key_exprs, "double(id) AS y")
    examples = assign_folds(make_examples(logs, "y"), 2)
    metrics = mean_absolute_errors(examples, {"y": "y"}).first()
    assert (metrics.n_pairs, metrics.mae) == (
        size**2,
        pytest.approx((size**2 - 1) / (3 * size)),
    )
    assert (
        values(examples.rows.groupBy("fold").sum("n_pairs"), "sum(n_pairs)", "fold")[1:]
        == [size**2 // 3] * 2
    )


def test_mean_absolute_error(spark):
    scored = make_examples(make_game_logs(spark, y=[1, 2, 3], guess=[2, 2, 5]), "guess")
    assert mean_absolute_errors(scored, {"guess": "y"}).first().mae == 1.0


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    df = make_game_logs(
        spark,
        season=[1, 1, 1, 1, 2],
        y=[0, 0, 1, 1, 1],
        score=[0.1, 0.4, 0.4, 0.8, 0.5],
    )
    assert sorted(area_under_curve(df, "score", "y", ["season"]).collect()) == [
        (1, 2, 2, 0.875),
        (2, 1, 0, None),
    ]


def test_summary_metric_is_null_if_missing_for_any_fold(spark):
    metrics = create_small_dataframe(
        spark,
        [("t", 1.0, 0.5), ("t", 2.0, None)],
        "target STRING, mae DOUBLE, auc DOUBLE",
    )
    assert summarize_folds(metrics).first() == ("t", 2, 1.5, None)


def test_constant_columns_have_null_correlation_and_no_shift(spark):
    logs = make_game_logs(spark, y=[0.1] * 9)
    assert {row[2:] for row in measure_leakage(logs, ["y"]).collect()} == {(None, None)}
    assert measure_feature_shift(logs, logs, ["y"]).first()[2::2] == (0, None)
    assert measure_feature_shift(logs.limit(0), logs.limit(0), ["y"]).collect() == [
        ("y", None, None, None, None)
    ]
