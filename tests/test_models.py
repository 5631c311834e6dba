"""Tests for model family inference, degenerate labels, model storage and the CLI."""

import numpy as np
import pandas as pd
import pytest

from panelcast.cli import main
from panelcast.models import newton
from panelcast.models.fitting import fit_model, prepare_examples
from panelcast.models.targets import Target, infer_family
from panelcast.models.trees import TreeSettings
from tests.support import day, make_game_logs, values

FEW_TREES = TreeSettings(n_trees=3, max_depth=2)


def fit_and_predict(logs, family):
    examples, (target,) = prepare_examples(logs, [Target("y", family, ("x",))])
    return values(fit_model(examples, target).predict(examples.rows, "guess"), "guess")


@pytest.mark.parametrize(
    "family, targets",
    [
        ("regression", ["rec_yards", "is_100_yards", "snaps", "targets_2"]),
        (
            "poisson",
            [
                "Receptions",
                "rush_attempts",
                "rec_tds",
                "scored_td",
                "has_td",
                "touchdowns",
            ],
        ),
        ("classification", ["is_starter", "HAS_catch"]),
    ],
)
def test_infer_family_uses_first_matching_rule(family, targets):
    assert set(map(infer_family, targets)) == {family}


def test_poisson_predicts_zero_for_all_zero_labels(spark):
    assert fit_and_predict(make_game_logs(spark, x=[1, 2], y=[0, None]), "poisson") == [
        0,
        0,
    ]


def test_poisson_predicts_label_mean_for_constant_feature(spark):
    assert fit_and_predict(
        make_game_logs(spark, x=[500] * 3, y=[0, 1, 8]), "poisson"
    ) == pytest.approx([3] * 3)


def test_solver_backtracks_when_first_step_overshoots(spark):
    predictions = fit_and_predict(
        make_game_logs(spark, x=[0, 1, 2, 3, 5000], y=[0, 0, 10, 1e6, 0]), "poisson"
    )
    assert sum(predictions) == pytest.approx(1e6 + 10)


def test_poisson_rejects_negative_label_even_if_same_date_sum_is_positive(spark):
    with pytest.raises(ValueError, match="negative label"):
        fit_and_predict(
            make_game_logs(spark, x=[1, 2], y=[-1, 5], game_date=[day(1)] * 2),
            "poisson",
        )


def test_classifier_requires_both_classes(spark):
    with pytest.raises(ValueError, match="only one class"):
        fit_and_predict(
            make_game_logs(spark, x=[1, 2, 3], y=[0, 2, None]), "classification"
        )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="No convergence in 2 iterations for: y"):
        fit_and_predict(
            make_game_logs(spark, x=[0, 1, 2, 3, 5000], y=[0, 0, 10, 1e6, 0]), "poisson"
        )


def test_cli_trains_predicts_and_forecasts(spark, small_dir, tmp_path):
    def read_output():
        return pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))

    input_args = [
        "--data",
        small_dir,
        "--season",
        "2023",
        "--models",
        f"{tmp_path}/models",
    ]
    output_args = ["--output", f"{tmp_path}/out", "--next-only", "--slate-only"]
    slate = pd.read_parquet(f"{small_dir}/next_games.parquet")
    slate.drop(columns="slate_id").to_csv(tmp_path / "slate.csv", index=False)

    main(
        [
            "train",
            *input_args,
            "--targets",
            "is_starter",
            "--widths",
            "2",
            "--folds",
            "0",
        ]
    )
    main(
        [
            "predict",
            *input_args,
            *output_args,
            "--slate",
            f"{tmp_path}/slate.csv",
            "--probabilities",
        ]
    )
    assert (
        list(read_output())[4:] == ["prob_is_starter", "pred_is_starter"]
        and read_output().player_id.is_unique
    )

    options = "--targets rec_yards --pregame --both-sides --folds 0 --n-trees 3 --max-depth 2".split()
    main(["forecast", *input_args, *output_args, *options])
    assert (
        list(read_output())[4:] == ["pred_rec_yards"]
        and read_output().player_id.is_unique
    )
    assert len(read_output()) and np.isfinite(read_output().pred_rec_yards).all()
