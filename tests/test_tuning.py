"""Test hyperparameter tuning against models fitted separately and evaluated on brute-force training pairs."""

import numpy as np
import pytest

from panelcast.cli import main
from panelcast.models.fitting import fit_model, prepare_examples
from panelcast.models.store import ModelStore
from panelcast.models.targets import Target
from panelcast.models.trees import TreeSettings
from panelcast.models.tuning import tune_trees
from panelcast.operators.features import PREGAME_SETTINGS
from panelcast.operators.folds import assign_folds
from panelcast.plans import features_sql
from tests.brute_force import folds, build_training_pairs


def compute_residuals(model, pairs):
    inputs = np.ascontiguousarray(pairs[list(model.features)].T)
    return pairs.rec_yards - sum(
        (tree.predict(inputs) for tree in model.trees), model.mean
    )


def test_tuning_metrics_match_separate_fits_and_best_model_is_saved(
    spark, messy_dir, tmp_path
):
    stats = spark.read.parquet(f"{messy_dir}/player_stats.parquet")
    store = ModelStore(spark, str(tmp_path))
    requested_target = Target(
        "rec_yards", features=("targets_roll3_mean", "rec_yards_roll5_mean")
    )
    examples, (target,) = prepare_examples(
        stats, [requested_target], settings=PREGAME_SETTINGS
    )
    candidates = [
        TreeSettings(n_trees=count, max_depth=depth)
        for count, depth in ((2, 2), (20, 2), (4, 3))
    ]
    report = tune_trees(
        examples, target, candidates, store, PREGAME_SETTINGS, n_folds=2
    ).collect()

    pairs = build_training_pairs(messy_dir, features_sql.PREGAME_FEATURES)
    examples_with_folds = assign_folds(examples, 2)
    for row, tree_settings in zip(report, candidates, strict=True):
        fold_metrics = []
        for fold, (training, validation) in enumerate(folds(pairs, 2)):
            model = fit_model(
                examples_with_folds, target, f"fold < {fold}", tree_settings
            )
            baseline_mae = (
                (validation.rec_yards - training.rec_yards.mean()).abs().mean()
            )
            train_rmse = compute_residuals(model, training).pow(2).mean() ** 0.5
            fold_metrics.append(
                (
                    baseline_mae,
                    compute_residuals(model, validation).abs().mean(),
                    train_rmse,
                )
            )
        assert row[:6] == pytest.approx(
            (
                tree_settings.max_depth,
                tree_settings.n_trees,
                len(pairs),
                *np.mean(fold_metrics, axis=0),
            )
        )
    assert [row.is_best for row in report] == [False, True, False]
    stored = store.load()["rec_yards"]
    assert (stored.recipe.trees, len(stored.model.trees), stored.cv_mae) == (
        candidates[1],
        20,
        report[1].cv_mae,
    )


def test_ties_prefer_fewer_trees_then_lower_depth(spark, small_dir, tmp_path):
    options = "--season 2023 --target absent_yards --depths 2 1 --tree-counts 3 2 --folds 2".split()
    main(["tune", "--data", small_dir, "--models", str(tmp_path), *options])
    assert ModelStore(spark, str(tmp_path)).load()[
        "absent_yards"
    ].recipe.trees == TreeSettings(n_trees=2, max_depth=1)
