"""Test histogram-based gradient boosting against an exact greedy reference that evaluates every split at each node."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from panelcast.models import boosting, histograms
from panelcast.models.targets import FitSpec, Target
from panelcast.models.trees import DEFAULT_TREES, TreeSettings
from tests.support import spark_settings, values

FEATURES = ["a", "b", "c", "constant"]
TARGET = Target("y", "regression", tuple(FEATURES))
UNSAMPLED = TreeSettings(n_trees=60, max_depth=3, row_sample=1.0, column_sample=1.0)


def make_synthetic_rows(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate rows with a known signal and low-cardinality features, so binning is lossless."""
    rng = np.random.default_rng(seed)
    a, b, c = rng.integers(0, 8, (3, n_rows)).astype(float)
    label = 3 * a + 10 * (b > 4) * c / 7 - (c - 3) ** 2 + rng.normal(0, 3, n_rows)
    columns = {
        "a": a,
        "b": b,
        "c": c,
        "constant": 1.0,
        "label_y": label,
        "n_pairs": rng.integers(1, 4, n_rows),
    }
    return pd.DataFrame(
        {
            "row_id": range(n_rows),
            **columns,
            "example_key": rng.integers(1 << 63, size=n_rows),
        }
    )


ROWS = make_synthetic_rows(1500, 1)
HELD_OUT = make_synthetic_rows(3000, 2)


def reference_tree_predictions(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, depth: int
) -> pd.Series:
    """Fit an exact greedy tree to the ``residual`` column of ``train_df`` and return predictions for ``eval_df``."""
    weights = train_df.n_pairs.to_numpy()
    weighted_residuals = (train_df.n_pairs * train_df.residual).to_numpy()

    def score_split(left_mask) -> float:
        return sum(
            weighted_residuals[mask].sum() ** 2 / (weights[mask].sum() + 1)
            for mask in (left_mask, ~left_mask)
        )

    if depth == 0 or train_df.empty:
        return pd.Series(weighted_residuals.sum() / (weights.sum() + 1), eval_df.index)
    splits = [
        ("a", 7),
        *((feature, threshold) for feature in "abc" for threshold in range(7)),
    ]
    feature, threshold = max(
        splits, key=lambda split: score_split(train_df[split[0]].to_numpy() <= split[1])
    )
    predicates = (f"{feature} <= {threshold}", f"{feature} > {threshold}")
    return pd.concat(
        reference_tree_predictions(
            train_df.query(predicate), eval_df.query(predicate), depth - 1
        )
        for predicate in predicates
    )


def reference_boosting_predictions(settings: TreeSettings) -> np.ndarray:
    """Return held-out predictions from exact greedy boosting."""
    combined_df = pd.concat([ROWS, HELD_OUT], ignore_index=True)
    predictions = pd.Series(
        np.average(ROWS.label_y, weights=ROWS.n_pairs), combined_df.index
    )
    for _ in range(settings.n_trees):
        train_df = ROWS.assign(residual=ROWS.label_y - predictions)
        predictions += settings.learning_rate * reference_tree_predictions(
            train_df, combined_df, settings.max_depth
        )
    return predictions.to_numpy()[len(ROWS) :]


def fit(spark, settings, *conditions):
    fit_specs = [FitSpec(TARGET, condition) for condition in conditions or ["true"]]
    return boosting.fit_tree_models(spark.createDataFrame(ROWS), fit_specs, settings)


def predict_held_out(spark, model):
    return np.array(
        values(model.predict(spark.createDataFrame(HELD_OUT), "guess"), "guess")
    )


def override_shard_rows(spark, n_rows):
    return spark_settings(spark, {boosting.SHARD_ROWS_SETTING: str(n_rows)})


def test_predictions_match_exact_greedy_boosting(spark):
    settings = replace(UNSAMPLED, n_trees=4, learning_rate=0.3)
    assert_allclose(
        predict_held_out(spark, *fit(spark, settings)),
        reference_boosting_predictions(settings),
        atol=1e-4,
    )


def test_leaf_values_fit_residuals_of_previous_trees(spark):
    (model,) = fit(spark, UNSAMPLED)
    assert [tree.depth for tree in model.trees] == [3] * 60
    features = np.ascontiguousarray(ROWS[FEATURES].T)
    residual = ROWS.label_y - model.mean
    for tree in model.trees:
        leaves = tree.leaves(features)
        leaf_means = np.bincount(leaves, ROWS.n_pairs * residual, 8) / (
            np.bincount(leaves, ROWS.n_pairs, 8) + 1
        )
        assert_allclose(tree.values, UNSAMPLED.learning_rate * leaf_means, atol=1e-5)
        residual -= tree.values[leaves]
    predictions = predict_held_out(spark, model), reference_boosting_predictions(
        UNSAMPLED
    )
    model_mae, reference_mae = (
        np.abs(y_pred - HELD_OUT.label_y).mean() for y_pred in predictions
    )
    assert model_mae < 1.05 * reference_mae
    assert (
        max(model.importances(), key=model.importances().get) == "a"
        and model.importances()["constant"] == 0
    )


def test_model_depends_on_seed_but_not_on_sharding_or_batched_fits(spark, monkeypatch):
    settings = TreeSettings(n_trees=4, max_depth=2, row_sample=0.5, column_sample=0.75)
    baseline = predict_held_out(spark, *fit(spark, settings, "row_id < 900"))
    reseeded = predict_held_out(
        spark, *fit(spark, replace(settings, seed=1), "row_id < 900")
    )
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 2)
    with override_shard_rows(spark, 400):
        assert_allclose(
            predict_held_out(spark, fit(spark, settings, "true", "row_id < 900")[1]),
            baseline,
            atol=1e-9,
        )
    assert not np.allclose(reseeded, baseline, atol=1e-4)


def make_correlated_rows(n_rows: int) -> pd.DataFrame:
    """Generate ten noisy measurements of one latent skill, mimicking player form features, and a noisier label."""
    rng = np.random.default_rng(3)
    skill = rng.uniform(0, 9, n_rows)
    features = {
        f"x{n}": (skill + rng.normal(0, 0.5 + n / 10, n_rows)).round().clip(0, 9)
        for n in range(10)
    }
    label = skill**2 / 2 + rng.normal(0, 10, n_rows)
    keys = rng.integers(1 << 63, size=n_rows)
    return pd.DataFrame(
        {**features, "label_y": label, "n_pairs": 1, "example_key": keys}
    )


def sequential_boosting(
    train_df: pd.DataFrame, feature_names: list[str], settings: TreeSettings
) -> tuple[np.ndarray, float]:
    """Grow trees node by node on the library's row and column samples; return feature importances and training error."""
    features = train_df[feature_names].to_numpy()
    residual = (train_df.label_y - train_df.label_y.mean()).to_numpy()
    goes_left = features[:, :, None] <= np.arange(9)
    gains = np.zeros(len(feature_names))

    def grow_node(node_rows: np.ndarray, depth: int) -> None:
        sampled_rows = node_rows[is_sampled[node_rows]]
        left_mask = goes_left[sampled_rows][:, sampled_columns]
        total = residual[sampled_rows].sum()
        left_sums = np.tensordot(residual[sampled_rows], left_mask, 1)
        left_counts = left_mask.sum(axis=0)
        gain = (
            left_sums**2 / (left_counts + 1)
            + (total - left_sums) ** 2 / (len(sampled_rows) - left_counts + 1)
            - total**2 / (len(sampled_rows) + 1)
        )
        if depth == 0 or gain.max() < 1e-9:
            residual[node_rows] -= (
                settings.learning_rate * total / (len(sampled_rows) + 1)
            )
            return
        column, threshold = np.argwhere(gain >= gain.max() - 1e-9)[0]
        gains[sampled_columns[column]] += gain.max()
        for is_left in (True, False):
            grow_node(
                node_rows[
                    goes_left[node_rows, sampled_columns[column], threshold] == is_left
                ],
                depth - 1,
            )

    for tree_index in range(settings.n_trees):
        is_sampled = histograms._is_sampled(
            train_df.example_key.to_numpy(np.uint64), tree_index, settings
        )
        sampled_columns = np.sort(
            np.random.default_rng([settings.seed, tree_index]).permutation(
                len(feature_names)
            )[:9]
        )
        grow_node(np.arange(len(train_df)), settings.max_depth)
    return gains / gains.sum(), residual.std()


@pytest.mark.parametrize("shard_rows", [2000, 1000], ids=["one shard", "two shards"])
def test_default_settings_match_sequential_boosting_on_correlated_features(
    spark, shard_rows
):
    train_df = make_correlated_rows(2000)
    feature_names = [f"x{n}" for n in range(10)]
    fit_specs = [FitSpec(Target("y", "regression", tuple(feature_names)))]
    with override_shard_rows(spark, shard_rows):
        (model,) = boosting.fit_tree_models(
            spark.createDataFrame(train_df), fit_specs, DEFAULT_TREES
        )
    expected_importances, expected_error = sequential_boosting(
        train_df, feature_names, DEFAULT_TREES
    )
    predictions = sum(
        tree.predict(np.ascontiguousarray(train_df[feature_names].T))
        for tree in model.trees
    )
    assert_allclose(list(model.importances().values()), expected_importances, atol=1e-6)
    assert np.std(train_df.label_y - predictions) == pytest.approx(expected_error)


def test_splits_on_rare_value_in_large_table(spark):
    df = spark.range(60_000).selectExpr(
        "id AS example_key", "1L AS n_pairs", "if(id = 31000, -1D, id % 2) AS a"
    )
    df = df.selectExpr("*", "if(a < 0, 1e4, 0D) AS label_y")
    stump_settings = replace(UNSAMPLED, n_trees=1, max_depth=1)
    (model,) = boosting.fit_tree_models(
        df, [FitSpec(Target("y", "regression", ("a",)))], stump_settings
    )
    assert model.trees[0].cuts.tolist() == [-1]


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no training rows for y"):
        fit(spark, UNSAMPLED, "row_id < 0")


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="row_sample .*; max_bins"):
        TreeSettings(row_sample=0, max_bins=300)
