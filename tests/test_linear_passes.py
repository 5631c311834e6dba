"""Tests for storage levels and shared computation across folds in linear model training."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from panelcast.models import newton
from panelcast.models.targets import FitSpec, Target


def make_synthetic_examples(spark):
    df = spark.range(0, 12_000, 1, 2).selectExpr(
        "id % 6 AS fold", "1L AS n_pairs", "rand(1) AS a", "rand(2) AS b"
    )
    return df.selectExpr(
        "*", "double(rand(3) < (a + b) / 2) AS label_y", "0D AS lowest_y"
    )


def fit_weights(examples, family, folds):
    specs = [
        FitSpec(Target("y", family, ("a", "b")), f"fold < {fold}") for fold in folds
    ]
    models = {
        spec: model
        for batch in newton.fit_linear_models(examples, specs)
        for spec, model in batch.items()
    }
    return np.array(
        [(models[spec].intercept, *models[spec].coefficients) for spec in specs]
    )


@pytest.mark.parametrize("family", ["classification", "poisson"])
def test_linear_training_persists_data_to_disk_only(spark, monkeypatch, family):
    storage_levels = []
    sum_over = newton._sum_over
    original_settings = list(map(spark.conf.get, newton.PASS_SETTINGS))

    def sum_over_spy(blocks, n_lines, trials):
        storage_levels.append(blocks.storageLevel)
        return sum_over(blocks, n_lines, trials)

    monkeypatch.setattr(newton, "_sum_over", sum_over_spy)
    fit_weights(make_synthetic_examples(spark), family, [3, 5])
    assert {(level.useMemory, level.useDisk) for level in storage_levels} == {
        (False, True)
    }
    assert list(map(spark.conf.get, newton.PASS_SETTINGS)) == original_settings


@pytest.mark.parametrize("family", ["classification", "poisson"])
def test_fold_with_shared_hessian_matches_standalone_fit(spark, family):
    examples = make_synthetic_examples(spark)
    batched_weights = fit_weights(examples, family, [1, 4, 5, 6])
    assert_allclose(batched_weights[1], *fit_weights(examples, family, [4]), rtol=1e-7)


def test_hessian_terms_shared_across_folds_are_computed_once(monkeypatch):
    inputs = np.random.default_rng(1).normal(size=(3, 900))
    row_counts = []
    gram = newton._gram
    train_mask = np.arange(900) < np.arange(50, 901, 50)[:, None]
    weights = train_mask * np.where(
        np.arange(900) < 5, np.arange(1.0, 19)[:, None], 1.0
    )
    monkeypatch.setattr(
        newton, "_gram", lambda x, w: row_counts.append(len(w)) or gram(x, w)
    )
    assert_allclose(
        newton._compute_hessians(inputs, weights, train_mask),
        [inputs * w @ inputs.T for w in weights],
    )
    assert sum(row_counts) == 895 + 5 * 18
