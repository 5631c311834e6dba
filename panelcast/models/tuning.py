"""Tune tree hyperparameters with time-series cross-validation, then refit and save the best model."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode, var_pop

from panelcast.functions.names import LABEL_KEYS, quote_identifier
from panelcast.functions.reshape import create_small_dataframe
from panelcast.models.fitting import fit_model, fit_models
from panelcast.models.store import ModelStore, TrainedModel, next_run_number
from panelcast.models.targets import Target
from panelcast.models.training import recipe_of
from panelcast.models.trees import TreeModel, TreeSettings
from panelcast.models.validation import fold_fit
from panelcast.operators.features import FeatureSettings
from panelcast.operators.folds import DEFAULT_FOLDS, assign_folds
from panelcast.operators.joins import join_null_safe
from panelcast.operators.labels import WEIGHT, Examples, label_column_name
from panelcast.operators.metrics import mean_absolute_errors
from panelcast.workspace import materialize, session_settings

TUNING_SCHEMA = """
    max_depth INT, n_trees INT, n_rows BIGINT, baseline_mae DOUBLE, cv_mae DOUBLE, train_rmse DOUBLE, is_best BOOLEAN"""

# Use large batches: each is split across folds, and NumPy call overhead dominates tree scoring on a few thousand rows.
SCORING_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


class _CandidateGroup(NamedTuple):
    """Candidates that differ only in ``n_trees``: the largest model per fold and the tree count per candidate column."""

    models: dict[int, TreeModel]
    stages: dict[str, int]


def tune_trees(
    examples: Examples,
    target: Target,
    candidates: Sequence[TreeSettings],
    store: ModelStore,
    settings: FeatureSettings,
    n_folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Save the best model and return one row per candidate, in order, with errors averaged over the same folds.

    ``baseline_mae`` is the error of predicting a fold's mean training label. The lowest ``cv_mae`` is selected, with
    ties broken by fewer trees, then lower depth. ``settings`` are the feature settings used to build the examples.
    """
    if not candidates:
        raise ValueError("There are no candidate settings to choose from")
    cv_examples = assign_folds(examples, n_folds)
    candidate_cols = {
        candidate: f"_candidate{i}" for i, candidate in enumerate(candidates)
    }
    scored = cv_examples.with_rows(
        _predict_every_fold(
            cv_examples.rows,
            target,
            _fit_fold_models(cv_examples, target, candidate_cols, n_folds),
        )
    )
    columns = list(candidate_cols.values())
    mae = _validation_errors(scored, target, ["_baseline", *columns])
    rmse = _training_errors(scored, target, columns)

    best = min(
        candidate_cols,
        key=lambda candidate: (
            mae[candidate_cols[candidate]],
            candidate.n_trees,
            candidate.max_depth,
        ),
    )
    best_model = TrainedModel(
        target.name, fit_model(examples, target, trees=best), settings, examples.n_pairs
    )
    spec = recipe_of(examples, target, n_folds, best)
    store.save(
        replace(
            best_model,
            cv_mae=mae[candidate_cols[best]],
            run=next_run_number(store.load()),
            recipe=spec,
        )
    )
    rows = [
        (
            candidate.max_depth,
            candidate.n_trees,
            examples.n_pairs,
            mae["_baseline"],
            mae[name],
            rmse[name],
            candidate == best,
        )
        for candidate, name in candidate_cols.items()
    ]
    return create_small_dataframe(store.spark, rows, TUNING_SCHEMA)


def _fit_fold_models(
    cv_examples: Examples,
    target: Target,
    candidate_cols: Mapping[TreeSettings, str],
    n_folds: int,
) -> list[_CandidateGroup]:
    """Fit models per fold. Candidates that differ only in ``n_trees`` share a fit, as no tree depends on later ones."""
    stages_by_settings = defaultdict(dict)
    fits = [fold_fit(target, fold) for fold in range(n_folds)]
    groups = []
    for candidate, name in candidate_cols.items():
        stages_by_settings[replace(candidate, n_trees=1)][name] = candidate.n_trees
    for shared_settings, stages in stages_by_settings.items():
        largest_models = fit_models(
            cv_examples, fits, replace(shared_settings, n_trees=max(stages.values()))
        )
        groups.append(
            _CandidateGroup(
                {fold: largest_models[fit] for fold, fit in enumerate(fits)}, stages
            )
        )
    return groups


def _predict_every_fold(
    df: DataFrame, target: Target, groups: Sequence[_CandidateGroup]
) -> DataFrame:
    """Return each example once per ``fold`` that trains or validates on it, with that fold's predictions."""
    means = lit([model.mean for model in groups[0].models.values()])
    df = df.withColumnRenamed("fold", "_own").select(
        "*", posexplode(means).alias("fold", "_baseline")
    )
    df = df.filter("_own <= fold")
    for models, stages in groups:
        df = TreeModel.predict_stages(models, df, stages)
    label = quote_identifier(label_column_name(target.name))
    prediction_cols = (name for group in groups for name in group.stages)
    with session_settings(df.sparkSession, SCORING_BATCH_CONFIG):
        return materialize(
            df.select(
                "fold",
                "_own",
                *LABEL_KEYS,
                WEIGHT,
                label,
                "_baseline",
                *prediction_cols,
            )
        )


def _validation_errors(
    scored: Examples, target: Target, prediction_cols: Sequence[str]
) -> dict[str, float]:
    held_out = scored.with_rows(scored.rows.filter("_own = fold"))
    errors = mean_absolute_errors(
        held_out, dict.fromkeys(prediction_cols, target.name), ["fold"]
    )
    return dict(errors.groupBy("forecast").avg("mae").collect())


def _training_errors(
    scored: Examples, target: Target, prediction_cols: Sequence[str]
) -> dict[str, float]:
    """Return the training RMSE of each prediction column, averaged over folds.

    The mean squared error over an example's pairs is the squared error of their mean label plus their label variance.
    """
    label = quote_identifier(label_column_name(target.name))
    variance_df = (
        scored.labels.rows.groupBy(*LABEL_KEYS)
        .agg(var_pop(label).alias("_spread"))
        .filter("_spread > 0")
    )
    train_df = join_null_safe(
        scored.rows.filter("_own < fold"), variance_df, LABEL_KEYS
    )
    variance = f"if({WEIGHT} > 1, coalesce(_spread, 0), 0)"

    def build_rmse_expr(name: str) -> Column:
        return expr(
            f"sqrt(sum({WEIGHT} * (pow({name} - {label}, 2) + {variance})) / sum({WEIGHT})) AS {name}"
        )

    return dict(
        zip(
            prediction_cols,
            train_df.groupBy("fold")
            .agg(*map(build_rmse_expr, prediction_cols))
            .groupBy()
            .avg(*prediction_cols)
            .first(),
        )
    )
