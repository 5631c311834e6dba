"""Build training examples from a stats feed and fit models on them."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from panelcast.models.boosting import fit_tree_models
from panelcast.models.newton import fit_linear_models
from panelcast.models.store import Model
from panelcast.models.targets import (
    CLASSIFICATION,
    REGRESSION,
    FitSpec,
    Target,
    resolve_targets,
)
from panelcast.models.trees import DEFAULT_TREES, TreeSettings
from panelcast.operators.context import get_available_metrics
from panelcast.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    build_feature_table,
    get_default_features,
)
from panelcast.operators.labels import Examples, Labels


def prepare_examples(
    feed: DataFrame,
    targets: Iterable[str | Target],
    defense: DataFrame | None = None,
    games: DataFrame | None = None,
    *,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (),
) -> tuple[Examples, list[Target]]:
    """Build features once for all ``targets`` and return the labeled examples and resolved targets."""
    targets = resolve_targets(
        targets, get_default_features(feed, defense, games, settings)
    )
    feature_cols = [name for target in targets for name in target.features]
    binary_targets = [
        target.name for target in targets if target.family == CLASSIFICATION
    ]
    labels = Labels.of(feed, [target.name for target in targets], binary_targets)
    keep_cols = ("row_id", *keep)
    feature_table = build_feature_table(
        labels.logs,
        defense,
        games,
        feature_cols=feature_cols,
        settings=settings,
        keep=keep_cols,
        same_date=labels.totals,
    )
    return (
        Examples.of(feature_table.rows, labels, get_available_metrics(defense, games)),
        targets,
    )


def iter_fitted_models(
    examples: Examples, fits: Sequence[FitSpec], trees: TreeSettings
) -> Iterator[dict[FitSpec, Model]]:
    """Train all ``fits`` and yield models as they complete: linear models first, then tree models per target."""
    yield from fit_linear_models(
        examples.rows, [fit for fit in fits if fit.target.family != REGRESSION]
    )
    for target in dict.fromkeys(
        fit.target for fit in fits if fit.target.family == REGRESSION
    ):
        target_fits = [fit for fit in fits if fit.target == target]
        yield dict(zip(target_fits, fit_tree_models(examples.rows, target_fits, trees)))


def fit_models(
    examples: Examples, fits: Sequence[FitSpec], trees: TreeSettings = DEFAULT_TREES
) -> dict[FitSpec, Model]:
    """Train a model for each of ``fits``, sharing passes over the examples."""
    return {
        fit: model
        for models in iter_fitted_models(examples, fits, trees)
        for fit, model in models.items()
    }


def fit_model(
    examples: Examples,
    target: Target,
    where: str = "true",
    trees: TreeSettings = DEFAULT_TREES,
) -> Model:
    """Fit one model on the examples that match the SQL predicate ``where``."""
    (model,) = fit_models(examples, [FitSpec(target, where)], trees).values()
    require_both_classes(target, model)
    return model


def is_single_class(model: Model) -> bool:
    """Return whether ``model`` is a classifier trained on only one class."""
    return model.family == CLASSIFICATION and model.is_constant


def require_both_classes(target: Target, model: Model) -> None:
    """Raise ``ValueError`` if ``model`` is a classifier trained on only one class."""
    if is_single_class(model):
        raise ValueError(f"The training labels of {target.name} hold only one class")
