"""Versioned storage for trained models, with one current model per target.

Each model is one JSON file, ``<folder>/model_<target>/<version>.json``. Writes are atomic, so a
partially written model is never loaded. Saving a target again adds a new version that supersedes
the earlier ones.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

import numpy as np
from pyspark.sql import SparkSession

from panelcast.functions.names import require_columns
from panelcast.models.linear import LinearModel
from panelcast.models.targets import REGRESSION
from panelcast.models.trees import Tree, TreeModel, TreeSettings
from panelcast.operators.features import FeatureSettings
from panelcast.sources import files

Model = LinearModel | TreeModel

_PREFIX = "model_"


@dataclass(frozen=True)
class TrainingSpec:
    """The inputs that determine a model, used to detect whether a later run would train the same one.

    ``data_digest`` fingerprints the training rows and labels, and therefore their season. ``context`` lists the
    features that came from a context table; without that table they would only be placeholders.
    """

    family: str
    features: tuple[str, ...]
    context: tuple[str, ...]
    data_digest: int
    n_folds: int
    trees: TreeSettings | None


@dataclass(frozen=True)
class TrainedModel:
    """A model and the metadata needed to apply and evaluate it.

    ``run`` is the training run's sequence number within the folder, and ``place`` is the target's index in that run.
    """

    target: str
    model: Model
    settings: FeatureSettings
    n_rows: int
    cv_mae: float | None = None
    cv_auc: float | None = None
    run: int = 1
    place: int = 0
    path: str | None = None
    recipe: TrainingSpec | None = None


class ModelStore:
    """Saves and loads the models in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def save(self, trained: TrainedModel) -> TrainedModel:
        """Save ``trained`` as the latest version for its target, and return it with ``path`` set."""
        current_path = self._current(trained.target)
        version = int(PurePosixPath(current_path).stem) + 1 if current_path else 1
        stored = replace(
            trained, path=f"{self._home(trained.target)}/{version:06d}.json"
        )
        files.write_text_atomic(
            self.spark,
            stored.path,
            json.dumps(asdict(stored), default=np.ndarray.tolist),
        )
        return stored

    def targets(self) -> list[str]:
        """List the targets that have a fully written model."""
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith(_PREFIX)
        )
        return [
            target
            for name in names
            if self._current(target := unquote(name.removeprefix(_PREFIX)))
        ]

    def load(self, targets: Collection[str] | None = None) -> dict[str, TrainedModel]:
        """Load the latest model for each given target, or for every stored target in training order."""
        stored_targets = self.targets()
        if targets is not None:
            require_columns(
                stored_targets, targets, f"{self.folder} holds no model for"
            )
            return {target: self._read(self._current(target)) for target in targets}
        models = (self._read(self._current(target)) for target in stored_targets)
        return {
            trained.target: trained
            for trained in sorted(models, key=lambda model: (model.run, model.place))
        }

    def _home(self, target: str) -> str:
        return f"{self.folder}/{_PREFIX}{quote(target, safe='')}"

    def _current(self, target: str) -> str | None:
        versions = files.list_names(self.spark, self._home(target))
        return f"{self._home(target)}/{versions[-1]}" if versions else None

    def _read(self, path: str) -> TrainedModel:
        record = json.loads(
            files.read_text(self.spark, path), object_hook=_lists_to_tuples
        )
        model = record["model"]
        if model["family"] == REGRESSION:
            model = TreeModel(
                **{
                    **model,
                    "trees": tuple(
                        Tree(*map(np.array, tree)) for tree in model["trees"]
                    ),
                }
            )
        else:
            model = LinearModel(**model)
        if spec := record.get("recipe"):
            record["recipe"] = TrainingSpec(
                **{**spec, "trees": spec["trees"] and TreeSettings(**spec["trees"])}
            )
        record.update(
            model=model, settings=FeatureSettings(**record["settings"]), path=path
        )
        return TrainedModel(**record)


def next_run_number(models: Mapping[str, TrainedModel]) -> int:
    """Return the highest run number in ``models`` plus one, or 1 if there are no models."""
    return 1 + max((trained.run for trained in models.values()), default=0)


def _lists_to_tuples(record: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in record.items()
    }
