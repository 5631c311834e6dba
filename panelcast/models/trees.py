"""Regression tree ensembles: hyperparameters, data structures and prediction."""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, get, lit

from panelcast.functions.names import quote_identifier
from panelcast.models.targets import REGRESSION

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TreeSettings:
    """Tree training hyperparameters. Rows and columns are resampled for every tree.

    ``leaf_penalty`` is L2 regularization: it shrinks each leaf as if it had that many extra rows with zero residual.
    """

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 6
    row_sample: float = 0.9
    column_sample: float = 0.9
    seed: int = 42
    leaf_penalty: float = 1.0
    max_bins: int = 32

    def __post_init__(self) -> None:
        rules = {
            "n_trees must be at least 1": self.n_trees >= 1,
            "learning_rate must be above 0 and at most 1": 0 < self.learning_rate <= 1,
            "max_depth must be from 1 to 12": 1 <= self.max_depth <= 12,
            "row_sample must be above 0 and at most 1": 0 < self.row_sample <= 1,
            "column_sample must be above 0 and at most 1": 0 < self.column_sample <= 1,
            "leaf_penalty must be above 0": self.leaf_penalty > 0,
            "max_bins must be from 2 to 256": 2 <= self.max_bins <= 256,
        }
        if not all(rules.values()):
            raise ValueError(
                "; ".join(
                    message for message, is_valid in rules.items() if not is_valid
                )
            )


DEFAULT_TREES = TreeSettings()

# Up to this depth, evaluating every node's split on all rows is faster than looking up each row's current node.
SWEPT_LEVELS = 6


class Tree(NamedTuple):
    """A complete binary tree stored in level order. A row goes right if its feature exceeds the split threshold."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.features).bit_length()

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. ``inputs`` has shape ``(n_features, n_rows)``."""
        bitmask_depth = min(self.depth, SWEPT_LEVELS)
        positions = self._places_at(bitmask_depth, inputs)
        if bitmask_depth == self.depth:
            return positions
        row_indices = np.arange(inputs.shape[1])
        feature_offsets = self.features * len(row_indices)
        node = positions + (2**bitmask_depth - 1)
        for _ in range(self.depth - bitmask_depth):
            # Every index is in range; "wrap" is only used to skip NumPy's slower bounds check.
            value = inputs.take(
                feature_offsets.take(node, mode="wrap") + row_indices, mode="wrap"
            )
            node += node + 1 + (value > self.cuts.take(node, mode="wrap"))
        return node - len(self.features)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(inputs), mode="wrap")

    def _places_at(self, depth: int, inputs: np.ndarray) -> np.ndarray:
        """Return each row's node position within level ``depth``. Each node's rows are tracked in a bitmask."""
        n_rows = inputs.shape[1]
        node_masks = np.packbits(np.ones((1, n_rows), bool), axis=1)
        positions = np.zeros(n_rows, np.uint8)
        for level in range(depth):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            splits = zip(self.features[nodes].tolist(), self.cuts[nodes].tolist())
            right = node_masks & np.array(
                [
                    np.packbits(inputs[feature] > threshold)
                    for feature, threshold in splits
                ]
            )
            positions += positions + np.unpackbits(
                np.bitwise_or.reduce(right), count=n_rows
            )
            node_masks = np.hstack([node_masks ^ right, right]).reshape(
                2 * len(right), right.shape[1]
            )
        return positions.astype(np.intp)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Predicts the mean training label plus a sum of trees. ``gains`` holds each feature's squared error reduction."""

    features: tuple[str, ...]
    mean: float
    trees: tuple[Tree, ...]
    gains: tuple[float, ...]
    family: str = REGRESSION

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the unclipped prediction as ``output_col``."""
        return df.withColumn(output_col, _prediction({0: self}, lit(0)))

    @staticmethod
    def predict_by_fold(
        models: Mapping[int, "TreeModel"], df: DataFrame, output_col: str
    ) -> DataFrame:
        """Score each row with the model for its ``fold``."""
        return df.withColumn(output_col, _prediction(models, col("fold")))

    @staticmethod
    def predict_stages(
        models: Mapping[int, "TreeModel"], df: DataFrame, stages: Mapping[str, int]
    ) -> DataFrame:
        """Like :meth:`predict_by_fold`, but add a column per ``name: n`` in ``stages``, using the first ``n`` trees."""
        ensembles = _extract_ensembles(models)
        tree_counts = list(stages.values())

        @arrow_udf("array<double>")
        def predict(model_keys: pa.Array, features: pa.Array) -> pa.Array:
            result = np.full((len(model_keys), len(tree_counts)), np.nan)
            for row_mask, inputs, mean, trees in _group_by_ensemble(
                ensembles, model_keys, features
            ):
                result[row_mask] = _staged_predictions(mean, trees, inputs, tree_counts)
            return pa.ListArray.from_arrays(
                np.arange(0, result.size + 1, len(tree_counts)),
                _to_nullable_array(result.ravel()),
            )

        df = df.withColumn("_stages", predict("fold", _inputs(models)))
        return df.withColumns(
            {name: get("_stages", i) for i, name in enumerate(stages)}
        ).drop("_stages")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain."""
        return {
            name: gain / (sum(self.gains) or 1.0)
            for name, gain in zip(self.features, self.gains)
        }


def _prediction(models: Mapping[int, TreeModel], model_key: Column) -> Column:
    ensembles = _extract_ensembles(models)

    @arrow_udf("double")
    def predict(model_keys: pa.Array, features: pa.Array) -> pa.Array:
        result = np.full(len(model_keys), np.nan)
        for row_mask, inputs, mean, trees in _group_by_ensemble(
            ensembles, model_keys, features
        ):
            result[row_mask] = sum((tree.predict(inputs) for tree in trees), mean)
        return _to_nullable_array(result)

    return predict(model_key, _inputs(models))


def _extract_ensembles(models: Mapping[int, TreeModel]) -> dict[int, tuple]:
    return {key: (model.mean, model.trees) for key, model in models.items()}


def _inputs(models: Mapping[int, TreeModel]) -> Column:
    names = next(iter(models.values())).features
    return expr(
        f"CAST(array({', '.join(map(quote_identifier, names))}) AS ARRAY<DOUBLE>)"
    )


def _group_by_ensemble(
    ensembles: Mapping[int, tuple], model_keys: pa.Array, features: pa.Array
) -> Iterator[tuple]:
    """Group rows by ``model_keys``, yielding each ensemble's row mask, feature-major inputs, mean and trees."""
    inputs = np.asarray(features.flatten()).reshape(len(model_keys), -1).T
    for key, (mean, trees) in ensembles.items():
        row_mask = np.asarray(model_keys) == key
        yield row_mask, np.ascontiguousarray(inputs[:, row_mask]), mean, trees


def _staged_predictions(
    mean: float, trees: Sequence[Tree], inputs: np.ndarray, tree_counts: Sequence[int]
) -> np.ndarray:
    """Return each row's prediction at every ensemble size in ``tree_counts``, evaluating each tree only once."""
    running_totals = accumulate(
        (tree.predict(inputs) for tree in trees), initial=np.full(inputs.shape[1], mean)
    )
    predictions = {
        count: total
        for count, total in enumerate(running_totals)
        if count in tree_counts
    }
    return np.column_stack([predictions[count] for count in tree_counts])


def _to_nullable_array(values: np.ndarray) -> pa.Array:
    return pa.array(values, from_pandas=True)
