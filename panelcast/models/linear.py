"""Poisson and logistic regression models that predict with a native column expression."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.names import quote_identifier
from panelcast.models.targets import POISSON


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. An infinite intercept means the training labels were all 0 or all one class."""

    family: str
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def is_constant(self) -> bool:
        return math.isinf(self.intercept)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the expected count or the probability of class 1."""
        return df.withColumn(output_col, self._expected_value(self._weights))

    @staticmethod
    def predict_by_fold(
        models: Mapping[int, "LinearModel"], df: DataFrame, output_col: str
    ) -> DataFrame:
        """Score each row with the model for its ``fold`` in a single pass."""
        first_model = next(iter(models.values()))
        cases = " ".join(
            f"WHEN {fold} THEN array({', '.join(model._weights)})"
            for fold, model in models.items()
        )
        prediction = first_model._expected_value(
            f"get(_weights, {i})" for i in range(1 + len(first_model.features))
        )
        return (
            df.withColumn("_weights", expr(f"CASE fold {cases} END"))
            .withColumn(output_col, prediction)
            .drop("_weights")
        )

    @property
    def _weights(self) -> list[str]:
        return [
            f"double('{weight}')" for weight in (self.intercept, *self.coefficients)
        ]

    def _expected_value(self, weights: Iterable[str]) -> Column:
        inputs = ("1D", *map(quote_identifier, self.features))
        linear_predictor = " + ".join(
            f"{weight} * {value}" for weight, value in zip(weights, inputs, strict=True)
        )
        return expr(
            f"exp({linear_predictor})"
            if self.family == POISSON
            else f"1 / (1 + exp(-({linear_predictor})))"
        )
