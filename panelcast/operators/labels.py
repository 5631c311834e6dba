"""Training labels.

A feature row is labelled by every stat row of the same player and date, so ``k`` such rows produce
``k * k`` training pairs. :func:`join_label_pairs` returns all of them. Everything else uses
:class:`Examples`, which stores each feature row once, with weight ``k`` and the mean of its labels.
Squared, Poisson and logistic loss are linear in the label up to a constant, so fitting on examples
gives the same model as fitting on pairs.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from panelcast.functions.names import (
    LABEL_KEYS,
    canonical_name,
    quote_identifier,
    rename_all,
)
from panelcast.operators.joins import join_many_to_many, join_null_safe
from panelcast.operators.normalize import normalize_logs, with_row_id
from panelcast.operators.windows import SameDateAggregate
from panelcast.workspace import materialize_features

logger = logging.getLogger(__name__)

WEIGHT = "n_pairs"

# A hash that identifies each example, used for sampling and partitioning.
EXAMPLE_KEY = "example_key"


def label_column_name(target: str) -> str:
    """Return the name of the label column for ``target``."""
    return f"label_{target}"


def min_label_column_name(target: str) -> str:
    """Return the column name for an example's minimum label, which cannot be recovered from the mean."""
    return f"lowest_{target}"


def find_target_column(columns: Sequence[str], target: str) -> str | None:
    """Return the canonical column name for ``target``, or log a warning and return None if it is missing."""
    canonical_names = {
        canonical_name(name).lower(): canonical_name(name) for name in columns
    }
    column = canonical_names.get(canonical_name(target).lower())
    if column is None:
        logger.warning(
            "The stats have no column for the target %s; its labels are all 0", target
        )
    return column


@dataclass(frozen=True)
class Labels:
    """Normalized game ``logs`` with a label column for each of the ``targets``."""

    logs: DataFrame
    targets: tuple[str, ...]

    @classmethod
    def of(
        cls, feed: DataFrame, targets: Sequence[str], binary: Collection[str] = ()
    ) -> "Labels":
        """Build labels, filling missing values with 0. A ``binary`` target is 1 where its value is 1, otherwise 0."""

        def build_label_sql(target: str) -> str:
            column = find_target_column(feed.columns, target)
            value_sql = (
                f"coalesce(double({quote_identifier(column)}), 0D)" if column else "0D"
            )
            return f"double({value_sql} = 1)" if target in binary else value_sql

        rename_all(targets, label_column_name)
        label_exprs = (
            f"{build_label_sql(target)} AS _label{index}"
            for index, target in enumerate(targets)
        )
        return cls(
            with_row_id(normalize_logs(feed)).selectExpr("*", *label_exprs),
            tuple(targets),
        )

    @property
    def rows(self) -> DataFrame:
        """The player, date, ``label_row_id`` and labels of each stat row."""
        label_exprs = (
            f"_label{index} AS {quote_identifier(label_column_name(target))}"
            for index, target in enumerate(self.targets)
        )
        return self.logs.selectExpr(*LABEL_KEYS, "row_id AS label_row_id", *label_exprs)

    @property
    def totals(self) -> dict[str, SameDateAggregate]:
        """The weight and label aggregates needed to build examples, computed in the window pass over ``logs``."""
        aggregates = {WEIGHT: SameDateAggregate("count", "_label0")}
        for index, target in enumerate(self.targets):
            aggregates[label_column_name(target)] = SameDateAggregate(
                "avg", f"_label{index}"
            )
            aggregates[min_label_column_name(target)] = SameDateAggregate(
                "min", f"_label{index}"
            )
        return aggregates


def join_label_pairs(features: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Join each feature row to every label row with the same player and date, using null-safe equality."""
    return join_many_to_many(features, label_rows, LABEL_KEYS)


@dataclass(frozen=True)
class Examples:
    """Training pairs aggregated into weighted examples.

    A row of ``rows`` with weight 1 is a single pair. A row with a higher weight represents its feature row
    paired with all the ``labels`` of its player and date, and stores their mean. ``digests`` holds a checksum
    per target over the row ids, players, dates and that target's labels. ``context`` lists the metrics
    that came from context tables.
    """

    rows: DataFrame
    labels: Labels
    n_rows: int
    n_pairs: int
    heaviest: int
    digests: Mapping[str, int]
    context: tuple[str, ...]

    @classmethod
    def of(
        cls, features: DataFrame, labels: Labels, context: Sequence[str] = ()
    ) -> "Examples":
        """Materialize feature rows for reuse across training passes. They must include the ``labels.totals`` columns."""
        df = materialize_features(features.withColumn(EXAMPLE_KEY, xxhash64("row_id")))
        rounded_labels = (
            col(quote_identifier(label_column_name(target))).cast("float")
            for target in labels.targets
        )
        digests = (
            F.sum(F.hash("row_id", *LABEL_KEYS, label)) for label in rounded_labels
        )
        summary = [
            value or 0
            for value in df.agg(
                count("*"), F.sum(WEIGHT), F.max(WEIGHT), *digests
            ).first()
        ]
        return cls(
            df,
            labels,
            *summary[:3],
            dict(zip(labels.targets, summary[3:])),
            tuple(context),
        )

    def with_rows(self, df: DataFrame) -> "Examples":
        """Return a copy with ``rows`` replaced by ``df``, which must represent the same training pairs."""
        return replace(self, rows=df)

    def expand(self, df: DataFrame) -> DataFrame:
        """Expand a small subset of the examples into individual pairs, each with its ``label_row_id``."""
        pairs = join_null_safe(
            df.drop(*self.labels.totals), self.labels.rows, LABEL_KEYS, "inner"
        )
        min_labels = {
            min_label_column_name(target): col(
                quote_identifier(label_column_name(target))
            )
            for target in self.labels.targets
        }
        return pairs.withColumns(
            {
                WEIGHT: expr("1L"),
                EXAMPLE_KEY: xxhash64("row_id", "label_row_id"),
                **min_labels,
            }
        )
