"""Expanding-window folds for time series cross-validation.

Training pairs are ordered by date (nulls last), then by feature row and label row. The tail of that
order is split into equal blocks; each fold validates on one block and trains on everything before it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    xxhash64,
)

from panelcast.functions.names import GAME_ORDER, LABEL_KEYS, quote_identifier
from panelcast.operators.cuts import Cuts
from panelcast.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    materialize_small_table,
)
from panelcast.operators.labels import WEIGHT, Examples, join_label_pairs
from panelcast.operators.series import Series, find_rows_at_positions
from panelcast.workspace import materialize

DEFAULT_FOLDS = 5

# The ``fold`` value for pairs before the first validation block, which are in every fold's training set.
ALWAYS_TRAINING = -1

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class FoldLayout:
    """Validation block boundaries for ``n_pairs`` pairs. The remainder goes to the first training block."""

    n_pairs: int
    n_folds: int

    def __post_init__(self) -> None:
        if self.n_folds < 1:
            raise ValueError(f"There must be at least one fold, not {self.n_folds}")
        if self.n_pairs <= self.n_folds:
            raise ValueError(
                f"{self.n_folds} folds need more than {self.n_folds} rows, but there are {self.n_pairs}"
            )

    @property
    def block_size(self) -> int:
        return self.n_pairs // (self.n_folds + 1)

    @property
    def starts(self) -> list[int]:
        """The start offset of each validation block, which is also the size of its fold's training set."""
        return [
            self.n_pairs - (self.n_folds - fold) * self.block_size
            for fold in range(self.n_folds)
        ]

    def fold_at(self, position_sql: str) -> Column:
        """Return a pair's validation fold, given a SQL expression for its zero-based position."""
        offset = self.starts[0]
        return expr(
            f"if({position_sql} < {offset}, {ALWAYS_TRAINING}, int(({position_sql} - {offset}) div {self.block_size}))"
        )

    def per_fold(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``fold``, adding that fold's start offset as ``n_train``."""
        return df.select(
            "*",
            posexplode(lit(self.starts).cast("array<long>")).alias("fold", "n_train"),
        )


def assign_folds(examples: Examples, n_folds: int = DEFAULT_FOLDS) -> Examples:
    """Assign each example its validation ``fold``.

    Avoids a global sort by finding the feature row at each block boundary and comparing all rows
    against those boundaries. A feature row that spans two blocks is expanded into individual pairs.
    """
    layout = FoldLayout(examples.n_pairs, n_folds)
    boundaries = materialize_small_table(
        find_rows_at_positions(
            examples.rows, GAME_ORDER, WEIGHT, layout.starts, examples.n_rows
        )
    )
    df = (
        Cuts.at(boundaries, GAME_ORDER)
        .locate(examples.rows, "fold")
        .withColumn("fold", col("fold") - 1)
    )

    split_rows = boundaries.filter("starts < place").drop("place")
    if split_rows.isEmpty():
        return examples.with_rows(df)
    pairs = examples.expand(
        broadcast_if_small(
            join_null_safe(examples.rows, split_rows.distinct(), GAME_ORDER, "inner")
        )
    )
    # Context joins can duplicate a feature row with different values; use a row hash as a deterministic tiebreaker.
    pairs = pairs.withColumn("_copy", xxhash64(*map(quote_identifier, pairs.columns)))
    series = Series.of(
        pairs, ["starts"], ["label_row_id", "_copy"], longest=examples.heaviest
    )
    numbered = series.with_position("_nth").to_rows()
    assigned = numbered.withColumn(
        "fold", layout.fold_at("starts + _nth - 1")
    ).selectExpr(*map(quote_identifier, df.columns))
    return examples.with_rows(
        join_null_safe(df, split_rows, GAME_ORDER, "left_anti").unionByName(
            materialize(assigned)
        )
    )


def build_numbered_pairs(logs: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return every training pair with its zero-based position ``seq`` and its validation ``fold``, if any.

    Feature rows and label rows are numbered before the join, so the pairs are never sorted.
    """
    row_keys = logs.select("row_id", *LABEL_KEYS)
    weighted = materialize(
        join_null_safe(
            row_keys,
            row_keys.groupBy(*LABEL_KEYS).agg(count("*").alias(WEIGHT)),
            LABEL_KEYS,
        )
    )
    n_rows, n_pairs, max_weight = weighted.agg(
        count("*"), F.sum(WEIGHT), F.max(WEIGHT)
    ).first()
    layout = FoldLayout(n_pairs or 0, n_folds)
    labels = (
        Series.of(row_keys, LABEL_KEYS, ["row_id"], longest=max_weight)
        .with_position("_nth")
        .to_rows()
    )
    features = _with_pair_offset(weighted, GAME_ORDER, n_rows)
    pairs = join_label_pairs(
        features, labels.withColumnRenamed("row_id", "label_row_id")
    )
    numbered = pairs.selectExpr(
        "row_id", "label_row_id", "game_date", "_first + _nth - 1 AS seq"
    )
    return numbered.withColumn(
        "fold", nullif(layout.fold_at("seq"), lit(ALWAYS_TRAINING))
    )


def describe_folds(logs: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Summarize each fold's sizes, date boundaries and number of training pairs on its first validation date."""
    key_counts = logs.groupBy(*LABEL_KEYS).agg(count("*").alias("k"))
    pairs_per_date = materialize(
        key_counts.groupBy("game_date").agg(expr(f"sum(k * k) AS {WEIGHT}"))
    )
    n_dates, n_pairs = pairs_per_date.agg(count("*"), F.sum(WEIGHT)).first()
    layout = FoldLayout(n_pairs or 0, n_folds)
    fold_dates = layout.per_fold(
        _with_pair_offset(pairs_per_date, ["game_date"], n_dates)
    ).selectExpr(
        "fold",
        "n_train",
        f"{layout.block_size}L AS n_valid",
        "greatest(n_train - _first, 0) AS n_trained",
        "if(_first < n_train, game_date, NULL) AS train_date",
        f"if(_first < n_train + {layout.block_size} AND _first + {WEIGHT} > n_train, game_date, NULL) AS valid_date",
    )
    return fold_dates.groupBy("fold", "n_train", "n_valid").agg(
        expr("max(train_date) AS train_last_date"),
        expr("min(valid_date) AS valid_first_date"),
        expr("max(valid_date) AS valid_last_date"),
        expr("coalesce(min_by(n_trained, valid_date), 0) AS n_train_on_first_date"),
    )


def compute_date_aligned_folds(
    logs: DataFrame, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return cutoff dates that split the dated rows into roughly equal blocks, with the exact size of each fold.

    The cutoffs come from a quantile sketch, so no sort is needed and no date is split across blocks.
    """
    dates = logs.filter("game_date IS NOT NULL").select("game_date")
    quantiles = [(fold + 1) / (n_folds + 1) for fold in range(n_folds)]
    # The sketch depends on merge order, so materialize the cutoffs before counting rows.
    cutoffs = materialize_small_table(
        dates.agg(
            percentile_approx("game_date", quantiles, QUANTILE_ACCURACY).alias("cuts")
        )
    )
    cutoff_flags = dates.select(
        *(
            (col("game_date") <= cutoffs.scalar()[i]).alias(f"by{i}")
            for i in range(n_folds)
        )
    )
    sizes = cutoff_flags.agg(
        array(*map(count_if, cutoff_flags.columns), count("*")).alias("sizes")
    )
    folds = sizes.withColumn("cuts", cutoffs.scalar()).selectExpr(
        "sizes", "posexplode(cuts) AS (fold, cut_date)"
    )
    return folds.selectExpr(
        "fold",
        "cut_date",
        "sizes[fold] AS n_train",
        "sizes[fold + 1] - sizes[fold] AS n_valid",
    )


def _with_pair_offset(
    weighted: DataFrame, order_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``_first``, the total number of pairs represented by all preceding rows."""
    running_totals = (
        Series.of(weighted, [], order_cols, longest=n_rows)
        .with_running_sums({"_first": WEIGHT})
        .to_rows()
    )
    return running_totals.withColumn("_first", col("_first") - col(WEIGHT))
