"""Range boundaries over a sort order, and a binary search that assigns each row to a range."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sort_array,
    when,
)

from panelcast.functions.names import quote_identifier


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending with nulls last."""
    fields = (
        f"'null{i}', {quote_identifier(name)} IS NULL, 'value{i}', {quote_identifier(name)}"
        for i, name in enumerate(columns)
    )
    return expr(f"named_struct({', '.join(fields)})")


@dataclass(frozen=True)
class Cuts:
    """Sorted range boundaries over ``columns``, computed once so they are consistent across tasks and retries."""

    columns: tuple[str, ...]
    keys: Column
    count: int

    @classmethod
    def at(cls, df: DataFrame, columns: Sequence[str]) -> "Cuts":
        """Create one boundary per row of ``df``. They are collected to the driver, so the caller must limit the row count."""
        boundaries_df = df.agg(
            sort_array(collect_list(sort_key(columns))).alias("keys")
        )
        table = boundaries_df.toArrow()
        keys = df.sparkSession.createDataFrame(table, boundaries_df.schema).scalar()
        return cls(tuple(columns), keys, len(table["keys"][0]))

    def locate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: the number of boundaries less than or equal to each row's sort key."""
        key = sort_key(self.columns)
        position = col(output_col)
        df = df.withColumn(output_col, lit(0))
        for power in reversed(range(self.count.bit_length())):
            stride = 1 << power
            should_advance = get(self.keys, position + (stride - 1)) <= key
            df = df.withColumn(
                output_col, position + when(should_advance, stride).otherwise(0)
            )
        # The explode blocks predicate pushdown: a filter pushed through the search would double in size at each step.
        return df.withColumn(output_col, explode(array(position)))

    def agrees(self, index: Column, prefix_length: int) -> Column:
        """Return whether a boundary exists at ``index`` and matches the row on the first ``prefix_length`` columns."""
        boundary = get(self.keys, index)
        conditions = (
            boundary[f"value{i}"].eqNullSafe(col(quote_identifier(self.columns[i])))
            for i in range(prefix_length)
        )
        return reduce(operator.and_, conditions, index < self.count)
