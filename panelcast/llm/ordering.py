"""Compute prefix sums over a global ordering without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.joins import get_max_parallelism
from panelcast.workspace import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer expression in ``amounts``. Nulls sort last.

    Rows are range-partitioned, and each partition is summed independently and offset by the total of all preceding
    partitions. Only one row per shuffle partition is collected and broadcast.
    """
    sort_keys = [col(name).asc_nulls_last() for name in order_by]
    partitioned = df.withColumns(dict(amounts)).repartitionByRange(
        get_max_parallelism(df), *sort_keys
    )
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    offset_rows, running_totals = [], [0] * len(amounts)
    for partition_id, *totals in sorted(
        partitioned.groupBy("range").sum(*amounts).collect()
    ):
        offset_rows.append((partition_id, running_totals))
        running_totals = [
            offset + total for offset, total in zip(running_totals, totals)
        ]
    offsets = broadcast(
        create_small_dataframe(
            df.sparkSession, offset_rows, "range INT, offsets ARRAY<BIGINT>"
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: col("offsets")[i] + F.sum(name).over(window) - col(name)
        for i, name in enumerate(amounts)
    }
    return partitioned.join(offsets, "range").withColumns(sums).drop("range", "offsets")
