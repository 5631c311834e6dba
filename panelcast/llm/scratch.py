"""Materialize scratch tables that are much smaller than the corpus the session's partition count was tuned for."""

from pyspark.sql import DataFrame

from panelcast.workspace import materialize

MIN_FILE_BYTES = 8 << 20
ROW_BYTES = 64


def materialize_compactly(df: DataFrame, n_rows: int, text_bytes: int = 0) -> DataFrame:
    """Coalesce ``df`` based on core count and estimated size to avoid small files, then ``materialize`` it."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.coalesce(
            max(parallelism, (n_rows * ROW_BYTES + text_bytes) // MIN_FILE_BYTES)
        )
    )
