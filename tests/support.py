"""Helpers for building small inputs and comparing results."""

import contextlib
import io
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.series import SLICE_ROWS_SETTING

TABLES = (
    "player_stats",
    "scout_stats",
    "play_by_play",
    "game_schedule",
    "game_lines",
    "team_defense",
    "defense_ratings",
    "next_games",
    "slate_files",
)

# With these settings, any group of more than a few dozen rows exceeds the per-task row limit.
SMALL_SLICE_SETTINGS = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}

LOG_TYPES = {
    "row_id": "BIGINT",
    "season": "INT",
    "player_id": "STRING",
    "player_name": "STRING",
    "game_id": "STRING",
    "game_date": "TIMESTAMP_NTZ",
    "team": "STRING",
    "opp": "STRING",
}


def day(number: int) -> datetime:
    """Return midnight on the given day of October 2023, rolling over into later months."""
    return datetime(2023, 9, 30) + timedelta(days=number)


def make_game_logs(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build game logs with the given columns, defaulting to one player on consecutive days."""
    row_ids = range(1, len(next(iter(columns.values()))) + 1)
    default_rows = [
        (row_id, 2023, "p1", "Pat", f"g{row_id}", day(row_id), "AAA", "BBB")
        for row_id in row_ids
    ]
    columns = {**dict(zip(LOG_TYPES, zip(*default_rows))), **columns}
    types = {**LOG_TYPES, "loaded_at": "TIMESTAMP_NTZ"}
    schema = ", ".join(f"{name} {types.get(name, 'DOUBLE')}" for name in columns)
    return create_small_dataframe(
        spark, list(zip(*columns.values(), strict=True)), schema
    )


def values(
    df: DataFrame, column: str, order_by: str | Sequence[str] = "row_id"
) -> list:
    """Collect one column as a list, sorted by ``order_by``."""
    return df.orderBy(order_by).toArrow()[column].to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextlib.contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_column, expected_column in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-12, atol=1e-9, err_msg=name
            )
        else:
            assert actual_column.to_pylist() == expected_column.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(position): column
            for position, column in enumerate(non_float_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
