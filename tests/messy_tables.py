"""Generate a copy of the tables with synthetic data quality issues for testing."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

NON_NULL_COLUMNS = {
    "row_id",
    "line_id",
    "slate_id",
    "season",
    "loaded_at",
    "file_name",
    "csv_text",
}
TABLES_ALLOWING_DUPLICATES = {
    "play_by_play",
    "game_lines",
    "team_defense",
    "defense_ratings",
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    "#1",
    " Ünï ",
    "😀",
]

HOT_PLAYER = "PL00000127"
HOT_TEAM = "ACD0"

# The second timestamp falls in a DST gap, so it does not exist in the test session's time zone.
DST_EDGE_TIMESTAMPS = [
    datetime(2022, 11, 6, 1, 30, 0, 250),
    datetime(2023, 3, 12, 2, 30),
]


def write_messy_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting nulls, NaNs, edge-case strings, duplicates, and hot player and team keys (a third of rows)."""
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        protected_columns = NON_NULL_COLUMNS | (
            {"game_id"} if name == "game_schedule" else set()
        )
        rows = [
            _corrupt_row(row, table.schema, protected_columns, rng)
            for row in table.to_pylist()
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _corrupt_row(
    row: dict, schema: pa.Schema, protected_columns: set[str], rng: random.Random
) -> dict:
    hot_keys = (
        {
            "player_id": HOT_PLAYER,
            "gsis_id": HOT_PLAYER,
            "team": HOT_TEAM,
            "opp": HOT_TEAM,
        }
        if "opp" in row
        else {}
    )
    for field in schema:
        if field.name in protected_columns:
            continue
        draw = rng.random()
        if draw < 0.04:
            row[field.name] = None
        elif draw < 0.06 and pa.types.is_floating(field.type):
            row[field.name] = float("nan")
        elif draw < 0.06 and pa.types.is_string(field.type):
            row[field.name] = rng.choice(EDGE_CASE_STRINGS)
        elif draw < 0.06 and pa.types.is_timestamp(field.type):
            row[field.name] = rng.choice(DST_EDGE_TIMESTAMPS)
        elif draw > 2 / 3 and field.name in hot_keys:
            row[field.name] = hot_keys[field.name]
    return row
