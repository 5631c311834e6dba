"""Enrich game logs with opponent and game context.

Both joins are null-safe left equi-joins. Duplicate keys in a context table fan out the log rows;
:func:`audit_context_joins` reports how many are affected without running the full join.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    struct,
)

from panelcast.functions.dates import with_game_date
from panelcast.functions.names import (
    DEFENSE_METRICS,
    defense_metric_name,
    quote_identifier,
    rename_all,
    require_columns,
)
from panelcast.functions.numbers import nan_to_null, with_null_doubles
from panelcast.operators.joins import (
    MATCHES_PER_SALT,
    is_broadcastable,
    join_many_to_many,
    join_null_safe,
)

GAME_METRICS = ("game_total", "game_spread", "pace", "weather_wind")

# Maps each metric to its source column in the games table.
GAME_METRIC_SOURCES = {"game_total": "total", "game_spread": "spread", "pace": "plays"}


def add_context(
    logs: DataFrame, defense: DataFrame | None, games: DataFrame | None
) -> DataFrame:
    """Add defense and game context to the logs."""
    return add_game_context(add_defense_context(logs, defense), games)


def build_context_lookups(
    defense: DataFrame | None, games: DataFrame | None, required_cols: Collection[str]
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Build join functions that add each log row's context matches as an array column, keyed by that column's name.

    They preserve the row count, so they can run before the window functions, and :func:`add_context` later explodes
    the arrays instead of shuffling wide rows. Columns that cannot map to ``required_cols`` are pruned. Broadcastable
    tables are skipped because they need no lookup, as are tables with a hot key, whose arrays would be too large.
    """
    lookups, required_cols = {}, set(map(str.lower, required_cols))
    for source_df, prepare_join in (
        (defense, prepare_defense_join),
        (games, prepare_games_join),
    ):
        if source_df is None or is_broadcastable(source_df):
            continue
        table, keys = prepare_join(source_df)
        if (
            table.groupBy(*keys)
            .count()
            .filter(col("count") > MATCHES_PER_SALT)
            .isEmpty()
        ):
            fields = (
                col(quote_identifier(name)).alias(f"column{position}")
                for position, name in enumerate(table.columns)
                if name not in keys and required_cols & _candidate_column_names(name)
            )
            matches = collect_list(struct(lit(True).alias("found"), *fields)).alias(
                _matches_column_name(keys)
            )
            lookups[_matches_column_name(keys)] = partial(
                join_null_safe, right=table.groupBy(*keys).agg(matches), keys=keys
            )
    return lookups


def get_available_metrics(
    defense: DataFrame | None, games: DataFrame | None
) -> tuple[str, ...]:
    """Return the metrics that :func:`add_context` reads from these tables instead of filling with placeholders."""
    return (
        *(() if defense is None else DEFENSE_METRICS),
        *(() if games is None else GAME_METRICS),
    )


def add_defense_context(logs: DataFrame, defense: DataFrame | None) -> DataFrame:
    """Join defense ratings on opponent, and also on date if the table has dates.

    Defense metrics are identified by substrings of their names, and other columns that collide
    with log columns get the suffix ``_def``. If ``defense`` is None, the four metrics are null.
    """
    if defense is None:
        return with_null_doubles(logs, DEFENSE_METRICS)
    ratings, keys = prepare_defense_join(defense)
    logs = logs.drop(*DEFENSE_METRICS)

    def get_output_name(name: str) -> str:
        return (
            name
            if name in keys
            else defense_metric_name(_add_suffix_on_collision(name, logs, "_def"))
        )

    return _join_context(
        logs, ratings.toDF(*rename_all(ratings.columns, get_output_name)), keys
    )


def add_game_context(logs: DataFrame, games: DataFrame | None) -> DataFrame:
    """Join the games table on game ID, and also on date if the table has dates.

    Columns that collide with log columns get the suffix ``_g``. Pace falls back to the number of plays
    only if there is no pace column at all. If ``games`` is None, the four metrics are null.
    """
    if games is None:
        return with_null_doubles(logs, GAME_METRICS)
    games, keys = prepare_games_join(games)
    names = rename_all(
        games.columns,
        lambda name: (
            name if name in keys else _add_suffix_on_collision(name, logs, "_g")
        ),
    )
    joined = _join_context(logs, games.toDF(*names), keys)
    sources = (
        {**GAME_METRIC_SOURCES, "pace": "pace"}
        if "pace" in joined.columns
        else GAME_METRIC_SOURCES
    )
    return joined.withColumns(
        {
            name: col(source)
            for name, source in sources.items()
            if source in joined.columns
        }
    )


def prepare_defense_join(defense: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prepare the defense table for joining to game logs, and return it with its join keys."""
    require_columns(defense.columns, ["team"], "The defense table lacks a column")
    return _prepare_join_keys(
        defense.withColumnRenamed("opp", "opp_def").withColumn("opp", col("team")),
        "opp",
    )


def prepare_games_join(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Prepare the games table for joining to game logs, and return it with its join keys."""
    require_columns(games.columns, ["game_id"], "The games table lacks a column")
    return _prepare_join_keys(games, "game_id")


def audit_context_joins(
    logs: DataFrame, tables: Mapping[str, tuple[DataFrame, list[str]]]
) -> DataFrame:
    """Count the input, unmatched, fanned-out and output rows of each join, per season and context table.

    Both sides are aggregated by join key first, so the audit stays cheap even when the full join is expensive.
    """

    def count_matches(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
        log_counts = logs.groupBy("season", *keys).agg(count("*").alias("n"))
        context_counts = table.groupBy(*keys).agg(count("*").alias("matches"))
        return join_null_safe(log_counts, context_counts, keys).select(
            "season", lit(name).alias("context_table"), "n", "matches"
        )

    key_counts = reduce(
        DataFrame.unionByName,
        (count_matches(name, *join_spec) for name, join_spec in tables.items()),
    )
    return key_counts.groupBy("season", "context_table").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(if(matches IS NULL, n, 0)) AS n_unmatched"),
        expr("sum(if(matches > 1, n, 0)) AS n_multiplied"),
        expr("sum(n * coalesce(matches, 1)) AS n_rows_after"),
    )


def _join_context(logs: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join a context table, reusing pre-joined matches if present. Broadcastable tables skip skew detection."""
    if _matches_column_name(keys) in logs.columns:
        return _explode_matches(logs, table, keys)
    join = join_null_safe if is_broadcastable(table) else join_many_to_many
    return join(logs, table, keys, "left")


def _explode_matches(logs: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Explode the matches array in ``logs`` to one row per match. Pruned columns are added back as nulls."""
    matches_col = _matches_column_name(keys)
    struct_fields = logs.schema[matches_col].dataType.elementType.names
    columns = {
        field.name: (
            col(matches_col)[f"column{i}"]
            if f"column{i}" in struct_fields
            else lit(None).cast(field.dataType)
        )
        for i, field in enumerate(table.schema)
        if field.name not in keys
    }
    return (
        logs.withColumn(matches_col, explode_outer(matches_col))
        .withColumns(columns)
        .drop(matches_col)
    )


def _matches_column_name(keys: list[str]) -> str:
    return f"_matches_on_{keys[0]}"


def _candidate_column_names(name: str) -> set[str]:
    """Return all possible output names for a context column, in lowercase."""
    metrics = (
        metric for metric, source in GAME_METRIC_SOURCES.items() if source == name
    )
    renamed = (
        defense_metric_name(name),
        defense_metric_name(f"{name}_def"),
        f"{name}_g",
    )
    return {candidate.lower() for candidate in (name, *renamed, *metrics)}


def _prepare_join_keys(table: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    table = nan_to_null(table)
    return (
        (with_game_date(table), [key, "game_date"])
        if "game_date" in table.columns
        else (table, [key])
    )


def _add_suffix_on_collision(name: str, logs: DataFrame, suffix: str) -> str:
    return name + suffix if name.lower() in map(str.lower, logs.columns) else name
