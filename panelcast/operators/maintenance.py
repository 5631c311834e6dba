"""Incrementally update stored game logs and features with new feeds, corrections and late-arriving rows.

Every function here is idempotent and safe to rerun after a success or a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from panelcast.functions.names import GAME_ORDER, SLATE_COLUMNS, STATS
from panelcast.operators.cuts import sort_key
from panelcast.operators.features import build_feature_table
from panelcast.operators.joins import broadcast_if_small, join_null_safe
from panelcast.operators.normalize import normalize_logs, split_invalid_dates
from panelcast.operators.sieve import bloom_contains_predicate
from panelcast.sources.stored import BatchTable, KeyedTable

LINE_KEYS = ("player_id", "game_id")
LINE_VERSION = ("loaded_at", "row_id")

_HAS_KEYS = "player_id IS NOT NULL AND game_id IS NOT NULL"


def normalize_with_source(feed: DataFrame, source: str, id_column: str) -> DataFrame:
    """Normalize a feed's stat lines and add the ``source`` and ``source_id`` lineage columns."""
    lineage_cols = lit(source).alias("source"), col(id_column).alias("source_id")
    return normalize_logs(feed).select(*lineage_cols, *SLATE_COLUMNS, *STATS)


def insert_missing_lines(
    table: BatchTable,
    feed: DataFrame,
    source: str,
    id_column: str,
    quarantine: KeyedTable,
) -> None:
    """Append a secondary feed's latest line for each player and game missing from ``table``.

    ``table`` stores the output of :func:`normalize_with_source`. Lines with an invalid date or a
    null key go to ``quarantine``, with a ``reason``.
    """
    valid_date_df, invalid_date_df = split_invalid_dates(feed)
    null_key_df = valid_date_df.filter(f"NOT ({_HAS_KEYS})").withColumn(
        "reason", lit("null key")
    )
    quarantine.upsert(
        invalid_date_df.withColumn("reason", lit("invalid game_date")).unionByName(
            null_key_df
        )
    )

    lines = normalize_with_source(valid_date_df.filter(_HAS_KEYS), source, id_column)
    latest = (
        lines.groupBy(*LINE_KEYS)
        .agg(max_by(struct("*"), "source_id").alias("line"))
        .select("line.*")
    )
    table.append(
        join_null_safe(
            latest, table.read().select(*LINE_KEYS).distinct(), LINE_KEYS, "left_anti"
        )
    )


def open_current_lines_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table that keeps the most recently loaded line per player and game, breaking ties by highest row id."""
    return KeyedTable(spark, path, LINE_KEYS, LINE_VERSION)


def upsert_lines(table: KeyedTable, feed: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert stat rows into a table from :func:`open_current_lines_table`. Rows with a null key go to ``quarantine``."""
    logs = normalize_logs(feed)
    quarantine.upsert(logs.filter(f"NOT ({_HAS_KEYS})"))
    table.upsert(logs.filter(_HAS_KEYS))


def store_features(
    table: KeyedTable, feed: DataFrame, feature_cols: Sequence[str]
) -> None:
    """Populate a feature table, keyed by ``row_id``, for :func:`refresh_features` to maintain."""
    table.upsert(
        build_feature_table(feed, feature_cols=feature_cols).rows.withColumn(
            "status", lit("kept")
        )
    )


def refresh_features(
    table: KeyedTable,
    history: DataFrame,
    updates: DataFrame,
    feature_cols: Sequence[str],
) -> None:
    """Refresh the stored features of ``history`` with ``updates``, which have their own row ids and may have any date.

    Only players in ``updates`` are recomputed. Upserts the incoming rows (``status`` 'new') and the
    existing rows that sort after their player's earliest incoming row ('revised').
    """
    history = normalize_logs(history)
    updates = normalize_logs(updates)
    order_key = sort_key(GAME_ORDER)
    earliest = (
        updates.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(F.min(order_key).alias("_earliest"))
    )
    # Bloom filters let rows that cannot match an incoming player or row id skip the corresponding join's shuffle.
    history = history.filter(bloom_contains_predicate(history, updates, ["player_id"]))
    maybe_duplicate = bloom_contains_predicate(history, updates, ["row_id"])
    history = history.filter(~maybe_duplicate).unionByName(
        history.filter(maybe_duplicate).join(updates, "row_id", "left_anti")
    )
    affected = join_null_safe(
        history, broadcast_if_small(earliest), ["player_id"], "inner"
    )
    existing = affected.withColumn(
        "status", when(order_key > col("_earliest"), "revised").otherwise("kept")
    )
    combined = existing.drop("_earliest").unionByName(
        updates.withColumn("status", lit("new"))
    )
    features = build_feature_table(
        combined, feature_cols=feature_cols, keep=("row_id", "status")
    ).rows
    columns = [name for name in features.columns if name != "status"]
    table.upsert(features.filter("status <> 'kept'").select(*columns, "status"))
