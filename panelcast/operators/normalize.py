"""Normalize stats feeds to the canonical game log schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from panelcast.functions.dates import date_status, has_string_dates, with_game_date
from panelcast.functions.names import (
    STATS,
    canonical_name,
    quote_identifier,
    rename_all,
)
from panelcast.functions.numbers import nan_to_null


def normalize_logs(feed_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply canonical names, cast the nine stats to double, replace NaN with null and make ``game_date`` a timestamp.

    Missing stat columns are filled with 0, and other columns pass through. An invalid date string
    fails the job; use :func:`split_invalid_dates` to quarantine such rows first. This function is
    idempotent and supports streaming DataFrames.
    """
    logs_df = with_canonical_names(feed_df)
    stat_cols = {
        stat: expr(f"double({stat})" if stat in logs_df.columns else "0D")
        for stat in STATS
    }
    return with_game_date(nan_to_null(logs_df.withColumns(stat_cols)), date_formats)


def split_invalid_dates(
    feed_df: DataFrame, date_formats: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Apply canonical names and split the feed into rows with valid or missing dates and rows with invalid dates."""
    feed_df = with_canonical_names(feed_df)
    is_invalid = (
        date_status(col("game_date"), date_formats) == "invalid"
        if has_string_dates(feed_df)
        else lit(False)
    )
    return feed_df.filter(~is_invalid), feed_df.filter(is_invalid)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a row hash as the row ID if the column is missing, to provide a deterministic tiebreaker."""
    if name in df.columns:
        return df
    return df.withColumn(
        name, xxhash64(to_json(struct(*map(quote_identifier, df.columns))))
    )


def with_canonical_names(feed_df: DataFrame) -> DataFrame:
    """Rename the feed's columns to their canonical names without adding any columns."""
    return feed_df.toDF(*rename_all(feed_df.columns, canonical_name))
