"""Helpers for reading text columns and isolating input columns from the corpus operators' internal ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from panelcast.functions.names import quote_identifier


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(
        coalesce(col(quote_identifier(column)).cast("string"), lit(""))
    )


def text_digest(column: str) -> Column:
    """Return the first 128 bits of the text's SHA-256, used to avoid shuffling the full text."""
    return substring(unhex(sha2(to_valid_utf8(column), 256)), 1, 16)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with internal columns."""
    return struct(*map(quote_identifier, df.columns)).alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Reverse ``pack_row``. Columns outside ``row`` come last and replace struct fields of the same name."""
    added_columns = [name for name in df.columns if name != "row"]
    field_names = df.schema["row"].dataType.names
    return df.select(
        *(
            col("row")[name].alias(name)
            for name in field_names
            if name.lower() not in added_columns
        ),
        *added_columns
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any of the same name.

    The struct is expanded with a generator expression so that a downstream filter does not recompute it.
    """
    return unpack_row(df.select(pack_row(df), inline_outer(array(struct_col))))


def with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct and replace its text. If present, ``n_chars`` is recomputed where the text changed."""
    schema = packed_df.schema["row"].dataType
    row = col("row")
    updates = {
        "text": text,
        "n_chars": when(text != row["text"], length(text)).otherwise(row["n_chars"]),
    }
    updates = {
        name: value.cast(schema[name].dataType)
        for name, value in updates.items()
        if name in schema.names
    }
    return packed_df.select(
        *(updates.get(name, row[name]).alias(name) for name in schema.names)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]
