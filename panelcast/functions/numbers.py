"""Helpers for null, NaN and negative numeric values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from panelcast.functions.names import quote_identifier


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because aggregates skip nulls but propagate NaN."""
    return df.selectExpr(
        *(
            f"{_nan_to_null_expr(field)} AS {quote_identifier(field.name)}"
            for field in df.schema
        )
    )


def fill_missing_numeric(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column, keeping its type."""

    def fill_expr(field: StructField) -> str:
        if not isinstance(field.dataType, NumericType):
            return quote_identifier(field.name)
        return f"coalesce({_nan_to_null_expr(field)}, CAST(0 AS {field.dataType.simpleString()})) AS {quote_identifier(field.name)}"

    return df.selectExpr(*map(fill_expr, df.schema))


def with_null_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set ``columns`` to null doubles, adding any that do not exist."""
    return df.withColumns(dict.fromkeys(columns, lit(None).cast("double")))


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def _nan_to_null_expr(field: StructField) -> str:
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"nanvl({quote_identifier(field.name)}, NULL)"
    return quote_identifier(field.name)
