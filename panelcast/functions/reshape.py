"""Unpivot columns into rows and build DataFrames from literal values."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.names import quote_identifier


def stack_records(
    df: DataFrame, records: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per record. A record maps each output column to a SQL expression."""
    struct_args = (
        ", ".join(f"{text(name)}, {expr}" for name, expr in record.items())
        for record in records
    )
    array_args = ", ".join(f"named_struct({fields})" for fields in struct_args)
    return df.selectExpr(*map(quote_identifier, keep), f"inline(array({array_args}))")


def text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model report, so that the optimizer knows it is small."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
