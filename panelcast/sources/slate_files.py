"""Parse and validate slate CSV files in bulk, accepting or rejecting each file as a whole.

Spark's CSV reader applies one header to all files and validates records individually. Here each file
has its own column order and one invalid record rejects the file, so each is loaded as a row of
``file_name`` and ``csv_text`` and parsed with built-in functions. No shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    exists,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    when,
)

from panelcast.functions.dates import parse_iso_date
from panelcast.functions.names import SLATE_COLUMNS

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_WHOLE_FILE = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"
_NEXT_RECORD = rf"\G({_RECORD})(?:\r?\n|\z)"
_NEXT_FIELD = rf"\G({_FIELD}),"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'


def read_slate_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as one row of ``file_name`` and ``csv_text``."""
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", col("value").alias("csv_text")
    )


def parse_valid_records(slate_files: DataFrame) -> DataFrame:
    """Parse the records of all valid files into slate rows with their ``file_name``. Empty fields become null."""
    valid_files = _parse_and_validate(slate_files).filter(col("reason").isNull())
    records = valid_files.select(
        "file_name", "header", explode("records").alias("fields")
    )
    slate = records.select(
        "file_name",
        *(_get_field(col("fields"), name).alias(name) for name in SLATE_COLUMNS),
    )
    return slate.withColumn("game_date", parse_iso_date(col("game_date")))


def find_rejected_files(slate_files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each invalid file, with its first validation failure as ``reason``."""
    return (
        _parse_and_validate(slate_files)
        .filter(col("reason").isNotNull())
        .select("file_name", "reason")
    )


def _parse_and_validate(slate_files: DataFrame) -> DataFrame:
    lines = F.filter(
        regexp_extract_all("csv_text", lit(_NEXT_RECORD)), lambda line: line != ""
    )
    # Emit the table through explode so it is parsed once; a filter would otherwise re-evaluate it per reference.
    parsed_files = slate_files.select(
        "file_name",
        col("csv_text").rlike(_WHOLE_FILE).alias("quotes_close"),
        explode(array(transform(lines, _split_fields))).alias("table"),
    )
    header = get("table", 0)
    records = F.slice("table", 2, size("table"))
    return parsed_files.withColumns({"header": header, "records": records}).withColumn(
        "reason", _rejection_reason()
    )


def _rejection_reason() -> Column:
    present_columns = sort_array(
        F.filter("header", lambda name: name.isin(*SLATE_COLUMNS))
    )

    def has_invalid_date(fields: Column) -> Column:
        date = _get_field(fields, "game_date")
        return date.isNotNull() & parse_iso_date(date).isNull()

    return (
        when(~col("quotes_close"), "unclosed quote")
        .when(
            ~present_columns.eqNullSafe(lit(sorted(SLATE_COLUMNS))),
            "missing or repeated column",
        )
        .when(
            exists("records", lambda fields: size(fields) != size("header")),
            "wrong number of fields",
        )
        .when(exists("records", has_invalid_date), "invalid game_date")
    )


def _split_fields(line: Column) -> Column:
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD)), _unquote
    )


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, _QUOTED_FIELD, 1)
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _get_field(fields: Column, name: str) -> Column:
    value = get(fields, array_position("header", name).cast("int") - 1)
    return when(value != "", value)
