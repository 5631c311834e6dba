"""Parse and validate game date strings.

Accepted formats are ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``hh:mm:ss``, and
``MM/DD/YYYY``. Surrounding spaces are ignored. Custom ``formats`` use the same notation and are
tried first. Parsed dates have no time zone, so the session time zone cannot shift a join key.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StringType

# The full years that a nanosecond timestamp can represent, so every date is compatible with pandas.
DEFAULT_YEAR_RANGE = ("1678", "2261")
FULL_YEAR_RANGE = ("0001", "9999")

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION = r"(\.[0-9]{1,6})?"
_MONTH_FIRST = "MM/DD/YYYY"
_FORMAT_TOKEN = re.compile("YYYY|MM|DD|hh|mm|ss")


def parse_iso_date(text: Column) -> Column:
    """Parse an exact ``YYYY-MM-DD`` string as a midnight timestamp, or return null if it is invalid."""
    return when(text.rlike(rf"\A(?!0000){_ISO_DATE}\z"), text.try_cast("timestamp_ntz"))


def parse_date(
    text: Column,
    strict: bool = False,
    any_timestamp: bool = False,
    formats: Sequence[str] = (),
) -> Column:
    """Parse ``text`` as a timestamp, or return null if it is blank or invalid.

    If ``strict``, invalid text fails the job. ``any_timestamp`` allows all years and up to six fractional digits.
    """
    iso = coalesce(
        *(_to_iso_format(trim(text), fmt) for fmt in (*formats, _MONTH_FIRST)),
        trim(text),
    )
    time_pattern = _TIME_OF_DAY + (_FRACTION if any_timestamp else "")
    well_formed = iso.rlike(rf"\A{_ISO_DATE}({time_pattern})?\z")
    in_range = substring(iso, 1, 4).between(
        *(FULL_YEAR_RANGE if any_timestamp else DEFAULT_YEAR_RANGE)
    )
    parsed = when(well_formed & in_range, iso.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Invalid game_date: "), text))
    return when(~_is_blank(text), coalesce(parsed, parse_error))


def date_status(text: Column, formats: Sequence[str] = ()) -> Column:
    """Classify a date string as 'missing', 'ok' or 'invalid'."""
    is_valid = parse_date(text, formats=formats).isNotNull()
    return when(_is_blank(text), "missing").when(is_valid, "ok").otherwise("invalid")


def has_string_dates(df: DataFrame) -> bool:
    """Return whether ``df`` has a string-typed ``game_date`` column."""
    return "game_date" in df.columns and isinstance(
        df.schema["game_date"].dataType, StringType
    )


def with_game_date(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Convert ``game_date`` to ``timestamp_ntz``, adding it as null if absent. Invalid strings fail the job."""
    if has_string_dates(df):
        return df.withColumn(
            "game_date", parse_date(col("game_date"), strict=True, formats=formats)
        )
    game_date = col("game_date") if "game_date" in df.columns else lit(None)
    return df.withColumn("game_date", game_date.cast("timestamp_ntz"))


def _to_iso_format(text: Column, fmt: str) -> Column:
    """Reformat ``text`` as ``YYYY-MM-DD hh:mm:ss``, or return null if it does not match ``fmt``."""
    tokens = _FORMAT_TOKEN.findall(fmt)
    if len(set(tokens)) < len(tokens) or not {"YYYY", "MM", "DD"} <= set(tokens):
        raise ValueError(
            f"A date format needs YYYY, MM and DD, and no part twice: {fmt!r}"
        )
    pattern = (
        r"\A"
        + _FORMAT_TOKEN.sub(lambda match: f"([0-9]{{{len(match[0])}}})", re.escape(fmt))
        + r"\z"
    )
    replacement = _FORMAT_TOKEN.sub(
        lambda match: f"${tokens.index(match[0]) + 1}" if match[0] in tokens else "00",
        "YYYY-MM-DD hh:mm:ss",
    )
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def _is_blank(text: Column) -> Column:
    return text.isNull() | (trim(text) == "")
