"""Strict casts from strings to the column types of the transactions table.

Validation checks only the format of a date and ignores the id, so an accepted row can still fail to cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from tillgate.functions.values import to_column

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_STRICT_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def as_bigint(text: Column | str) -> Column:
    """Cast ASCII digits with an optional sign and surrounding spaces to bigint; return null otherwise."""
    return when(
        to_column(text).rlike(_INTEGER_PATTERN), to_column(text).try_cast("bigint")
    )


def as_calendar_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; return null for other formats or invalid timestamps."""
    return when(
        to_column(text).rlike(_STRICT_TIMESTAMP_PATTERN),
        to_column(text).try_cast("timestamp_ntz"),
    )


def load_error() -> Column:
    """Return the field (``id`` or ``date``) that prevents loading an accepted row, or null. A null id is allowed."""
    is_invalid_id = isnotnull("id") & as_bigint("id").isNull()
    return when(is_invalid_id, "id").when(as_calendar_time("date").isNull(), "date")
