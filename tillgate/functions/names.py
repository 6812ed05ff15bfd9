"""Parse file names and build object keys. Files are named ``{merchant_id}_{sequence}.csv``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from tillgate import statuses

MAX_NAME_LENGTH = 100

_NUMBERED_FILE_PATTERN = r"(?s)^.+_([0-9]{1,18})\.csv\z"


def merchant_of(file_id: Column | str = "file_id") -> Column:
    """Extract the merchant id: the part before the last ``_``, or the whole file name if it has none."""
    return regexp_replace(file_id, r"_[^_]*\z", "")


def parse_sequence_number(file_id: Column | str = "file_id") -> Column:
    """Extract the sequence number from a file name; return null if the name is malformed."""
    return nullif(regexp_extract(file_id, _NUMBERED_FILE_PATTERN, 1), lit("")).cast(
        "bigint"
    )


def report_name_of(file_id: Column | str = "file_id") -> Column:
    return concat(regexp_replace(file_id, r"\.csv\z", ""), lit(".pdf"))


def arrival_status(file_id: Column | str = "file_id") -> Column:
    """Return a file's initial ledger status. Files whose names are too long are marked invalid and not processed."""
    return when(length(file_id) > MAX_NAME_LENGTH, statuses.INVALID_NAME).otherwise(
        statuses.RECEIVED
    )


def build_object_key(zone: Column | str, name: Column | str = "file_id") -> Column:
    """Build the object key for ``name`` in a zone."""
    return concat(lit(zone), name)


def build_output_prefix(
    zone: Column | str, file_id: Column | str = "file_id"
) -> Column:
    """Build the key prefix, with trailing ``/``, for a file's CSV part files in a zone."""
    return concat(lit(zone), file_id, lit("/"))
