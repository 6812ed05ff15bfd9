"""CSV parsing and formatting: comma-delimited, optionally double-quoted, with embedded quotes doubled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    contains,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    to_csv,
    transform,
    when,
)

from tillgate.schemas import FIELDS, SUBMISSION_SCHEMA

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIRST_RECORD_PATTERN = r"(?s)^\uFEFF?+(?:\r?\n)*+(.*?)(?:\r?\n|\z)"
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'


def extract_header(content: Column | str) -> Column:
    """Return a file's first record, skipping a byte-order mark and empty lines, or an empty string if it has none."""
    return regexp_extract(content, _FIRST_RECORD_PATTERN, 1)


def strip_header(content: Column | str) -> Column:
    return regexp_replace(content, _FIRST_RECORD_PATTERN, "")


def split_records(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_fields(record: Column | str) -> Column:
    """Split a record into any number of unquoted fields. Fields with malformed quoting are left unchanged."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN))
    return when(
        contains(record, lit('"')), transform(quoted_fields, _unquote)
    ).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(header: Column | str) -> Column:
    return split_fields(lower(header))


def expected_header_names() -> Column:
    return lit(list(FIELDS))


def is_valid_header(header: Column | str) -> Column:
    """Check that the header has exactly the expected column names in order, ignoring case."""
    return parse_header(header) == expected_header_names()


def to_raw_row(fields: Column | str) -> Column:
    """Map a record's fields to the submission schema. Empty or missing fields become null; extras are dropped.

    ``from_csv`` is not safe for uploads: a record with too many fields fails the whole job, and one containing
    U+FFFF leaks into the next record, even if that record belongs to another file.
    """
    values = [nullif(get(fields, index), lit("")) for index in range(len(FIELDS))]
    return struct(*values).cast(f"struct<{SUBMISSION_SCHEMA}>")


def format_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as a newline-terminated CSV line."""
    return concat(to_csv(struct(*columns), CSV_OPTIONS), lit("\n"))
