"""General-purpose predicates and scalar column expressions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter on its column."""
    return explode(array(expr))


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the value is empty or only spaces. Null input returns null."""
    return trim(text) != ""


def is_finite(number: Column | str) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_positive(number: Column | str) -> Column:
    """Check that the number is finite and greater than zero."""
    return (to_column(number) > 0) & (to_column(number) < float("inf"))


def positive_or_zero(number: Column | str) -> Column:
    """Return the number if it is finite and positive, otherwise 0."""
    return when(is_positive(number), to_column(number)).otherwise(0.0)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division without casting to double."""
    return call_function("div", to_column(dividend), lit(divisor))


def format_mask(text: Column | str) -> Column:
    """Return a value's format mask: ``9`` for each ASCII digit and ``A`` for each ASCII letter."""
    return translate(text, string.digits + string.ascii_letters, "9" * 10 + "A" * 52)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of a row's exact text, as ``struct(high, low)``, to shuffle instead of the full row.

    Spark's hash skips nulls, so a null flag for each column is hashed too.
    """
    null_flags = [isnull(name) for name in columns]
    return struct(
        xxhash64(*null_flags, *columns).alias("high"),
        xxhash64(lit(1), *reversed(columns), *null_flags).alias("low"),
    )
