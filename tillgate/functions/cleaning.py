"""Column expressions that clean and repair raw string fields.

Patterns end in ``\\z`` because ``$`` would also match before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, substring_index, when

from tillgate.functions.values import to_column

_NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*\z"
)
_GROUPED_NUMBER_PATTERN = r"^ *-?[0-9]{1,3}(?:,[0-9]{3})++(?:\.[0-9]+)? *\z"
_LENIENT_TIMESTAMP_PATTERN = (
    r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)? *\z"
)


def _strip_dollar_signs(amount: Column | str) -> Column:
    return replace(amount, lit("$"))


def clean_amount(amount: Column | str) -> Column:
    """Strip every ``$`` from an amount such as ``$-12.30`` and cast to double; return null if not a plain number.

    The regex is checked first because each failed cast incurs the cost of an exception.
    """
    text = _strip_dollar_signs(amount)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def clean_zip(zip_code: Column | str) -> Column:
    """Strip the decimal suffix added by spreadsheet formatting: ``58523.0`` becomes ``58523``."""
    return substring_index(zip_code, ".", 1)


def repair_amount(amount: Column | str) -> Column:
    """Remove thousands separators. A decimal comma, as in ``12,30``, is ambiguous and left unchanged."""
    has_thousands_separators = _strip_dollar_signs(amount).rlike(
        _GROUPED_NUMBER_PATTERN
    )
    return when(has_thousands_separators, replace(amount, lit(","))).otherwise(
        to_column(amount)
    )


def repair_date(date: Column | str) -> Column:
    """Normalize timestamps with surrounding spaces, a ``T`` or fractional seconds to ``yyyy-MM-dd HH:mm:ss``."""
    return regexp_replace(date, _LENIENT_TIMESTAMP_PATTERN, "$1 $2")
