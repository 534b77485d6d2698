"""Lenient parsing of numbers and dates from strings.

Unparseable input becomes null, whether or not ANSI mode is enabled. Each parser validates against a
regex before casting: Spark's casts accept values that are invalid in these records ('NaN', '1d',
'2024-1-5') and reject bad input by throwing an exception, which is slow when many values are malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Bounds = tuple[float, float]

_PLAIN_DIGITS = r"\A[0-9]{1,18}+\z"
_SIGN_AND_INTEGER_PART = r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.[0-9]*+)?\s*+\z"
_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_TRAILING_DIGITS = r"(?<![0-9])[0-9]++\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_SUBSTRING = r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}"


def whole_number(text: str, within: Bounds | None = None) -> Column:
    """Parse a 64-bit integer, returning null outside the optional inclusive bounds ``within``.

    Surrounding whitespace is ignored and any fractional part is truncated.
    """
    # Insert a zero after the sign to handle values with no integer part, such as '.5'.
    integer_part = rf"regexp_replace({_null_unless_matches(text, _SIGN_AND_INTEGER_PART)}, r'{_SIGN_AND_INTEGER_PART}', r'$1\0$2')"
    return _null_if_out_of_bounds(
        f"try_cast(coalesce({_null_unless_matches(text, _PLAIN_DIGITS)}, {integer_part}) AS bigint)",
        within,
    )


def decimal_number(text: str, within: Bounds | None = None) -> Column:
    """Parse a double in plain or scientific notation, returning null outside the optional inclusive bounds."""
    # Adding zero normalizes '-0' to 0.0.
    return _null_if_out_of_bounds(
        f"try_cast({_null_unless_matches(text, _DECIMAL)} AS double) + 0", within
    )


def trailing_number(text: str) -> Column:
    """Parse the trailing digits of a string as a 64-bit integer."""
    return F.expr(
        f"try_cast(nullif(regexp_extract({text}, r'{_TRAILING_DIGITS}', 0), '') AS bigint)"
    )


def iso_date(text: str) -> Column:
    """Parse a date in strict yyyy-mm-dd format."""
    return F.expr(f"try_cast({_null_unless_matches(text, _ISO_DATE)} AS date)")


def embedded_date(text: str) -> Column:
    """Extract the first yyyy-mm-dd or yyyy/mm/dd date from a string, ignoring any time or surrounding text."""
    date_substring = (
        f"replace(regexp_extract({text}, r'{_DATE_SUBSTRING}', 0), '/', '-')"
    )
    return F.expr(
        f"try_cast(coalesce({_null_unless_matches(text, _ISO_DATE)}, {_null_unless_matches(date_substring, _ISO_DATE)}) AS date)"
    )


def _null_unless_matches(text: str, pattern: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN {text} END"


def _null_if_out_of_bounds(number: str, bounds: Bounds | None) -> Column:
    if bounds is None:
        return F.expr(number)
    lower_bound, upper_bound = bounds
    return F.expr(
        f"CASE WHEN {number} BETWEEN {lower_bound} AND {upper_bound} THEN {number} END"
    )
