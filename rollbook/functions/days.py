"""Bitmap representation of sets of days within a term.

Grouping by day shuffles one row per day. A term is short enough to fit in three 64-bit words at one
bit per day, and these bitmaps can be partially aggregated before the shuffle, like a sum.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.terms import term_end, term_start
from rollbook.rules import TERMS

_BITMAP_WORDS = math.ceil(
    max(term.last_month - term.first_month + 1 for term in TERMS) * 31 / 64
)


def day_bitmap_agg(day: str, where: str = "true") -> Column:
    """Aggregate the days of rows matching ``where`` into a bitmap.

    Args:
        day: Day of year. All days in a group must fall within the same term.
    """
    return F.expr(f"array({', '.join(_words(day, where))})")


def count_distinct_days(day: str, where: str = "true") -> Column:
    """Count the distinct days per group, using the same bitmap as ``day_bitmap_agg``."""
    return F.expr(" + ".join(f"bit_count({word})" for word in _words(day, where)))


def bitmap_difference(bitmap: str, other: str) -> Column:
    """Return a bitmap of the days in ``bitmap`` but not in ``other``. A null ``other`` is treated as empty."""
    words = (f"{bitmap}[{i}] & ~zeroifnull({other}[{i}])" for i in range(_BITMAP_WORDS))
    return F.expr(f"array({', '.join(words)})")


def has_day(bitmap: str, day: str) -> Column:
    """Check whether the bitmap contains ``day``, which must fall within the bitmap's term."""
    return F.expr(f"bit_get({bitmap}[{_word_index_sql(day)}], {day} % 64) = 1")


def count_days_in_week(bitmap: str, first_day: str) -> Column:
    """Count the set bits in the seven-day window starting at ``first_day``. It may cross term or year boundaries."""
    # The circular bitmap is over a week longer than any term, so out-of-term days map to bits that are never set.
    day = f"({first_day} + {64 * _BITMAP_WORDS})"
    current_word_bits = (
        f"shiftrightunsigned({bitmap}[{_word_index_sql(day)}], {day} % 64)"
    )
    next_word_bits = f"shiftleft(shiftleft({bitmap}[{_word_index_sql(f'{day} + 64')}], 1), 63 - {day} % 64)"
    return F.expr(f"bit_count(({current_word_bits} | {next_word_bits}) & 127)")


def explode_term_mondays(year: str, term_name: str) -> Column:
    """Generate the day of year of the Monday of each week overlapping a term. Values below 1 are in the prior year."""
    start = term_start(year, term_name)
    end = term_end(year, term_name)
    return F.explode(
        F.sequence(F.dayofyear(start) - F.weekday(start), F.dayofyear(end), F.lit(7))
    )


def explode_term_days(year: str, term_name: str) -> Column:
    """Generate one row per day in a term, containing its day of year."""
    return F.explode(
        F.sequence(
            *(F.dayofyear(bound(year, term_name)) for bound in (term_start, term_end))
        )
    )


def date_from_day_of_year(year: str, day: str) -> Column:
    """Convert a year and day of year to a date."""
    return F.expr(f"date_add(make_date({year}, 1, 1), {day} - 1)")


def _word_index_sql(day: str) -> str:
    # Word indices wrap around. A term has fewer days than the bitmap has bits, so its days never collide.
    return f"shiftright({day}, 6) % {_BITMAP_WORDS}"


def _words(day: str, where: str) -> list[str]:
    bitmask = f"CASE WHEN {where} THEN shiftleft(1L, {day} % 64) ELSE 0L END"
    return [
        f"bit_or(CASE {_word_index_sql(day)} WHEN {i} THEN {bitmask} ELSE 0L END)"
        for i in range(_BITMAP_WORDS)
    ]
