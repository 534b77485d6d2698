"""Column expressions for the academic calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import lookup
from rollbook.rules import TERMS

_TERM_NAME_BY_ALIAS = {
    alias.lower(): term.name for term in TERMS for alias in (term.name, *term.aliases)
}


def term_of_text(text: str) -> Column:
    """Map a term name or alias to its canonical name, ignoring case. Return null if unrecognized."""
    return lookup(f"lower(trim({text}))", _TERM_NAME_BY_ALIAS)


def term_of_date(date: str) -> Column:
    """Return the name of the term containing a date."""
    term_by_month = {
        month: term.name
        for term in TERMS
        for month in range(term.first_month, term.last_month + 1)
    }
    return lookup(f"month({date})", term_by_month)


def semester_of(term_name: str) -> Column:
    """Return the semester number of a term. Spring and Summer both belong to semester 1."""
    return lookup(term_name, {term.name: term.semester for term in TERMS})


def period_label(year: str, semester: str) -> Column:
    """Format a semester as a label such as '2023-S1', which sorts chronologically."""
    return F.concat(year, F.lit("-S"), semester)


def term_start(year: str, term_name: str) -> Column:
    """Return the first day of a term. Also used as a chronological sort key for terms."""
    return _month_start(
        year, term_name, {term.name: term.first_month for term in TERMS}
    )


def term_halfway(year: str, term_name: str) -> Column:
    """Return the last day of the first half of a term."""
    return F.last_day(
        _month_start(year, term_name, {term.name: term.halfway_month for term in TERMS})
    )


def term_end(year: str, term_name: str) -> Column:
    """Return the last day of a term."""
    return F.last_day(
        _month_start(year, term_name, {term.name: term.last_month for term in TERMS})
    )


def _month_start(year: str, term_name: str, month_by_term: dict[str, int]) -> Column:
    return F.make_date(F.expr(year), lookup(term_name, month_by_term), F.lit(1))
