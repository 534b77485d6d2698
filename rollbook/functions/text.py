"""Free-text normalization. Trimming removes only leading and trailing spaces, preserving tabs and inner spaces."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(text: str) -> Column:
    """Trim and lowercase a string, then capitalize each space-separated word."""
    return F.expr(f"initcap(trim({text}))")


def code_case(text: str) -> Column:
    """Trim and uppercase a string to normalize course codes and letter grades for comparison."""
    return F.expr(f"upper(trim({text}))")


def lookup(key: str, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = ", ".join(f"{k!r}, {v!r}" for k, v in mapping.items())
    return F.expr(f"try_element_at(map({entries}), {key})")


def match_label(text: str, labels: Iterable[str]) -> Column:
    """Return the label that matches the trimmed text case-insensitively, or null if none does."""
    return lookup(f"lower(trim({text}))", {label.lower(): label for label in labels})


def join_true_labels(flags: Mapping[str, Column]) -> Column:
    """Concatenate the labels whose flag is true, separated by '; '. False and null flags are skipped."""
    return F.concat_ws("; ", *(F.when(flag, label) for label, flag in flags.items()))


def first_true_label(
    flags: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose flag is true, falling back to ``otherwise``."""
    return F.coalesce(
        *(F.when(flag, label) for label, flag in flags.items()), F.lit(otherwise)
    )
