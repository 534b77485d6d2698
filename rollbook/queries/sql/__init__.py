"""What the queries return, stated a second time in DuckDB's SQL. The tests compare the two.

Each ``<name>.sql`` holds one SELECT over the raw tables, and may select from any other file by its name.
"""

import re
from functools import cache
from importlib.resources import files

# Shorthands that the files may apply to a column. DuckDB's own casts and rounding follow other rules.
_SQL_MACROS = {
    "whole_number": (
        r"CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*') THEN try_cast("
        r"regexp_extract({0}, '-') || '0' || regexp_extract({0}, '^[^\d.]*(\d*)', 1) AS BIGINT) END"
    ),
    "decimal_number": (
        r"try_cast(regexp_extract({0}, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)"
    ),
    "iso_date": (
        r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001' THEN try_cast({0} AS DATE) END"
    ),
    "date_stretch": r"regexp_extract(replace({0}, '/', '-'), '\d\d\d\d-\d\d-\d\d')",
    "trimmed": "trim({0}, ' ')",
    "code_case": "upper(trim({0}, ' '))",
    "title_case": (
        "array_to_string(list_transform(string_split(lower(trim({0}, ' ')), ' '), "
        "lambda word: upper(word[1]) || word[2:]), ' ')"
    ),
    "rounded_mean": "(2 * sum(round({0} * 100)::BIGINT) + count({0})) // nullif(2 * count({0}), 0) / 100",
}


@cache
def _load_sql_files() -> dict[str, str]:
    found = (file for file in files(__name__).iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in found
    }


def names() -> set[str]:
    """The names of all SQL files."""
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """One self-contained statement for a file, with the files it selects from as common table expressions."""
    steps = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]}\n)"
        for step in _resolve_dependencies(name)
    )
    shorthand = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    spelled_out = re.sub(
        shorthand, lambda call: f"({_SQL_MACROS[call[1]].format(call[2])})", steps
    )
    return f"WITH {spelled_out}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if source in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(step for source in sources for step in _resolve_dependencies(source)),
                name,
            ]
        )
    )
