"""Tests for the column functions that parse, normalize and round values."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rollbook.functions import parsing, rounding, terms, text
from tests.support import make_df, settings

# Maps each function to ({input: expected output}, [inputs that return null]). All values are synthetic.
CASES = {
    parsing.whole_number: (
        {
            "12": 12,
            " 012\t": 12,
            "+12": 12,
            "12.7": 12,
            "12.": 12,
            "-3.9": -3,
            ".5": 0,
            "-.5": 0,
        }
        | {
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "0" * 30 + "7": 7,
        },
        [
            "",
            " ",
            ".",
            "-",
            "1e2",
            "S12",
            "1 2",
            "1.2.3",
            "9223372036854775808",
            "١٢",
            "12\u00a0",
        ],
    ),
    parsing.decimal_number: (
        {
            "88": 88.0,
            " 88.50 ": 88.5,
            ".5": 0.5,
            "5.": 5.0,
            "1e2": 100.0,
            "-2.5E-1": -0.25,
        },
        ["", ".", "NaN", "Infinity", "72,5", "85%", "5d", "5f", "0x10", "1e"],
    ),
    parsing.trailing_number: (
        {"COURSE12": 12, "A1B007": 7, "9": 9},
        ["A", "A1 ", "A1\n", "A" + "9" * 20],
    ),
    parsing.iso_date: (
        {"2001-01-05": date(2001, 1, 5), "2024-02-29": date(2024, 2, 29)},
        [
            " 2001-01-05",
            "2001-01-05\n",
            "2001/01/05",
            "2001-1-5",
            "2023-02-29",
            "2001",
            "0000-01-01",
        ],
    ),
    parsing.embedded_date: (
        dict.fromkeys(
            [
                "2024/01/05",
                "2024-01/05",
                "2024-01-05 10:00",
                "x2024-01-05y",
                "12024-01-051",
            ],
            date(2024, 1, 5),
        ),
        [
            "",
            "2024/13/01",
            "2023-02-30",
            "2024-9-4",
            "not_a_date",
            "2023-02-30 or 2023-03-01",
        ],
    ),
    text.title_case: (
        {
            " o'vel ANN-LO ": "O'vel Ann-lo",
            "3RD  year": "3rd  Year",
            "\tann": "\tann",
            "éVA": "Éva",
            "  ": "",
        },
        [],
    ),
    text.code_case: ({" bio1 ": "BIO1", "bio1\t": "BIO1\t", "  ": ""}, []),
    terms.term_of_text: (
        {
            "1": "Spring",
            "semester 1": "Spring",
            "SUMMER": "Summer",
            "2": "Fall",
            " fall ": "Fall",
        },
        ["", "Winter", "3", "1.0", "Fall\t", "Semester  1"],
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_and_normalizes_strings(spark, function, ansi):
    valid_cases, invalid_inputs = CASES[function]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(
            spark, [(raw_value,) for raw_value in expected], "written string"
        )
        assert (
            dict(input_df.select("written", function("written")).collect()) == expected
        )


def test_bounds_are_inclusive(spark):
    input_df = make_df(
        spark, [("-0.01",), ("0",), ("100",), ("100.01",), ("1e999",)], "written string"
    )
    scores_df = input_df.select(parsing.decimal_number("written", within=(0, 100)))
    assert [score for (score,) in scores_df.collect()] == [None, 0, 100, None, None]


def test_every_date_is_within_its_term_bounds(spark):
    days_df = spark.sql(
        "SELECT 2024 AS year, explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS day"
    )
    days_df = days_df.withColumn("term", terms.term_of_date("day"))
    bounds = (
        bound("year", "term")
        for bound in (terms.term_start, terms.term_halfway, terms.term_end)
    )
    rows = days_df.select("day", "term", terms.semester_of("term"), *bounds).collect()
    assert all(start <= day <= end for day, _, _, start, _, end in rows)
    assert {row[1:] for row in rows} == {
        ("Spring", 1, date(2024, 1, 1), date(2024, 2, 29), date(2024, 4, 30)),
        ("Summer", 1, date(2024, 5, 1), date(2024, 5, 31), date(2024, 6, 30)),
        ("Fall", 2, date(2024, 7, 1), date(2024, 9, 30), date(2024, 12, 31)),
    }


@pytest.mark.parametrize(
    ("mean", "decimals"), [(rounding.rounded_mean, 2), (rounding.rounded_score, 3)]
)
def test_rounded_means_match_decimal_arithmetic(spark, mean, decimals):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(0, 100 * 10**decimals)) / 10**decimals for _ in range(2)]
        for _ in range(2000)
    ]
    rows = [
        (index, float(value)) for index, group in enumerate(groups) for value in group
    ]
    means_df = (
        make_df(spark, [*rows, (-1, None), (0, None)], "id int, value double")
        .groupBy("id")
        .agg(mean("value"))
    )
    expected = [
        float((sum(group) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for group in groups
    ]
    assert dict(means_df.collect()) == dict(enumerate(expected)) | {-1: None}


def test_percentages_round_half_up(spark):
    counts_df = make_df(
        spark, [(1, 32), (1, 3), (2, 3), (0, 5), (0, 0)], "part bigint, whole bigint"
    )
    percentages_df = counts_df.select(rounding.rounded_percentage("part", "whole"))
    assert [value for (value,) in percentages_df.collect()] == [
        3.13,
        33.33,
        66.67,
        0,
        None,
    ]
