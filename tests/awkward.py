"""A small test dataset dense in edge cases and data quality issues. All names and values are synthetic."""

import random

from tests.support import add_sequence_ids

_FIRST_SEQUENCE_ID = 10**12
_STUDENTS = [*range(1, 25), -3, 2**53 + 1]
_COURSES = ["ART1", "BIO22", "chem333", "LAW99999999999999999999", "  "]
_ID_FORMATS = ["{}"] * 5 + [" {} ", "{}.7", "{}\t"]
_BAD_IDS = [None, "", "S12", "1e2", ".", "9223372036854775808", "0"]
_NAMES = [
    "ann",
    "ANN ",
    "o'vel ann-lo",
    "éva",
    'Bo "B", Jr',
    "two\nlines",
    "\ttab",
    "#hash",
    "b\\",
    "  ",
    "",
    None,
]
_DEPARTMENTS = ["Arts", "arts ", "Life Sciences", "LIFE SCIENCES", " ", None]
_TERMS = ["Spring", "Summer", "Fall"] * 3 + [
    "1",
    "2",
    "semester 1",
    " FALL ",
    "Winter",
    "Fall\t",
    None,
]
_YEARS = ["2023", "2024", "2025"] * 6 + [
    "2024.0",
    " 2022",
    "2021",
    "2000",
    "2100",
    "1999",
    "2101",
    "4294969320",
    None,
]
_SCORES = [
    "0",
    "-0",
    "100",
    "39.99",
    "40",
    "50.01",
    "50.02",
    "84.996",
    "88",
    "88.0",
    " 7e1 ",
    ".5",
    "33.333333",
]
_BAD_SCORES = [
    None,
    "",
    " ",
    "-5",
    "100.01",
    "NaN",
    "Infinity",
    "1e999",
    "72,5",
    "85%",
    "5d",
]
_STATUSES = (
    ["Present"] * 8
    + ["Absent"] * 7
    + ["present", " ABSENT ", "Late", "Present\t", " ", "", None]
)
_DAYS = [
    "01-01",
    "01-02",
    "02-28",
    "03-04",
    "03-05",
    "04-30",
    "05-01",
    "06-30",
    "07-01",
    "07-10",
    "09-30",
    "12-31",
]
_DATE_FORMATS = ["{}"] * 12 + ["{} 10:00:00", " {}", "held on {} (moved)", "1{}1"]
_BAD_DATES = [
    None,
    "",
    " ",
    "2023-02-30",
    "2024/13/01",
    "2024-9-4",
    "0000-01-01",
    "2023-02-29 or 2023-03-01",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every raw table. Keys are sampled from small pools, so collisions are frequent."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(pool) -> str | None:
        return (
            choice(_BAD_IDS)
            if rng.random() < 0.06
            else choice(_ID_FORMATS).format(choice(pool))
        )

    def random_course_id() -> str | None:
        code = choice(_COURSES)
        return choice(
            [code] * 12 + [code.lower(), f" {code.upper()} ", "NONE1", "", None]
        )

    def random_date() -> str | None:
        iso_date = f"{choice([2023, 2024, 2025] * 20 + [1, 1970]):04}-{choice(_DAYS)}"
        return (
            choice(_BAD_DATES)
            if rng.random() < 0.05
            else choice([*_DATE_FORMATS, iso_date.replace("-", "/")]).format(iso_date)
        )

    def random_grade() -> tuple:
        score = choice(
            choice([_SCORES, _SCORES, _BAD_SCORES, *[[str(rng.randint(30, 100))]] * 7])
        )
        return (
            random_id(_STUDENTS),
            random_course_id(),
            choice(["Quiz", "quiz", "Lab, part 1", " ", None]),
            score,
            random_date(),
        )

    def random_enrollment() -> tuple:
        return random_id(_STUDENTS), random_course_id(), choice(_TERMS), choice(_YEARS)

    def random_student() -> tuple:
        birth_date = choice(
            ["2001-01-05"] * 6
            + ["1500-03-01", " 2001-01-05", "2001/01/05", "2001-02-30", None]
        )
        gpa = choice(["0", "4", "3.25", "2.5", "1e0", "4.01", "-0.5", "NaN", " ", None])
        return (
            choice(_NAMES),
            choice(_NAMES),
            choice(["MALE", " female", "other", None]),
            birth_date,
            choice(_DEPARTMENTS),
            gpa,
        )

    def random_csv_line(fields: tuple) -> str:
        valid_line = ",".join(
            f'"{field}"' if "," in (field or "") else field or ""
            for field in ("1", *fields)
        )
        return choice(
            [valid_line] * 8
            + [
                f"{valid_line},extra",
                valid_line[:9],
                f'"{valid_line}',
                valid_line.replace(",", ";"),
                "  ",
                "",
            ]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rows[::7] + rows[:1] * 40, len(rows) + len(rows[::7]) + 40
        )

    credits = ["1", "6", "2.5", "0", "7", "x", None]
    letter_grades = ["A", " b ", "F", "B+", "", None]
    sources = ["portal", " Transfer desk ", "  ", None]
    grades = [random_grade() for _ in range(1500)]
    attendance = [
        (random_id(_STUDENTS[4:]), random_course_id(), random_date(), choice(_STATUSES))
        for _ in range(5000)
    ]
    grade_file_lines = [
        (choice(["a.csv", "b.csv"]), random_csv_line(fields))
        for fields in grades[:60] + [random_grade() for _ in range(200)]
    ]
    return {
        "students": add_duplicates(
            [(random_id(_STUDENTS), *random_student()) for _ in range(70)]
            + [(None,) * 7]
        ),
        "courses": [
            (code, *map(choice, (_NAMES, _DEPARTMENTS, credits, _NAMES)))
            for code in [*_COURSES, "art1", None] * 2
        ],
        "enrollments": add_duplicates(
            [
                (
                    random_id(range(900)),
                    *random_enrollment(),
                    choice(letter_grades),
                    choice(sources),
                )
                for _ in range(800)
            ]
        ),
        "grades": add_sequence_ids(add_duplicates(grades), _FIRST_SEQUENCE_ID),
        "attendance": add_sequence_ids(add_duplicates(attendance), _FIRST_SEQUENCE_ID),
        "enrollment_requests": add_sequence_ids(
            add_duplicates([random_enrollment() for _ in range(150)]),
            _FIRST_SEQUENCE_ID,
        ),
        "grade_file_lines": add_sequence_ids(
            add_duplicates(grade_file_lines), _FIRST_SEQUENCE_ID
        ),
    }
