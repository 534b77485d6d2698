"""The college's business rules: valid ranges, defaults, the academic calendar and thresholds."""

from dataclasses import dataclass

# Inclusive bounds of valid values.
GPA_RANGE = (0, 4)
SCORE_RANGE = (0, 100)
CREDITS_RANGE = (1, 6)
YEAR_RANGE = (2000, 2100)

# Defaults for missing or invalid values.
DEFAULT_GPA = 2.75
DEFAULT_CREDITS = 3
UNKNOWN_TEXT = "Unknown"
UNKNOWN_STUDENT_GPA = 2.8

# Allowed categorical values, in canonical form.
GENDERS = ("Male", "Female")
PRESENT, ABSENT = ATTENDANCE_STATUSES = ("Present", "Absent")

# Minimum average score for each letter grade.
LETTER_GRADE_CUTOFFS = {"A": 85, "B": 70, "C": 55, "D": 40, "F": 0}

# Years covered by a published dataset, and default source labels for enrollments without one.
PUBLISHED_YEARS = range(2022, 2026)
BASE_SOURCE = "Original"
REQUEST_SOURCE = "Synthetic"

# Minimum number of courses a student should take per semester.
MINIMUM_LOAD = 2


@dataclass(frozen=True)
class Term:
    """An academic term and the aliases used for it in the source data."""

    name: str
    semester: int
    first_month: int
    last_month: int
    aliases: tuple[str, ...] = ()

    @property
    def halfway_month(self) -> int:
        """The last month of the term's first half."""
        return (self.first_month + self.last_month) // 2


# The terms of a calendar year, in chronological order.
TERMS = (
    Term(
        "Spring", semester=1, first_month=1, last_month=4, aliases=("1", "Semester 1")
    ),
    Term("Summer", semester=1, first_month=5, last_month=6),
    Term("Fall", semester=2, first_month=7, last_month=12, aliases=("2", "Semester 2")),
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying students and enrollments.

    Attributes:
        high: Minimum overall score for a high performer.
        low: An overall score below this marks a low performer and is a risk factor.
        attendance: An overall attendance percentage below this is a risk factor.
        fail: An enrollment with an average score below this counts as failed.
        failures: Minimum number of failed enrollments that counts as a risk factor.
    """

    high: float = 85
    low: float = 60
    attendance: float = 65
    fail: float = 40
    failures: int = 2


DEFAULT_THRESHOLDS = Thresholds()
