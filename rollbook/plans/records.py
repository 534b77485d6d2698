"""The cleaned view of a dataset: every cleaned table, defined in terms of its upstream tables."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import enrollments, events, registers, summaries
from rollbook.sources.raw import RawTables


class Records:
    """Lazily evaluated cleaned tables, derived from the raw tables.

    Nothing is computed until a result is requested, and then only what that result needs: a report
    on ``master`` that ignores attendance never reads the attendance table. The exception is an event table
    that needs deduplication, which is counted eagerly, and sampled if it is large, to size that step.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create the records from a folder of raw Parquet or CSV tables."""
        return cls(RawTables.from_folder(spark, folder))

    @cached_property
    def students(self) -> DataFrame:
        """One row per student."""
        return registers.clean_students(self.raw["students"])

    @cached_property
    def courses(self) -> DataFrame:
        """One row per course."""
        return registers.clean_courses(self.raw["courses"])

    @cached_property
    def enrollments(self) -> DataFrame:
        """One row per enrollment of a known student in a known course."""
        return self._known(self._unique_enrollments)

    @cached_property
    def grades(self) -> DataFrame:
        """One row per valid grade."""
        return events.clean_grades(self.raw["grades"])

    @cached_property
    def attendance(self) -> DataFrame:
        """One row per valid attendance record."""
        return events.clean_attendance(self.raw["attendance"])

    @cached_property
    def grade_summary(self) -> DataFrame:
        """One row per enrollment that has grades."""
        return self._known(
            summaries.filter_enrolled(self._marks_by_term, self._unique_enrollments)
        )

    @cached_property
    def attendance_summary(self) -> DataFrame:
        """One row per enrollment that has attendance records."""
        return self._known(
            summaries.filter_enrolled(
                self._roll_calls_by_term, self._unique_enrollments
            )
        )

    @cached_property
    def master(self) -> DataFrame:
        """One row per enrollment with its score, its attendance, its student and its course."""
        results = summaries.build_enrollment_results(
            self._unique_enrollments, self._marks_by_term, self._roll_calls_by_term
        )
        return summaries.build_master_table(results, self.students, self.courses)

    @cached_property
    def _marks_by_term(self) -> DataFrame:
        return summaries.aggregate_grades(self.grades)

    @cached_property
    def _roll_calls_by_term(self) -> DataFrame:
        return summaries.aggregate_raw_attendance(
            events.ATTENDANCE_SPEC.valid_rows(self.raw["attendance"])
        )

    @cached_property
    def _unique_enrollments(self) -> DataFrame:
        # Deduplication leaves enrollments partitioned by their key, like the aggregated events.
        # Checking student and course references only after joining the two saves a shuffle.
        return enrollments.unique_enrollments(self.raw["enrollments"])

    def _known(self, rows: DataFrame) -> DataFrame:
        return registers.filter_known_references(rows, self.students, self.courses)
