"""Student trends over time: across semesters, course attempts and class days.

Every window partition here is bounded by the calendar: the semesters of a student, the terms in
which a student takes one course, or the days of one term.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.days import (
    date_from_day_of_year,
    day_bitmap_agg,
    has_day,
    explode_term_days,
)
from rollbook.functions.rounding import (
    to_hundredths,
    rounded_percentage,
    rounded_quotient,
)
from rollbook.functions.terms import period_label, term_start
from rollbook.functions.text import first_true_label
from rollbook.operators.joins import join_one_to_one
from rollbook.operators.rows import aggregate, select_columns
from rollbook.plans.enrollments import ENROLLMENT_KEY
from rollbook.plans.events import ATTENDANCE_SPEC
from rollbook.plans.standing import additive_result_aggregates, with_risks_from_sums
from rollbook.plans.summaries import is_failed, encode_attendance_days, filter_scored
from rollbook.rules import DEFAULT_THRESHOLDS, Thresholds


def compute_semester_trend(master: DataFrame) -> DataFrame:
    """Compute each student's semester score, running mean over enrollments, and change from the previous semester."""
    semester_key = ["student_id", "year", "semester"]
    semester_totals = aggregate(
        filter_scored(master),
        semester_key,
        record_count=F.count("*"),
        total=F.sum(to_hundredths("average_score")),
    )
    student_window = Window.partitionBy("student_id").orderBy("year", "semester")
    score = rounded_quotient("total", "record_count")
    trend_columns = {
        "running_total": F.sum("total").over(student_window),
        "running_count": F.sum("record_count").over(student_window),
        "semester_score": score,
        "previous_score": F.lag(score).over(student_window),
    }
    return select_columns(
        semester_totals.withColumns(trend_columns),
        *semester_key,
        "record_count",
        "semester_score",
        running_score=rounded_quotient("running_total", "running_count"),
        score_change=to_hundredths("semester_score - previous_score") / 100,
    )


def build_risk_history(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the intervals in which a student was at risk for the same reasons, based on cumulative results.

    An interval runs from ``from_period`` (inclusive) to ``to_period`` (exclusive). Its ``outcome`` is 'changed' or
    'recovered', or 'open' if it has not ended. Risk status can change only in a semester in which the student is enrolled.
    """
    aggregates = additive_result_aggregates(thresholds)
    with_period = master.withColumn("period", period_label("year", "semester"))
    semester_totals = aggregate(with_period, ["student_id", "period"], **aggregates)
    student_window = Window.partitionBy("student_id").orderBy("period")
    with_risks = with_risks_from_sums(
        semester_totals.withColumns(
            {name: F.sum(name).over(student_window) for name in aggregates}
        ),
        thresholds,
    )
    transitions = with_risks.withColumn(
        "before", F.lag("risk_reasons", default="").over(student_window)
    ).filter("risk_reasons != before")
    next_reasons = F.lead("risk_reasons").over(student_window)
    intervals = select_columns(
        transitions,
        *["student_id", "from_period", "to_period", "risk_reasons"],
        from_period=F.col("period"),
        to_period=F.lead("period").over(student_window),
        outcome=first_true_label(
            {"open": F.isnull(next_reasons), "recovered": next_reasons == ""},
            otherwise="changed",
        ),
    )
    return intervals.filter("risk_reasons != ''")


def compute_cohort_retention(enrollments: DataFrame) -> DataFrame:
    """Compute retention per semester for each cohort of students who first enrolled in the same semester.

    A student who returns after a gap is counted again. Semesters with no retained students have no row.
    """
    active_periods = select_columns(
        enrollments, "student_id", period=F.expr("year * 2 + semester - 1")
    ).distinct()
    with_cohort = active_periods.withColumn(
        "start", F.min("period").over(Window.partitionBy("student_id"))
    )
    counts = aggregate(with_cohort, ["start", "period"], student_count=F.count("*"))
    return select_columns(
        counts.withColumn(
            "cohort_size", F.max("student_count").over(Window.partitionBy("start"))
        ),
        *[
            "cohort_year",
            "cohort_semester",
            "semesters_later",
            "cohort_size",
            "student_count",
        ],
        cohort_year=F.expr("int(start div 2)"),
        cohort_semester=F.expr("start % 2 + 1"),
        semesters_later=F.expr("period - start"),
        retained_percentage=rounded_percentage("student_count", "cohort_size"),
    )


def find_retakes(
    master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return every failed enrollment with the student's next attempt at the course and its outcome."""
    attempt_window = Window.partitionBy("student_id", "course_id").orderBy(
        term_start("year", "term_name")
    )
    retake_columns = {
        "retake_enrollment_id": F.lead("enrollment_id").over(attempt_window),
        "retake_score": F.lead("average_score").over(attempt_window),
    }
    outcome_conditions = {
        "not_retaken": F.isnull("retake_enrollment_id"),
        "unscored": F.isnull("retake_score"),
        "failed_again": is_failed(thresholds, "retake_score"),
    }
    failed = master.withColumns(retake_columns).filter(is_failed(thresholds))
    return failed.select(
        "enrollment_id",
        "student_id",
        "course_id",
        F.col("average_score").alias("failed_score"),
        *retake_columns,
        first_true_label(outcome_conditions, otherwise="passed").alias("outcome"),
    )


def find_absence_streaks(
    raw_attendance: DataFrame, enrollments: DataFrame, minimum: int = 3
) -> DataFrame:
    """Find streaks of at least ``minimum`` consecutive missed class days within an enrollment.

    A day is missed if none of its attendance records is Present. Duplicates cannot affect that, so the
    records are not deduplicated first. A streak is ``still_open`` if no class day follows it.
    """
    daily_attendance = _build_daily_attendance(raw_attendance, least_absences=minimum)
    enrollment_window = Window.partitionBy(ENROLLMENT_KEY).orderBy("event_date")
    # Gaps and islands: the running count of attended days is constant within an absence streak.
    with_streak_id = daily_attendance.withColumns(
        {
            "streak": F.count_if("attended").over(enrollment_window),
            "is_last": F.lead("event_date").over(enrollment_window).isNull(),
        }
    )
    aggregates = {
        "first_date": F.min("event_date"),
        "last_date": F.max("event_date"),
        "missed_days": F.count("*"),
        "still_open": F.bool_or("is_last"),
    }
    streaks = aggregate(
        with_streak_id.filter("NOT attended"), [*ENROLLMENT_KEY, "streak"], **aggregates
    )
    enrolled_streaks = join_one_to_one(
        streaks.filter(F.col("missed_days") >= minimum), enrollments, ENROLLMENT_KEY
    )
    return enrolled_streaks.select(
        "enrollment_id", "student_id", "course_id", *aggregates
    )


def _build_daily_attendance(
    raw_attendance: DataFrame, least_absences: int
) -> DataFrame:
    """Return class days with an ``attended`` flag, for enrollment keys with at least ``least_absences`` absences.

    The days of a term are shuffled as two bitmaps and only exploded back into rows afterwards.
    """
    term_bitmaps = aggregate(
        encode_attendance_days(ATTENDANCE_SPEC.valid_rows(raw_attendance)),
        ENROLLMENT_KEY,
        held=day_bitmap_agg("day"),
        present=day_bitmap_agg("day", where="came"),
        absences=F.count_if(~F.col("came")),
    )
    term_days = term_bitmaps.filter(F.col("absences") >= least_absences).withColumn(
        "day", explode_term_days("year", "term_name")
    )
    return select_columns(
        term_days.filter(has_day("held", "day")),
        *ENROLLMENT_KEY,
        event_date=date_from_day_of_year("year", "day"),
        attended=has_day("present", "day"),
    )
