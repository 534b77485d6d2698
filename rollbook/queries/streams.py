"""Run each streaming query over all available raw events and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.records import Records
from rollbook.sources import scratch
from rollbook.sources.raw import RawTables
from rollbook.streaming import attendance, marks, risk


def stream_clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw grades stream and return the append-only output table."""
    streams = RawTables.follow_folder(spark, data_dir)
    output_dir = scratch.new_folder(spark)
    marks.start_clean_grades_stream(streams["grades"], output_dir).awaitTermination()
    return marks.clean_grades_table(spark, output_dir).read()


def stream_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the attendance stream by enrollment and flag low attendance."""
    streams = RawTables.follow_folder(spark, data_dir)
    output_dir = scratch.new_folder(spark)
    enrollments = Records.from_folder(spark, data_dir).enrollments
    attendance.start_summary_stream(
        streams["attendance"], enrollments, output_dir
    ).awaitTermination()
    return attendance.summary_table(spark, output_dir).read()


def stream_weekly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the attendance stream by course and calendar week."""
    streams = RawTables.follow_folder(spark, data_dir)
    output_dir = scratch.new_folder(spark)
    attendance.start_weekly_stream(streams["attendance"], output_dir).awaitTermination()
    return attendance.weekly_table(spark, output_dir).read()


def stream_at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the at-risk student table from the grades and attendance streams."""
    streams = RawTables.follow_folder(spark, data_dir)
    output_dir = scratch.new_folder(spark)
    records = Records.from_folder(spark, data_dir)
    query = risk.start_at_risk_stream(
        streams["grades"],
        streams["attendance"],
        records.enrollments,
        records.students,
        output_dir,
    )
    query.awaitTermination()
    return risk.at_risk_table(spark, output_dir).read()
