"""Column names and types for the raw tables and all CSV outputs."""

# CSV headers of each raw table, in file order.
CSV_HEADERS = {
    "students": (
        "StudentID",
        "FirstName",
        "LastName",
        "Gender",
        "DateOfBirth",
        "Major",
        "GPA",
    ),
    "courses": ("CourseID", "CourseName", "Department", "Credits", "Instructor"),
    "enrollments": (
        "EnrollmentID",
        "StudentID",
        "CourseID",
        "Semester",
        "Year",
        "Grade",
        "Source",
    ),
    "grades": ("GradeID", "StudentID", "CourseID", "AssignmentType", "Score", "Date"),
    "attendance": ("AttendanceID", "StudentID", "CourseID", "Date", "AttendanceStatus"),
    "enrollment_requests": ("RequestID", "StudentID", "CourseID", "Semester", "Year"),
    "grade_file_lines": ("LineID", "FileName", "LineText"),
}

# The five tables that make up a dataset.
CORE_TABLES = ("students", "courses", "enrollments", "grades", "attendance")

# Raw column names are the lowercased headers, except where that would be a SQL keyword.
_RENAMED_HEADERS = {"Date": "eventdate", "Year": "termyear", "Source": "entrysource"}

# Sequence IDs assigned in arrival order. These are the only non-string raw columns.
SEQUENCE_ID_COLUMNS = ("gradeid", "attendanceid", "requestid", "lineid")

# Column types for cleaned tables and reports. Unlisted columns are strings.
COLUMN_TYPES = {
    "student_id": "bigint",
    "enrollment_id": "bigint",
    "year": "int",
    "semester": "int",
    "credits": "int",
    "attended_flag": "int",
    "date_of_birth": "date",
    "event_date": "date",
    "gpa": "double",
    "score": "double",
    "average_score": "double",
    "attendance_percentage": "double",
    "average_mark": "double",
    "overall_average_score": "double",
    "overall_attendance_percentage": "double",
    "department_average_score": "double",
    "department_average_attendance": "double",
    "pass_rate_percentage": "double",
    "fail_rate_percentage": "double",
    "assessment_count": "bigint",
    "class_count": "bigint",
    "student_count": "bigint",
    "record_count": "bigint",
    "course_count": "bigint",
    "failed_courses": "bigint",
    "total_student_course_records": "bigint",
    "pass_count": "bigint",
    "fail_count": "bigint",
    "value": "bigint",
    "risk_low_score": "boolean",
    "risk_low_attendance": "boolean",
    "risk_failed_courses": "boolean",
}


def raw_columns(table: str) -> dict[str, str]:
    """Map each column name of a raw table to its CSV header."""
    return {
        _RENAMED_HEADERS.get(header, header.lower()): header
        for header in CSV_HEADERS[table]
    }


def raw_schema(table: str) -> str:
    """Return a raw table's schema as a DDL string."""
    return ", ".join(
        f"{name} {'bigint' if name in SEQUENCE_ID_COLUMNS else 'string'}"
        for name in raw_columns(table)
    )
