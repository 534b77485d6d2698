SELECT *
FROM (
    SELECT *
    FROM (
        SELECT enrollment_id, student_id, trimmed(courseid) AS course_id, term_name,
               try_cast(year AS INTEGER) AS year, enrollment_grade, coalesce(trimmed(entrysource), 'Original') AS source
        FROM enrollment_rows
    )
    WHERE enrollment_id IS NOT NULL AND term_name IS NOT NULL AND year BETWEEN 2022 AND 2025
      AND student_id IN (SELECT student_id FROM student_rows) AND course_id IN (SELECT courseid FROM course_rows)
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_id ORDER BY student_id, course_id, term_name, year, enrollment_grade, source
    ) = 1
)
QUALIFY row_number() OVER (PARTITION BY student_id, course_id, year, term_name ORDER BY enrollment_id) = 1
