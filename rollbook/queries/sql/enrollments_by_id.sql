-- One valid enrollment per id.
SELECT *
FROM (
    SELECT enrollment_id, student_id, course_id, term_name, try_cast(year AS INTEGER) AS year, enrollment_grade,
           coalesce(nullif(title_case(entrysource), ''), 'Unknown') AS source
    FROM enrollment_rows
    WHERE enrollment_id IS NOT NULL AND student_id IS NOT NULL AND course_id IS NOT NULL AND term_name IS NOT NULL
      AND year BETWEEN 2000 AND 2100
)
QUALIFY row_number() OVER (
    PARTITION BY enrollment_id ORDER BY student_id, course_id, term_name, year, enrollment_grade, source
) = 1
