SELECT student_id, year, semester, count(enrollment_id) AS course_count, 2 - count(enrollment_id) AS missing_courses
FROM (
    SELECT *, unnest([1, 2]) AS semester
    FROM (SELECT student_id, unnest([2022, 2023, 2024, 2025]) AS year FROM clean_students)
)
LEFT JOIN (SELECT * FROM prepare_base_enrollments JOIN term_calendar USING (term_name))
    USING (student_id, year, semester)
GROUP BY ALL
HAVING count(enrollment_id) < 2
