WITH numbers AS (
    SELECT 'students' AS table_name, gpa IS NULL AS missing, decimal_number(gpa) AS number FROM student_rows
    UNION ALL SELECT 'grades', score IS NULL, points FROM grade_rows
    UNION ALL SELECT 'courses', credits IS NULL, whole_number(credits) FROM course_rows
    UNION ALL SELECT 'enrollments', termyear IS NULL, year FROM enrollment_rows
)
SELECT table_name, column_name, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND number IS NULL) AS unreadable_count,
       count(*) FILTER (number < lowest) AS below_count, count(*) FILTER (number > highest) AS above_count,
       count(*) FILTER (number BETWEEN lowest AND highest) AS valid_count
FROM (VALUES ('students', 'gpa', 0, 4), ('grades', 'score', 0, 100), ('courses', 'credits', 1, 6),
             ('enrollments', 'termyear', 2000, 2100)) AS ranges(table_name, column_name, lowest, highest)
LEFT JOIN numbers USING (table_name)
GROUP BY ALL
