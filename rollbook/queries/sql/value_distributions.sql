WITH written AS (
    SELECT 'major' AS attribute, major AS value FROM student_rows
    UNION ALL SELECT 'gender', gender FROM student_rows
    UNION ALL SELECT 'department', department FROM course_rows
    UNION ALL SELECT 'credits', credits FROM course_rows
    UNION ALL SELECT 'semester_one_term', term_name FROM prepare_base_enrollments WHERE term_name <> 'Fall'
)
SELECT attribute, value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM written
WHERE value IS NOT NULL
GROUP BY attribute, value
UNION ALL
SELECT * FROM (VALUES ('semester_one_term', 'Spring', 0, 0.7), ('semester_one_term', 'Summer', 0, 0.3))
WHERE NOT EXISTS (SELECT * FROM written WHERE attribute = 'semester_one_term')
