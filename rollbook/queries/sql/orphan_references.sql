WITH referring AS (
    SELECT 'enrollments' AS table_name, student_id, course_id FROM enrollment_rows
    UNION ALL SELECT 'grades', student_id, course_id FROM grade_rows
    UNION ALL SELECT 'attendance', student_id, course_id FROM attendance_rows
)
SELECT *, count(*) AS row_count
FROM (
    SELECT table_name, 'student' AS kind, student_id::TEXT AS key_text
    FROM referring ANTI JOIN clean_students USING (student_id)
    UNION ALL SELECT table_name, 'course', course_id FROM referring ANTI JOIN clean_courses USING (course_id)
)
WHERE key_text IS NOT NULL
GROUP BY ALL
