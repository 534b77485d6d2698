SELECT 'students_rows' AS metric, count(*) AS value FROM students
UNION ALL SELECT 'courses_rows', count(*) FROM courses
UNION ALL SELECT 'enrollments_rows', count(*) FROM append_enrollment_requests
UNION ALL SELECT 'grades_rows', count(*) FROM grades
UNION ALL SELECT 'attendance_rows', count(*) FROM attendance
UNION ALL SELECT 'added_enrollments', count(*) FROM append_enrollment_requests WHERE added
UNION ALL SELECT 'missing_scores', count(*) FROM grade_rows WHERE score IS NULL
UNION ALL SELECT 'missing_statuses', count(*) FROM attendance_rows WHERE attendancestatus IS NULL
UNION ALL
SELECT 'lettered_enrollments', count(coalesce(letter, enrollment_grade))
FROM append_enrollment_requests AS stored
LEFT JOIN derived_letter_grades AS derived
    ON derived.student_id = stored.student_id AND derived.course_id = upper(stored.course_id)
    AND derived.year = stored.year AND derived.term_name = stored.term_name
