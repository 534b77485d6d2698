SELECT 'total_students' AS metric, count(*) AS value FROM clean_students
UNION ALL SELECT 'total_courses', count(*) FROM clean_courses
UNION ALL SELECT 'total_enrollments', count(*) FROM clean_enrollments
UNION ALL SELECT 'total_grade_summary_records', count(*) FROM grade_summary
UNION ALL SELECT 'total_attendance_summary_records', count(*) FROM attendance_summary
UNION ALL SELECT 'high_performing_students', count(*) FROM high_performing_students
UNION ALL SELECT 'low_performing_students', count(*) FROM low_performing_students
UNION ALL SELECT 'at_risk_students', count(*) FROM at_risk_students
