SELECT student_id, full_name, major, overall_average_score, overall_attendance_percentage, failed_courses, risk_reasons
FROM at_risk_students
ORDER BY overall_average_score NULLS FIRST, overall_attendance_percentage NULLS FIRST, failed_courses DESC, student_id
LIMIT 10
