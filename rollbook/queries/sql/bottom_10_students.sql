SELECT * FROM student_performance_summary
WHERE overall_average_score IS NOT NULL
ORDER BY overall_average_score, overall_attendance_percentage NULLS FIRST, student_id
LIMIT 10
