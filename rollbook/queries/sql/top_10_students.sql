SELECT * FROM student_performance_summary
WHERE overall_average_score IS NOT NULL
ORDER BY overall_average_score DESC, overall_attendance_percentage DESC NULLS LAST, student_id
LIMIT 10
