SELECT * FROM student_performance_summary WHERE overall_average_score < 60
