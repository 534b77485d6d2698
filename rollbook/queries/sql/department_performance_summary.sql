SELECT department, rounded_mean(average_score) AS department_average_score,
       rounded_mean(attendance_percentage) AS department_average_attendance,
       count(DISTINCT student_id) AS student_count
FROM scored_enrollments
GROUP BY ALL
