SELECT student_id, concat_ws(' ', first_name, last_name) AS full_name, gender, major,
       rounded_mean(average_score) AS overall_average_score,
       rounded_mean(attendance_percentage) AS overall_attendance_percentage,
       count(DISTINCT course_id) AS course_count, count(*) FILTER (average_score < 40) AS failed_courses
FROM student_performance_master
GROUP BY ALL
