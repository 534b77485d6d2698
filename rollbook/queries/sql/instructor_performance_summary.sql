SELECT instructor, count(DISTINCT course_id) AS course_count, count(DISTINCT student_id) AS student_count,
       count(*) AS record_count, rounded_mean(average_score) AS average_mark,
       rounded_mean(attendance_percentage) AS average_attendance,
       (20000 * count(*) FILTER (average_score < 40) + count(*)) // (2 * count(*)) / 100 AS fail_rate_percentage
FROM scored_enrollments
GROUP BY ALL
