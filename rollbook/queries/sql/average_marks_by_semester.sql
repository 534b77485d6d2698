SELECT year, semester, rounded_mean(average_score) AS average_mark,
       count(DISTINCT student_id) AS student_count, count(*) AS record_count
FROM scored_enrollments
GROUP BY ALL
