SELECT student_id, major, overall_average_score,
       rank() OVER (ORDER BY overall_average_score DESC) AS overall_rank,
       rank() OVER (PARTITION BY major ORDER BY overall_average_score DESC) AS major_rank,
       count(*) OVER (PARTITION BY major) AS major_size
FROM student_performance_summary
WHERE overall_average_score IS NOT NULL
