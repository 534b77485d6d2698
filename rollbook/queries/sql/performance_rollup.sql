SELECT CASE grouping(department, year, semester) WHEN 0 THEN 'semester' WHEN 1 THEN 'year' WHEN 3 THEN 'department'
            ELSE 'all' END AS level,
       department, year, semester, rounded_mean(average_score) AS average_mark,
       rounded_mean(attendance_percentage) AS average_attendance, count(DISTINCT student_id) AS student_count,
       count(*) AS record_count, count(*) FILTER (average_score < 40) AS fail_count
FROM scored_enrollments
GROUP BY ROLLUP (department, year, semester)
HAVING count(*) > 0
