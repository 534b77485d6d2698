SELECT course_id, course_name, department, total AS total_student_course_records, pass_count, fail_count,
       (20000 * pass_count + total) // (2 * total) / 100 AS pass_rate_percentage,
       (20000 * fail_count + total) // (2 * total) / 100 AS fail_rate_percentage
FROM (
    SELECT course_id, course_name, department, count(*) AS total,
           count(*) FILTER (average_score >= 40) AS pass_count, count(*) FILTER (average_score < 40) AS fail_count
    FROM scored_enrollments
    GROUP BY ALL
)
