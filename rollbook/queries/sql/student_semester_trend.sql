SELECT student_id, year, semester, record_count, mean / 100 AS semester_score,
       (2 * sum(total) OVER so_far + sum(record_count) OVER so_far) // (2 * sum(record_count) OVER so_far) / 100
           AS running_score,
       (mean - lag(mean) OVER so_far) / 100 AS score_change
FROM (
    SELECT student_id, year, semester, count(*) AS record_count, sum(round(average_score * 100)::BIGINT) AS total,
           (2 * total + record_count) // (2 * record_count) AS mean
    FROM scored_enrollments
    GROUP BY student_id, year, semester
)
WINDOW so_far AS (PARTITION BY student_id ORDER BY year, semester)
