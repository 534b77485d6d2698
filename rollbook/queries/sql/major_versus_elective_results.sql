SELECT major, count(DISTINCT student_id) AS student_count, count(own) AS inside_count, count(other) AS outside_count,
       rounded_mean(own) AS inside_score, rounded_mean(other) AS outside_score
FROM (
    SELECT major, student_id, CASE WHEN department = major THEN average_score END AS own,
           CASE WHEN department = major THEN NULL ELSE average_score END AS other
    FROM scored_enrollments
    WHERE major IS NOT NULL
)
GROUP BY ALL
