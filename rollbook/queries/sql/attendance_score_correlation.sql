SELECT course_id, count(*) AS record_count,
       CASE WHEN count(DISTINCT attendance_percentage) > 1 AND count(DISTINCT average_score) > 1
            THEN corr(average_score, attendance_percentage) END AS correlation,
       CASE WHEN count(DISTINCT attendance_percentage) > 1
            THEN regr_slope(average_score, attendance_percentage) END AS points_per_percent
FROM scored_enrollments
WHERE attendance_percentage IS NOT NULL
GROUP BY ALL
