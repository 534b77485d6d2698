SELECT * EXCLUDE whole_points,
       CASE WHEN whole_points >= 85 THEN 'A' WHEN whole_points >= 70 THEN 'B' WHEN whole_points >= 55 THEN 'C'
            WHEN whole_points >= 40 THEN 'D' ELSE 'F' END AS letter
FROM (
    SELECT student_id, course_id, year(event_date)::INTEGER AS year, term_name,
           count(*) AS mark_count, avg(points) AS mean_score,
           sum(round(points * 1e12)::HUGEINT) // count(*) // 1000000000000 AS whole_points
    FROM grade_rows JOIN term_calendar ON month(event_date) BETWEEN first_month AND last_month
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND points BETWEEN 0 AND 100
    GROUP BY ALL
)
