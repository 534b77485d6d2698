WITH choices AS (
    SELECT *, unnest([40, 50]) AS fail_threshold
    FROM (SELECT *, unnest([55, 65, 75]) AS attendance_threshold
          FROM (SELECT *, unnest([55, 60, 65]) AS low_threshold FROM (SELECT unnest([80, 85, 90]) AS high_threshold)))
), standings AS (
    SELECT fail_threshold, student_id, rounded_mean(average_score) AS score,
           rounded_mean(attendance_percentage) AS attended, count(*) FILTER (average_score < fail_threshold) AS failures
    FROM (SELECT *, unnest([40, 50]) AS fail_threshold FROM student_performance_master)
    GROUP BY ALL
)
SELECT choices.*, count(*) FILTER (score >= high_threshold) AS high_count,
       count(*) FILTER (score < low_threshold) AS low_count,
       count(*) FILTER (score < low_threshold OR attended < attendance_threshold OR failures >= 2) AS at_risk_count
FROM choices LEFT JOIN standings USING (fail_threshold)
GROUP BY ALL
