SELECT course_id, date_trunc('week', event_date)::DATE AS week_start, count(*) AS class_count,
       sum(attended_flag)::BIGINT AS present_count,
       (20000 * sum(attended_flag) + count(*)) // (2 * count(*)) / 100 AS attendance_percentage
FROM clean_attendance
GROUP BY ALL
