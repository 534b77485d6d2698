WITH event_days AS (
    SELECT 'grades' AS table_name, student_id, course_id, event_date, count(*) AS event_count
    FROM clean_grades GROUP BY ALL
    UNION ALL SELECT 'attendance', student_id, course_id, event_date, count(*) FROM clean_attendance GROUP BY ALL
), enrolled_terms AS (
    SELECT student_id, course_id, enrollment_id, make_date(year, first_month, 1) AS term_start,
           last_day(make_date(year, last_month, 1)) AS term_end
    FROM clean_enrollments JOIN term_calendar USING (term_name)
)
SELECT *, CASE WHEN event_date > term_end THEN event_date - term_end
               WHEN event_date < term_start THEN event_date - term_start ELSE 0 END::INTEGER AS days_outside
FROM event_days JOIN enrolled_terms USING (student_id, course_id)
QUALIFY days_outside <> 0 AND row_number() OVER (
    PARTITION BY table_name, student_id, course_id, event_date ORDER BY abs(days_outside), term_start
) = 1
