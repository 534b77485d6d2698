SELECT student_id, course_id, status AS attendance_status, event_date, year(event_date)::INTEGER AS year,
       term_name, semester, (status = 'Present')::INTEGER AS attended_flag
FROM (SELECT DISTINCT student_id, course_id, attendancestatus, eventdate, status, event_date FROM attendance_rows)
JOIN term_calendar ON month(event_date) BETWEEN first_month AND last_month
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND status IS NOT NULL
