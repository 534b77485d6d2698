SELECT student_id, course_id, event_date,
       max(attendanceid) FILTER (status = 'Present') AS last_present_id,
       max(attendanceid) FILTER (status = 'Absent') AS last_absent_id,
       arg_max(status, attendanceid) AS latest_status
FROM attendance_rows
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND event_date IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT status) = 2
