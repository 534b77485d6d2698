-- Raw roll calls with empty texts as null and every field read.
SELECT *, whole_number(studentid) AS student_id, code_case(courseid) AS course_id, iso_date(stretch) AS event_date,
       CASE lower(trimmed(attendancestatus)) WHEN 'present' THEN 'Present' WHEN 'absent' THEN 'Absent' END AS status
FROM (
    SELECT attendanceid, nullif(COLUMNS(* EXCLUDE attendanceid), ''), date_stretch(eventdate) AS stretch
    FROM attendance
)
