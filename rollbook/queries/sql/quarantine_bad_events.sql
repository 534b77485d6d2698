SELECT table_name, event_id,
       concat_ws('; ', CASE WHEN student_id IS NULL THEN 'no_student' END,
                       CASE WHEN course_id IS NULL THEN 'no_course' END,
                       value_fault,
                       CASE WHEN event_date IS NULL THEN 'bad_date' END) AS reasons
FROM (
    SELECT 'grades' AS table_name, gradeid AS event_id, student_id, course_id, event_date,
           CASE WHEN points BETWEEN 0 AND 100 THEN NULL ELSE 'bad_score' END AS value_fault
    FROM grade_rows
    UNION ALL
    SELECT 'attendance', attendanceid, student_id, course_id, event_date, CASE WHEN status IS NULL THEN 'bad_status' END
    FROM attendance_rows
)
WHERE reasons <> ''
