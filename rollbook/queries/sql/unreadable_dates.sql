SELECT *, count(*) AS row_count
FROM (
    SELECT 'grades' AS table_name, eventdate AS raw_text FROM grade_rows WHERE event_date IS NULL
    UNION ALL SELECT 'attendance', eventdate FROM attendance_rows WHERE event_date IS NULL
    UNION ALL SELECT 'students', dateofbirth FROM student_rows WHERE iso_date(dateofbirth) IS NULL
)
WHERE raw_text IS NOT NULL
GROUP BY ALL
