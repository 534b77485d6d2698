SELECT *, count(*) AS row_count
FROM (
    SELECT 'enrollments' AS table_name, year FROM enrollment_rows
    UNION ALL SELECT 'grades', year(event_date) FROM grade_rows
    UNION ALL SELECT 'attendance', year(event_date) FROM attendance_rows
)
WHERE year IS NOT NULL
GROUP BY ALL
