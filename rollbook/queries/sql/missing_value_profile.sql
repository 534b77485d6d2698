WITH profiles AS (
    SELECT 'students' AS table_name, * FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM students) ON *)
    UNION ALL SELECT 'courses', * FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM courses) ON *)
    UNION ALL SELECT 'enrollments', * FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)), []) FROM enrollments) ON *)
    UNION ALL SELECT 'grades', * FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM grades) ON *)
    UNION ALL SELECT 'attendance', * FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM attendance) ON *)
)
SELECT table_name, name AS column_name, len(value) AS row_count,
       len(list_filter(value, lambda cell: coalesce(cell, '') = '')) AS missing_count,
       len(list_filter(value, lambda cell: regexp_full_match(cell, ' +'))) AS blank_count,
       (20000 * missing_count + row_count) // nullif(2 * row_count, 0) / 100 AS missing_percentage
FROM profiles
