SELECT *, count(*) OVER (PARTITION BY table_name, column_name, normal_form) AS spelling_count
FROM (
    SELECT table_name, column_name, spelling, title_case(spelling) AS normal_form, count(*) AS row_count
    FROM (
        SELECT 'students' AS table_name, 'gender' AS column_name, gender AS spelling FROM students
        UNION ALL SELECT 'students', 'major', major FROM students
        UNION ALL SELECT 'courses', 'department', department FROM courses
        UNION ALL SELECT 'enrollments', 'semester', semester FROM enrollments
        UNION ALL SELECT 'grades', 'assignmenttype', assignmenttype FROM grades
        UNION ALL SELECT 'attendance', 'attendancestatus', attendancestatus FROM attendance
    )
    WHERE spelling <> ''
    GROUP BY table_name, column_name, spelling
)
QUALIFY spelling_count >= 2
