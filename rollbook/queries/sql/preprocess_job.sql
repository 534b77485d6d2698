SELECT 'raw' AS stage, 'students' AS dataset, count(*) AS row_count FROM students
UNION ALL SELECT 'raw', 'courses', count(*) FROM courses
UNION ALL SELECT 'raw', 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'raw', 'grades', count(*) FROM grades
UNION ALL SELECT 'raw', 'attendance', count(*) FROM attendance
UNION ALL SELECT 'cleaned', 'students', count(*) FROM clean_students
UNION ALL SELECT 'cleaned', 'courses', count(*) FROM clean_courses
UNION ALL SELECT 'cleaned', 'enrollments', count(*) FROM clean_enrollments
UNION ALL SELECT 'cleaned', 'grades', count(*) FROM clean_grades
UNION ALL SELECT 'cleaned', 'attendance', count(*) FROM clean_attendance
UNION ALL SELECT 'cleaned', 'grade_summary', count(*) FROM grade_summary
UNION ALL SELECT 'cleaned', 'attendance_summary', count(*) FROM attendance_summary
UNION ALL SELECT 'cleaned', 'student_performance_master', count(*) FROM student_performance_master
