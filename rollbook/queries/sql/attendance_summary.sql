SELECT student_id, course_id, year, semester, term_name,
       (20000 * sum(attended_flag) + count(*)) // (2 * count(*)) / 100 AS attendance_percentage,
       count(*) AS class_count
FROM clean_attendance SEMI JOIN clean_enrollments USING (student_id, course_id, year, term_name)
GROUP BY ALL
