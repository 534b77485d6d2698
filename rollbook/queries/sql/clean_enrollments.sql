SELECT course_id, student_id, enrollment_id, term_name, semester, year, enrollment_grade, source
FROM enrollments_by_key JOIN term_calendar USING (term_name)
WHERE student_id IN (SELECT student_id FROM student_rows) AND course_id IN (SELECT course_id FROM course_rows)
