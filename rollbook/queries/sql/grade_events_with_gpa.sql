SELECT student_id, course_id, assignment_type, score, event_date, coalesce(student.gpa, 2.8) AS gpa,
       student.student_id IS NOT NULL AS student_known
FROM clean_grades LEFT JOIN clean_students AS student USING (student_id)
