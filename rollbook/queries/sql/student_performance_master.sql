SELECT nullif(course_id, '') AS course_id, student_id, year, semester, term_name, enrollment_id, enrollment_grade,
       source, average_score, assessment_count, attendance_percentage, class_count,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, gender, date_of_birth,
       nullif(major, '') AS major, gpa, nullif(course_name, '') AS course_name,
       nullif(department, '') AS department, credits, nullif(instructor, '') AS instructor
FROM clean_enrollments
LEFT JOIN grade_summary USING (student_id, course_id, year, semester, term_name)
LEFT JOIN attendance_summary USING (student_id, course_id, year, semester, term_name)
LEFT JOIN clean_students USING (student_id)
LEFT JOIN clean_courses USING (course_id)
