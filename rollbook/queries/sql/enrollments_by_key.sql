-- One valid enrollment per student, course and term.
SELECT * FROM enrollments_by_id
QUALIFY row_number() OVER (PARTITION BY student_id, course_id, year, term_name ORDER BY enrollment_id) = 1
