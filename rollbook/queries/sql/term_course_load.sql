SELECT student_id, year, term_name, count(*) AS course_count FROM prepare_base_enrollments GROUP BY ALL
