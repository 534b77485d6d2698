SELECT course_id, course_name, department, average_mark, student_count,
       course_id || ' - ' || course_name AS subject_label
FROM average_marks_by_subject
ORDER BY average_mark DESC, course_id NULLS LAST
LIMIT 10
