SELECT enrollment_id, student_id, course_id, year, term_name,
       assessment_count IS NULL AS lacks_marks, class_count IS NULL AS lacks_attendance
FROM clean_enrollments
LEFT JOIN grade_summary USING (student_id, course_id, year, term_name)
LEFT JOIN attendance_summary USING (student_id, course_id, year, term_name)
WHERE lacks_marks OR lacks_attendance
