SELECT stored.* REPLACE (coalesce(letter, enrollment_grade) AS enrollment_grade),
       stored.enrollment_grade AS previous_grade
FROM prepare_base_enrollments AS stored
LEFT JOIN derived_letter_grades AS derived
    ON derived.student_id = stored.student_id AND derived.course_id = upper(stored.course_id)
    AND derived.year = stored.year AND derived.term_name = stored.term_name
