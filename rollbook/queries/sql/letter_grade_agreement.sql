SELECT department, enrollment_grade AS recorded_letter, letter AS derived_letter,
       CASE WHEN enrollment_grade IS NULL AND letter IS NULL THEN 'none'
            WHEN letter IS NULL THEN 'recorded_only'
            WHEN enrollment_grade IS NULL THEN 'derived_only'
            WHEN enrollment_grade = letter THEN 'same' ELSE 'different' END AS verdict,
       count(*) AS enrollment_count
FROM clean_enrollments
JOIN clean_courses USING (course_id)
LEFT JOIN derived_letter_grades USING (student_id, course_id, year, term_name)
GROUP BY ALL
