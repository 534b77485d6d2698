-- Raw enrollments with empty texts as null and every field read.
SELECT entered.*, term_name,
       whole_number(enrollmentid) AS enrollment_id,
       whole_number(studentid) AS student_id,
       code_case(courseid) AS course_id,
       whole_number(termyear) AS year,
       CASE WHEN code_case(grade) IN ('A', 'B', 'C', 'D', 'F') THEN code_case(grade) END AS enrollment_grade
FROM (SELECT nullif(COLUMNS(*), '') FROM enrollments) AS entered
LEFT JOIN term_spellings ON spelling = title_case(semester)
