WITH requested AS (
    SELECT whole_number(studentid) AS student_id, trim(nullif(courseid, ''), ' ') AS course_id, term_name,
           try_cast(whole_number(termyear) AS INTEGER) AS year, min(requestid) AS first_request
    FROM enrollment_requests JOIN term_spellings ON spelling = title_case(semester)
    GROUP BY ALL
)
SELECT *, false AS added FROM prepare_base_enrollments
UNION ALL
SELECT (SELECT coalesce(max(enrollment_id), 0) FROM prepare_base_enrollments)
           + row_number() OVER (ORDER BY first_request),
       student_id, course_id, term_name, year, NULL, 'Synthetic', true
FROM requested ANTI JOIN prepare_base_enrollments USING (student_id, course_id, year, term_name)
WHERE year BETWEEN 2022 AND 2025
  AND student_id IN (SELECT student_id FROM student_rows) AND course_id IN (SELECT courseid FROM course_rows)
