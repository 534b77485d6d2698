-- Raw courses with empty texts as null and their code read.
SELECT *, code_case(courseid) AS course_id
FROM (SELECT nullif(COLUMNS(*), '') FROM courses)
