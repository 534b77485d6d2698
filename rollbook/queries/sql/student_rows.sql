-- Raw students with empty texts as null and their id read.
SELECT *, whole_number(studentid) AS student_id
FROM (SELECT nullif(COLUMNS(*), '') FROM students)
