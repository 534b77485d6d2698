-- The row that stands for each student id, with its GPA if that is valid.
SELECT *, CASE WHEN decimal_number(gpa) BETWEEN 0 AND 4 THEN decimal_number(gpa) END AS recorded_gpa
FROM student_rows
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY firstname, lastname, gender, dateofbirth, major, gpa) = 1
