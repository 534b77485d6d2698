SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content) AS version_count,
       count(DISTINCT content) > 1 AS conflicting
FROM (
    SELECT 'students' AS table_name, student_id::TEXT AS key_text,
           [firstname, lastname, gender, dateofbirth, major, gpa] AS content
    FROM student_rows
    UNION ALL SELECT 'courses', course_id, [coursename, department, credits, instructor] FROM course_rows
    UNION ALL
    SELECT 'enrollments', enrollment_id::TEXT, [studentid, courseid, semester, termyear, grade, entrysource]
    FROM enrollment_rows
)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
