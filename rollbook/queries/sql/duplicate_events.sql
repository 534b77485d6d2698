SELECT 'grades' AS table_name, min(gradeid) AS first_id, max(gradeid) AS last_id, student_id, course_id,
       count(*) AS copy_count
FROM grade_rows
GROUP BY student_id, course_id, assignmenttype, score, eventdate
HAVING count(*) > 1
UNION ALL
SELECT 'attendance', min(attendanceid), max(attendanceid), student_id, course_id, count(*)
FROM attendance_rows
GROUP BY student_id, course_id, attendancestatus, eventdate
HAVING count(*) > 1
