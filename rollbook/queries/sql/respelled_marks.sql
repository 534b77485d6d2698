SELECT student_id, course_id, assignment_type, score, event_date, count(*) AS times_counted
FROM clean_grades
GROUP BY ALL
HAVING count(*) > 1
