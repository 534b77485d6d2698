SELECT student_id, course_id, title_case(assignmenttype) AS assignment_type, points AS score, event_date,
       year(event_date)::INTEGER AS year, term_name, semester
FROM (SELECT DISTINCT student_id, course_id, assignmenttype, score, eventdate, points, event_date FROM grade_rows)
JOIN term_calendar ON month(event_date) BETWEEN first_month AND last_month
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND points BETWEEN 0 AND 100
