WITH all_marks AS (
    SELECT student_id, course_id, decimal_number(score) AS points, date_stretch(eventdate) AS stretch
    FROM (
        SELECT student_id, course_id, assignmenttype, score, eventdate FROM grade_rows
        UNION
        SELECT whole_number(studentid), code_case(courseid), assignmenttype, score, eventdate
        FROM read_grade_files WHERE shape = 'ok'
    )
), merged AS (
    SELECT student_id, course_id, year(iso_date(stretch))::INTEGER AS year, semester, term_name,
           (2 * sum(round(points * 1e12)::HUGEINT) + count(*) * 10000000000) // (count(*) * 20000000000) / 100
               AS new_score,
           count(*) AS new_count
    FROM all_marks JOIN term_calendar ON month(iso_date(stretch)) BETWEEN first_month AND last_month
    WHERE points BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT student_id, course_id, year, semester, term_name,
       CASE WHEN stored.assessment_count IS NULL THEN 'insert' ELSE 'update' END AS action,
       new_score AS average_score, new_count AS assessment_count,
       stored.average_score AS previous_score, stored.assessment_count AS previous_count
FROM merged
SEMI JOIN clean_enrollments USING (student_id, course_id, year, term_name)
LEFT JOIN grade_summary AS stored USING (student_id, course_id, year, semester, term_name)
WHERE new_count > coalesce(stored.assessment_count, 0)
