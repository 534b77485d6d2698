WITH attempts AS (
    SELECT enrollment_id, student_id, course_id, average_score, year * 12 + first_month AS started
    FROM student_performance_master JOIN term_calendar USING (term_name)
)
SELECT failed.enrollment_id, failed.student_id, failed.course_id, failed.average_score AS failed_score,
       retake.enrollment_id AS retake_enrollment_id, retake.average_score AS retake_score,
       CASE WHEN retake.enrollment_id IS NULL THEN 'not_retaken' WHEN retake.average_score IS NULL THEN 'unscored'
            WHEN retake.average_score >= 40 THEN 'passed' ELSE 'failed_again' END AS outcome
FROM attempts AS failed
LEFT JOIN attempts AS retake
    ON retake.student_id = failed.student_id AND retake.course_id IS NOT DISTINCT FROM failed.course_id
    AND retake.started > failed.started
WHERE failed.average_score < 40
QUALIFY row_number() OVER (PARTITION BY failed.enrollment_id ORDER BY retake.started) = 1
