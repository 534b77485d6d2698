SELECT *, concat_ws('; ', CASE WHEN risk_low_score THEN 'Low average score' END,
                          CASE WHEN risk_low_attendance THEN 'Low attendance' END,
                          CASE WHEN risk_failed_courses THEN 'Multiple failed courses' END) AS risk_reasons
FROM (
    SELECT *, overall_average_score < 60 AS risk_low_score, overall_attendance_percentage < 65 AS risk_low_attendance,
           failed_courses >= 2 AS risk_failed_courses
    FROM student_performance_summary
)
WHERE risk_low_score OR risk_low_attendance OR risk_failed_courses
