SELECT 'loaded' AS stage, dataset, row_count
FROM preprocess_job AS cleaning
WHERE cleaning.stage = 'cleaned' AND dataset NOT IN ('grades', 'attendance')
UNION ALL SELECT 'written', 'average_marks_by_subject', count(*) FROM average_marks_by_subject
UNION ALL SELECT 'written', 'average_marks_by_semester', count(*) FROM average_marks_by_semester
UNION ALL SELECT 'written', 'high_performing_students', count(*) FROM high_performing_students
UNION ALL SELECT 'written', 'low_performing_students', count(*) FROM low_performing_students
UNION ALL SELECT 'written', 'at_risk_students', count(*) FROM at_risk_students
UNION ALL SELECT 'written', 'subject_pass_fail_summary', count(*) FROM subject_pass_fail_summary
UNION ALL SELECT 'written', 'department_performance_summary', count(*) FROM department_performance_summary
UNION ALL SELECT 'written', 'top_10_students', count(*) FROM top_10_students
UNION ALL SELECT 'written', 'bottom_10_students', count(*) FROM bottom_10_students
UNION ALL SELECT 'written', 'analytics_overview', count(*) FROM analytics_overview
