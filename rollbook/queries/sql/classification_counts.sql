SELECT 'High-performing students' AS classification, count(*) AS count FROM high_performing_students
UNION ALL SELECT 'Low-performing students', count(*) FROM low_performing_students
UNION ALL SELECT 'At-risk students', count(*) FROM at_risk_students
