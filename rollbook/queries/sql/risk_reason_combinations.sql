SELECT risk_reasons, count(*) AS student_count FROM at_risk_students GROUP BY ALL
