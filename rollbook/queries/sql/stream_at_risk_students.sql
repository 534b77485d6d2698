SELECT * FROM at_risk_students
